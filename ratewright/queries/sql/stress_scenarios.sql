WITH moved AS (
    SELECT
        *,
        lead(close, 30) OVER series / close - 1 AS change,
        1 - close / max(close) OVER series AS drawdown
    FROM fx_rates
    WINDOW series AS (PARTITION BY data_source, currency_pair ORDER BY timestamp)
)
SELECT
    data_source, currency_pair,
    count(change) AS moves, min(change) AS worst_move, max(change) AS best_move,
    max(drawdown) AS max_drawdown,
    arg_max(close, timestamp) AS latest_close,
    latest_close * (1 + worst_move) AS stressed_low,
    latest_close * (1 + best_move) AS stressed_high,
    latest_close * (1 - max_drawdown) AS stressed_trough
FROM moved
GROUP BY data_source, currency_pair
HAVING moves > 0
