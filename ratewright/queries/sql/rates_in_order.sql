-- Every stored rate with its UTC day and month, its position in its series and its returns.
SELECT
    *,
    (timestamp AT TIME ZONE 'UTC')::DATE AS rate_date,
    date_trunc('month', timestamp AT TIME ZONE 'UTC')::DATE AS month,
    row_number() OVER series - 1 AS position,
    close / nullif(lag(close) OVER series, 0) - 1 AS daily_return,
    ln(close / lag(close) OVER series) AS log_return
FROM $stage_rates
WINDOW series AS (PARTITION BY data_source, currency_pair ORDER BY timestamp)
