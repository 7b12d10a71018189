WITH decisions AS (
    SELECT *, rate_pct - expected_pct AS surprise
    FROM fx_policy_rates
    WHERE rate_pct IS NOT NULL
    QUALIFY decision_id = max(decision_id) OVER (PARTITION BY currency, announced_at)
),
market AS (
    SELECT
        data_source, currency_pair, timestamp, log_return,
        ln(close / lag(close, 7) OVER series) AS momentum_7,
        rolling_30_observation_volatility AS volatility_30,
        (epoch_us(timestamp) - epoch_us(lag(timestamp) OVER series)) / 3.6e9 AS gap_hours,
        if(regexp_full_match(currency_pair, '[A-Z]{3}/[A-Z]{3}'), currency_pair, NULL) AS pair
    FROM $measured_rates
    WINDOW series AS (PARTITION BY data_source, currency_pair ORDER BY timestamp)
)
SELECT
    m.* EXCLUDE (pair),
    b.rate_pct - q.rate_pct AS rate_differential,
    b.surprise - q.surprise AS policy_surprise
FROM market m
ASOF LEFT JOIN decisions b ON b.currency = left(pair, 3) AND b.announced_at <= timestamp
ASOF LEFT JOIN decisions q ON q.currency = right(pair, 3) AND q.announced_at <= timestamp
