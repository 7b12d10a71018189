WITH checked AS (
    SELECT
        data_source, currency_pair, timestamp, close, daily_return,
        avg(daily_return) OVER earlier AS prior_mean,
        stddev_samp(daily_return) OVER earlier AS prior_volatility
    FROM $rates_in_order
    WINDOW earlier AS (
        PARTITION BY data_source, currency_pair ORDER BY timestamp
        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY count(daily_return) OVER earlier = 30
)
SELECT *, (daily_return - prior_mean) / prior_volatility AS z_score
FROM checked
WHERE prior_volatility > 1e-6 AND abs(z_score) > 4
