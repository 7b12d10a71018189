WITH bands AS (
    SELECT
        data_source, currency_pair,
        ln(lead(close, 30) OVER series / close) AS outcome,
        30 * avg(log_return) OVER recent AS centre,
        1.644854 * stddev_samp(log_return) OVER recent * sqrt(30) + 1e-9 AS half_width
    FROM $rates_in_order
    WINDOW series AS (PARTITION BY data_source, currency_pair ORDER BY timestamp),
        recent AS (
            PARTITION BY data_source, currency_pair ORDER BY timestamp
            RANGE INTERVAL 2880 HOURS PRECEDING)
    QUALIFY count(log_return) OVER recent >= 4 AND outcome IS NOT NULL
)
SELECT
    data_source, currency_pair,
    count(*) AS trials,
    count(*) FILTER (outcome < centre - half_width) AS below,
    count(*) FILTER (outcome > centre + half_width) AS above,
    (trials - below - above) / trials AS coverage
FROM bands
GROUP BY data_source, currency_pair
