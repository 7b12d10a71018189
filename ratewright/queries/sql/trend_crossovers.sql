WITH trending AS (
    SELECT
        data_source, currency_pair, timestamp, if(ma_7 > ma_30, 'up', 'down') AS trend,
        close, ma_7, ma_30
    FROM $measured_rates
    WHERE position >= 29 AND abs(ma_7 / ma_30 - 1) > 1e-9
)
SELECT * FROM trending
WINDOW series AS (PARTITION BY data_source, currency_pair ORDER BY timestamp)
QUALIFY trend <> lag(trend) OVER series
