WITH compared AS (
    SELECT *, abs(close / median(close) OVER same_day - 1) * 10000 AS deviation
    FROM $daily_closes
    WINDOW same_day AS (PARTITION BY currency_pair, rate_date)
    QUALIFY count(*) OVER same_day >= 2
)
SELECT
    data_source, currency_pair, month, count(*) AS days_compared,
    avg(deviation) AS mean_deviation_bp, max(deviation) AS max_deviation_bp
FROM compared
GROUP BY ALL
