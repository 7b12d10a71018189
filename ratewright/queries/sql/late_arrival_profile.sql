WITH measured AS (
    SELECT
        data_source,
        epoch_us(greatest(watermark, max(timestamp) OVER earlier)) - epoch_us(timestamp) AS lateness
    FROM $valid_arrivals LEFT JOIN fx_watermarks USING (data_source, currency_pair)
    WHERE timestamp <= received_at
    WINDOW earlier AS (
        PARTITION BY data_source, currency_pair ORDER BY arrival_seq
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT
    data_source, lookback_days,
    count(*) AS arrivals,
    count(*) FILTER (lateness > lookback_days * 86400000000) AS missed,
    missed / arrivals AS missed_share
FROM (SELECT *, unnest([0, 1, 3, 7, 14, 30, 60]) AS lookback_days FROM measured)
GROUP BY data_source, lookback_days
