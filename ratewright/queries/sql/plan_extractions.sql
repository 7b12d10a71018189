WITH per_series AS (
    SELECT
        data_source, currency_pair, watermark,
        max(timestamp) AS newest_stored,
        count(timestamp) FILTER (watermark IS NULL OR timestamp >= watermark - INTERVAL 720 HOURS)
            AS rows_to_reread
    FROM fx_rates FULL JOIN fx_watermarks USING (data_source, currency_pair)
    GROUP BY ALL
)
SELECT
    data_source, currency_pair, watermark, newest_stored,
    watermark - INTERVAL 720 HOURS AS since,
    CASE
        WHEN watermark IS NULL THEN 'missing'
        WHEN newest_stored IS NULL THEN 'orphan'
        WHEN watermark < newest_stored THEN 'behind'
        WHEN watermark = newest_stored THEN 'current'
        ELSE 'ahead'
    END AS mark_state,
    rows_to_reread
FROM per_series
