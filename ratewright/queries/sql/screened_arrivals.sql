-- Each valid arrival with the verdict of its series' lookback.
SELECT
    a.*,
    w.watermark - INTERVAL 720 HOURS AS window_start,
    CASE
        WHEN a.timestamp > TIMESTAMPTZ '2026-01-01 00:00:00+00' THEN 'future'
        WHEN a.timestamp < window_start THEN 'too late'
        ELSE 'kept'
    END AS verdict
FROM $valid_arrivals a LEFT JOIN fx_watermarks w USING (data_source, currency_pair)
