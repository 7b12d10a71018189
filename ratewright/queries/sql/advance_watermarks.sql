WITH persisted AS (
    SELECT data_source, currency_pair, max(timestamp) AS newest
    FROM $screened_arrivals WHERE verdict = 'kept' GROUP BY ALL
),
compared AS (
    SELECT *, watermark IS NULL OR coalesce(newest > watermark, false) AS advanced
    FROM fx_watermarks FULL JOIN persisted USING (data_source, currency_pair)
)
SELECT
    data_source, currency_pair,
    if(advanced, newest, watermark) AS watermark,
    if(advanced, '00000000-0000-4000-8000-000000000001', last_successful_run_id)
        AS last_successful_run_id,
    if(advanced, TIMESTAMPTZ '2026-01-01 00:00:00+00', updated_at) AS updated_at,
    advanced
FROM compared
