WITH written AS (
    SELECT data_source, 'rate' AS item, updated_at FROM $incremental_load
    UNION ALL SELECT data_source, 'mark', updated_at FROM $advance_watermarks
    UNION ALL SELECT data_source, 'reject', NULL FROM fx_quarantine
    UNION ALL SELECT data_source, 'reject', NULL FROM $validated_arrivals
        WHERE failure_reason IS NOT NULL
)
SELECT
    data_source,
    count(*) FILTER (item = 'rate') AS rate_rows,
    count(*) FILTER (item = 'rate' AND updated_at = TIMESTAMPTZ '2026-01-01 00:00:00+00')
        AS written_rows,
    count(*) FILTER (item = 'mark') AS marks,
    count(*) FILTER (item = 'mark' AND updated_at = TIMESTAMPTZ '2026-01-01 00:00:00+00')
        AS advanced_marks,
    count(*) FILTER (item = 'reject') AS quarantine_rows
FROM written
GROUP BY ALL
