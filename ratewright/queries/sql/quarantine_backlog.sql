WITH checked AS (
    SELECT
        q.*,
        CASE
            WHEN q.currency_pair IS NULL OR q.source_timestamp IS NULL THEN 'unmatchable'
            WHEN r.timestamp IS NULL THEN 'unresolved'
            ELSE 'resolved'
        END AS state
    FROM fx_quarantine q LEFT JOIN fx_rates r
        ON r.data_source = q.data_source AND r.currency_pair = q.currency_pair
        AND r.timestamp = q.source_timestamp
)
SELECT
    data_source,
    date_trunc('month', quarantined_at AT TIME ZONE 'UTC')::DATE AS month,
    split_part(failure_reason, ':', 1) AS reason,
    count(*) AS entries,
    count(*) FILTER (state = 'unmatchable') AS unmatchable,
    count(*) FILTER (state = 'resolved') AS resolved,
    count(*) FILTER (state = 'unresolved') AS unresolved,
    min(quarantined_at) FILTER (state = 'unresolved') AS oldest_unresolved_at
FROM checked
GROUP BY ALL
