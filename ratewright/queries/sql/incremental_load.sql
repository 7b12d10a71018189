WITH batch AS (
    SELECT * FROM $screened_arrivals
    WHERE verdict = 'kept'
    QUALIFY arrival_seq = max(arrival_seq) OVER (PARTITION BY data_source, currency_pair, timestamp)
),
compared AS (
    SELECT
        data_source, currency_pair, timestamp, b AS sent, r AS held,
        CASE
            WHEN b.arrival_seq IS NULL THEN 'retained'
            WHEN r.ingested_at IS NULL THEN 'inserted'
            WHEN b.provider_payload_hash IS DISTINCT FROM r.provider_payload_hash THEN 'updated'
            ELSE 'unchanged'
        END AS action
    FROM fx_rates r FULL JOIN batch b USING (data_source, currency_pair, timestamp)
)
SELECT held.*, action FROM compared WHERE action IN ('retained', 'unchanged')
UNION ALL
SELECT
    data_source, currency_pair, timestamp,
    sent.source_kind, sent.open, sent.high, sent.low, sent.close, sent.volume,
    sent.provider_payload_hash,
    coalesce(held.ingested_at, TIMESTAMPTZ '2026-01-01 00:00:00+00'),
    TIMESTAMPTZ '2026-01-01 00:00:00+00',
    action
FROM compared
WHERE action IN ('inserted', 'updated')
