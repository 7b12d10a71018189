WITH compared AS (
    SELECT
        data_source, currency_pair, timestamp, r.is_stored, c.is_copied,
        [
            if(r.close IS DISTINCT FROM c.close, 'close', NULL),
            if(r.high IS DISTINCT FROM c.high, 'high', NULL),
            if(r.low IS DISTINCT FROM c.low, 'low', NULL),
            if(r.open IS DISTINCT FROM c.open, 'open', NULL),
            if(r.source_kind IS DISTINCT FROM c.source_kind, 'source_kind', NULL),
            if(r.volume IS DISTINCT FROM c.volume, 'volume', NULL)
        ] AS differences
    FROM (SELECT *, true AS is_stored FROM fx_rates) r
    FULL JOIN (SELECT *, true AS is_copied FROM fx_rate_replica) c
        USING (data_source, currency_pair, timestamp)
),
per_key AS (
    SELECT
        data_source, currency_pair, timestamp,
        count(is_copied) AS replica_rows,
        list_sort(list_distinct(flatten(list(differences)))) AS names,
        CASE
            WHEN replica_rows = 0 THEN 'missing'
            WHEN count(is_stored) = 0 THEN 'extra'
            WHEN len(names) > 0 THEN 'changed'
            WHEN replica_rows > 1 THEN 'repeated'
        END AS status
    FROM compared
    GROUP BY data_source, currency_pair, timestamp
)
SELECT
    data_source, currency_pair, timestamp, status, replica_rows,
    CASE WHEN status = 'changed' THEN names ELSE [] END AS differing_columns
FROM per_key
WHERE status IS NOT NULL
