WITH fates AS (
    SELECT run_id, data_source, currency_pair, NULL AS kept_time, 'rejected' AS fate
    FROM $validated_arrivals WHERE failure_reason IS NOT NULL
    UNION ALL
    SELECT run_id, data_source, currency_pair, NULL, 'skipped'
    FROM $screened_arrivals WHERE verdict <> 'kept'
    UNION ALL
    SELECT
        run_id, data_source, currency_pair, timestamp,
        if(arrival_seq = max(arrival_seq) OVER (PARTITION BY data_source, currency_pair, timestamp),
            action, 'superseded')
    FROM $screened_arrivals a JOIN $incremental_load t USING (data_source, currency_pair, timestamp)
    WHERE verdict = 'kept'
)
SELECT
    run_id, data_source, currency_pair,
    count(*) AS received,
    count(*) FILTER (fate = 'rejected') AS rejected,
    count(*) FILTER (fate = 'skipped') AS skipped,
    count(*) FILTER (fate = 'superseded') AS superseded,
    count(*) FILTER (fate = 'inserted') AS inserted,
    count(*) FILTER (fate = 'updated') AS updated,
    count(*) FILTER (fate = 'unchanged') AS unchanged,
    max(kept_time) AS newest_timestamp
FROM fates
GROUP BY ALL
