WITH retries AS (
    SELECT
        response_id, request_id, data_source, attempt,
        (epoch_us(fetched_at) - lag(epoch_us(fetched_at) + latency_ms * 1000) OVER tries) / 1000
            AS wait_ms,
        least(2000, 250 * pow(2, lag(attempt) OVER tries - 1)) AS policy_ms
    FROM $distinct_calls
    WINDOW tries AS (PARTITION BY request_id, data_source ORDER BY attempt, response_id)
    QUALIFY row_number() OVER tries > 1
)
SELECT
    *,
    CASE
        WHEN attempt > 3 THEN 'over limit'
        WHEN wait_ms IS NULL THEN 'unknown'
        WHEN wait_ms < policy_ms THEN 'too soon'
        WHEN wait_ms * 100 > policy_ms * 115 THEN 'too late'
        ELSE 'ok'
    END AS verdict
FROM retries
