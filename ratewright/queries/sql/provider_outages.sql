WITH ordered AS (
    SELECT
        *,
        count(*) FILTER (transport_error IS NULL) OVER calls AS answered_so_far,
        lead(fetched_at) OVER calls AS next_call_at
    FROM $distinct_calls
    WINDOW calls AS (PARTITION BY data_source ORDER BY fetched_at, response_id)
)
SELECT
    data_source,
    first(response_id ORDER BY fetched_at, response_id) AS first_response_id,
    min(fetched_at) AS started_at,
    max(fetched_at) AS last_failure_at,
    last(next_call_at ORDER BY fetched_at, response_id) AS recovered_at,
    count(*) AS failed_calls,
    count(DISTINCT request_id) AS requests
FROM ordered
WHERE transport_error IS NOT NULL
GROUP BY data_source, answered_so_far
HAVING count(*) >= 3
