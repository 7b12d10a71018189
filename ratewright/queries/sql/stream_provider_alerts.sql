WITH windowed AS (
    SELECT
        *,
        to_timestamp((floor(epoch(fetched_at) / 900) - unnest([0, 1, 2, 3])) * 900) AS window_start
    FROM $distinct_calls
)
SELECT
    data_source, window_start, count(*) AS calls, count(transport_error) AS failures,
    failures / calls AS failure_share
FROM windowed
GROUP BY data_source, window_start
HAVING failures >= 3 AND failure_share >= 0.5
