WITH asked AS (
    SELECT
        request_id, data_source, upper(base) || '/' || upper(quote) AS currency_pair,
        CASE
            WHEN payload_format = 'daily_bars' THEN since
            WHEN payload_format IN ('bar_list', 'rate_list')
                THEN date_trunc('day', since AT TIME ZONE 'UTC') AT TIME ZONE 'UTC'
        END AS lower_bound
    FROM fx_requests JOIN fx_providers ON list_contains(providers, data_source)
)
SELECT
    request_id, a.data_source, lower_bound,
    count(timestamp) AS row_count,
    min(timestamp) AS first_timestamp,
    max(timestamp) AS last_timestamp
FROM asked a LEFT JOIN fx_rates r
    ON r.data_source = a.data_source AND r.currency_pair = a.currency_pair
    AND r.timestamp >= coalesce(lower_bound, '-infinity')
GROUP BY ALL
