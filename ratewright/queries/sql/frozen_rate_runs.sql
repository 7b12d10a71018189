WITH islands AS (
    SELECT
        *,
        position - row_number() OVER (
            PARTITION BY data_source, currency_pair, close ORDER BY timestamp) AS island,
        position = max(position) OVER (PARTITION BY data_source, currency_pair) AS is_last
    FROM $rates_in_order
)
SELECT
    data_source, currency_pair, min(timestamp) AS started_at, max(timestamp) AS ended_at,
    count(*) AS observations, close, bool_or(is_last) AS ongoing
FROM islands
GROUP BY data_source, currency_pair, close, island
HAVING count(*) >= 5
