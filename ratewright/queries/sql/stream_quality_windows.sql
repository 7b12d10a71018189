WITH delivered AS (SELECT arrival_seq, count(*) AS copies FROM fx_arrivals GROUP BY ALL)
SELECT
    data_source,
    date_trunc('hour', received_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
    sum(copies)::BIGINT AS deliveries,
    sum(copies - 1)::BIGINT AS repeats,
    count(failure_reason) AS rejected,
    count(*) FILTER (failure_reason IS NULL AND received_at > timestamp + INTERVAL 48 HOURS)
        AS late,
    max(timestamp) FILTER (failure_reason IS NULL) AS latest_record_timestamp
FROM $validated_arrivals JOIN delivered USING (arrival_seq)
GROUP BY ALL
