SELECT data_source, currency_pair, timestamp, source_kind, close, arrival_seq, received_at
FROM $valid_arrivals
WHERE timestamp <= received_at
QUALIFY row_number() OVER (
    PARTITION BY data_source, currency_pair ORDER BY timestamp DESC, arrival_seq DESC) = 1
