SELECT
    request_id, upper(base) || '/' || upper(quote) AS currency_pair,
    arrival_seq, data_source, timestamp, received_at, close
FROM fx_requests LEFT JOIN $valid_arrivals a
    ON a.currency_pair = upper(base) || '/' || upper(quote)
    AND timestamp <= received_at AND received_at <= requested_at
    AND (source_kind = 'ohlc') >= require_ohlc
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY timestamp DESC, arrival_seq DESC) = 1
