SELECT
    data_source, currency_pair, timestamp, row_number() OVER series - 1 AS position,
    source_kind, close
FROM fx_rates
WHERE close > 0 AND timestamp >= TIMESTAMPTZ '2025-09-03 00:00:00+00'
    AND currency_pair IN (SELECT upper(base) || '/' || upper(quote) FROM fx_requests)
WINDOW series AS (PARTITION BY data_source, currency_pair ORDER BY timestamp)
