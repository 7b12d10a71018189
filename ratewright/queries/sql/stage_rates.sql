SELECT data_source, currency_pair, timestamp, source_kind, open, high, low, close, volume
FROM fx_rates
