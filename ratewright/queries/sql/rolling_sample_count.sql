SELECT data_source, currency_pair, timestamp, close, rolling_sample_count FROM $measured_rates
