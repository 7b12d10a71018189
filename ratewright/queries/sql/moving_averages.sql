SELECT data_source, currency_pair, timestamp, close, ma_7, ma_30, ma_90 FROM $measured_rates
