SELECT data_source, currency_pair, timestamp, close, weekly_return FROM $measured_rates
