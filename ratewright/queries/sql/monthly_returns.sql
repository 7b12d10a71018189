SELECT data_source, currency_pair, timestamp, close, monthly_return FROM $measured_rates
