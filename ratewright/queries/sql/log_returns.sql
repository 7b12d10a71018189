SELECT data_source, currency_pair, timestamp, position, close, log_return FROM $rates_in_order
