SELECT data_source, currency_pair, timestamp, close, position FROM $rates_in_order
