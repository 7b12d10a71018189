SELECT data_source, currency_pair, timestamp, source_kind, intraday_spread_pct FROM $measured_rates
