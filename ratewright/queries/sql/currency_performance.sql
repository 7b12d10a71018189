SELECT data_source, currency_pair, timestamp, close, daily_return, weekly_return, monthly_return
FROM $measured_rates
