SELECT data_source, currency_pair, timestamp, close, rolling_30_observation_volatility
FROM $measured_rates
