SELECT
    data_source, currency_pair, timestamp, close, daily_return,
    rolling_30_observation_volatility, ma_7, ma_30, ma_90, rolling_sample_count
FROM $measured_rates
