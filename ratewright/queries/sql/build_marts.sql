SELECT
    data_source, currency_pair,
    position + 1 AS performance_rows, position + 1 AS trend_rows,
    timestamp, close, daily_return, weekly_return, monthly_return,
    rolling_30_observation_volatility, ma_7, ma_30, ma_90, rolling_sample_count,
    count(*) FILTER (source_kind = 'ohlc' AND NOT coalesce(
        open BETWEEN low AND high AND close BETWEEN low AND high, false)) OVER kind
        AS invalid_ohlc_records,
    (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(max(timestamp) OVER kind)) / 1e6
        AS freshness_lag_seconds
FROM $measured_rates
WINDOW kind AS (PARTITION BY data_source, source_kind)
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY data_source, currency_pair)
