SELECT *, (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(timestamp)) / 1e6 AS age_seconds
FROM $stage_rates
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY data_source, currency_pair)
