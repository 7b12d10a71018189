-- The measures of a full rebuild, in which the loaded table takes the place of the stored one.
WITH loaded AS (SELECT * FROM $incremental_load),
starts AS (
    SELECT data_source, currency_pair, min(timestamp) AS first_written
    FROM loaded WHERE action IN ('inserted', 'updated') GROUP BY ALL
),
rebuilt AS (WITH fx_rates AS (SELECT * FROM loaded) SELECT * FROM $measured_rates)
SELECT
    data_source, currency_pair, timestamp, close, daily_return, weekly_return, monthly_return,
    intraday_spread_pct, rolling_30_observation_volatility, ma_7, ma_30, ma_90, rolling_sample_count
FROM rebuilt JOIN starts USING (data_source, currency_pair)
WHERE timestamp >= first_written
