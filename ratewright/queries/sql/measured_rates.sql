-- Every stored rate with all the measures of the marts.
SELECT
    *,
    close / arg_min(close, timestamp) OVER (
        PARTITION BY data_source, currency_pair, yearweek(rate_date)) - 1 AS weekly_return,
    close / arg_min(close, timestamp) OVER (
        PARTITION BY data_source, currency_pair, month) - 1 AS monthly_return,
    if(source_kind = 'ohlc' AND low <> 0, (high - low) / low, NULL) AS intraday_spread_pct,
    stddev_samp(daily_return) OVER (series ROWS 29 PRECEDING) AS rolling_30_observation_volatility,
    avg(close) OVER (series ROWS 6 PRECEDING) AS ma_7,
    avg(close) OVER (series ROWS 29 PRECEDING) AS ma_30,
    avg(close) OVER (series ROWS 89 PRECEDING) AS ma_90,
    count(*) OVER (series ROWS 89 PRECEDING) AS rolling_sample_count
FROM $rates_in_order
WINDOW series AS (PARTITION BY data_source, currency_pair ORDER BY timestamp)
