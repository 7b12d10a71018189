WITH days AS (
    SELECT
        data_source, currency_pair, rate_date,
        bool_and(source_kind = 'ohlc') AS all_bars,
        count(*) AS observations,
        first(open ORDER BY timestamp) AS open, max(high) AS high, min(low) AS low,
        last(close ORDER BY timestamp) AS close, sum(volume) AS volume
    FROM $rates_in_order
    GROUP BY ALL
)
SELECT
    data_source, currency_pair, rate_date,
    if(all_bars, 'ohlc', 'reference_rate') AS source_kind, observations,
    if(all_bars, open, NULL) AS open, if(all_bars, high, NULL) AS high,
    if(all_bars, low, NULL) AS low, close, volume,
    close / lag(close) OVER (PARTITION BY data_source, currency_pair ORDER BY rate_date) - 1
        AS daily_return
FROM days
