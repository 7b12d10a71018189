WITH ranged AS (
    SELECT
        *,
        min(close) OVER whole AS lowest,
        greatest(max(close) OVER whole - min(close) OVER whole, 0.0001) AS span
    FROM $moving_averages
    WINDOW whole AS (PARTITION BY data_source, currency_pair)
)
SELECT
    data_source, currency_pair, timestamp, close, ma_7,
    (close - lowest) / span AS close_scaled, (ma_7 - lowest) / span AS ma_7_scaled
FROM ranged
