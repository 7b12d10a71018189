-- Each two consecutive log returns of a series.
SELECT *, lag(log_return) OVER series AS x, log_return AS y
FROM $rates_in_order
WINDOW series AS (PARTITION BY data_source, currency_pair ORDER BY timestamp)
QUALIFY x IS NOT NULL
