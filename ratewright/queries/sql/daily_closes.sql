-- The last row of each series on each UTC day.
SELECT * FROM $rates_in_order
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY data_source, currency_pair, rate_date)
