SELECT * EXCLUDE (rate_date, month, position, log_return) FROM $rates_in_order
