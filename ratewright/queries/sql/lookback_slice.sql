SELECT arrival_seq, data_source, currency_pair, timestamp, window_start, verdict
FROM $screened_arrivals
