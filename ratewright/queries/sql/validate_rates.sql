SELECT arrival_seq, data_source, currency_pair, timestamp, failure_reason FROM $validated_arrivals
