SELECT data_source, currency_pair, pair_as_sent, count(*) AS arrivals
FROM $validated_arrivals
GROUP BY ALL
