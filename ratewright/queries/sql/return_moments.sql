SELECT
    data_source, currency_pair,
    count(log_return) AS n, avg(log_return) AS mu, stddev_samp(log_return) AS sigma
FROM $rates_in_order
GROUP BY ALL
HAVING count(*) >= 5
