SELECT
    data_source, currency_pair, count(*) AS n,
    quantile_cont(close, 0.05) AS p05, quantile_cont(close, 0.5) AS p50,
    quantile_cont(close, 0.95) AS p95
FROM fx_rates
GROUP BY ALL
