WITH fits AS (
    SELECT data_source, currency_pair, regr_intercept(y, x) AS intercept, regr_slope(y, x) AS phi
    FROM $return_pairs
    GROUP BY ALL
    HAVING count(*) >= 30 AND stddev_samp(x) > 1e-9
)
SELECT
    data_source, currency_pair, count(*) AS n, intercept, phi,
    sqrt(sum((y - intercept - phi * x) ** 2) / (n - 2)) AS residual_sd,
    intercept + phi * arg_max(y, timestamp) AS forecast_return,
    arg_max(close, timestamp) * exp(forecast_return) AS forecast_close
FROM $return_pairs JOIN fits USING (data_source, currency_pair)
GROUP BY data_source, currency_pair, intercept, phi
