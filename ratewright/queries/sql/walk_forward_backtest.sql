WITH fitted AS (
    SELECT
        *,
        count(*) OVER earlier AS train_examples,
        y - regr_intercept(y, x) OVER earlier - regr_slope(y, x) OVER earlier * x AS miss
    FROM $return_pairs
    WINDOW earlier AS (
        PARTITION BY data_source, currency_pair ORDER BY month
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY train_examples >= 30 AND stddev_samp(x) OVER earlier > 1e-9
)
SELECT
    data_source, currency_pair, month, train_examples, count(*) AS test_examples,
    sqrt(avg(miss * miss)) AS model_rmse, sqrt(avg(y * y)) AS naive_rmse
FROM fitted
GROUP BY ALL
