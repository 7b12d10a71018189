WITH moves AS (
    SELECT
        data_source, month, currency_pair, count(*) AS observations,
        arg_max(close, timestamp) / arg_min(close, timestamp) - 1 AS monthly_return
    FROM $rates_in_order
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT
    data_source, month,
    (row_number() OVER (
        PARTITION BY data_source, month
        ORDER BY round(abs(monthly_return), 10) DESC, currency_pair))::INT AS place,
    currency_pair, observations, monthly_return
FROM moves
QUALIFY place <= 10
