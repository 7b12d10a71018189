WITH neighbours AS (
    SELECT data_source, currency_pair, lag(rate_date) OVER series AS after_date,
        rate_date AS before_date
    FROM $daily_closes
    WINDOW series AS (PARTITION BY data_source, currency_pair ORDER BY timestamp)
),
absent AS (
    SELECT *, after_date + unnest(range(1, before_date - after_date))::INT AS day FROM neighbours
)
SELECT data_source, currency_pair, after_date, before_date, count(*)::INT AS missing_weekdays
FROM absent
WHERE isodow(day) <= 5
GROUP BY ALL
