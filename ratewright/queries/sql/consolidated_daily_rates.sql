WITH chosen AS (
    SELECT
        currency_pair, rate_date, data_source, timestamp, c.source_kind, close,
        (count(*) OVER same_day)::INT AS providers
    FROM $daily_closes c JOIN fx_providers USING (data_source)
    WINDOW same_day AS (PARTITION BY currency_pair, rate_date)
    QUALIFY row_number() OVER (same_day ORDER BY priority, data_source) = 1
)
SELECT *, coalesce(data_source <> lag(data_source) OVER days, false) AS switched
FROM chosen
WINDOW days AS (PARTITION BY currency_pair ORDER BY rate_date)
