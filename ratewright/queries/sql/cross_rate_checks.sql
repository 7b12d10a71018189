WITH closes AS (
    SELECT
        data_source, currency_pair, timestamp::DATE AS rate_date,
        left(currency_pair, 3) AS base, right(currency_pair, 3) AS quote,
        arg_max(close, timestamp) AS close
    FROM fx_rates
    WHERE isfinite(fx_rates.close) AND fx_rates.close > 0 AND base <> quote
        AND regexp_full_match(currency_pair, '[A-Z]{3}/[A-Z]{3}')
    GROUP BY ALL
),
legs AS (
    SELECT rate_date, source, target, median(rate) AS rate
    FROM (
        SELECT rate_date, base AS source, quote AS target, close AS rate FROM closes
        UNION ALL
        SELECT rate_date, quote, base, 1 / close FROM closes)
    GROUP BY ALL
),
implied AS (
    SELECT
        a.rate_date, a.source AS base, b.target AS quote,
        count(*) AS routes, median(a.rate * b.rate) AS implied_rate
    FROM legs a JOIN legs b ON a.rate_date = b.rate_date AND a.target = b.source
    GROUP BY ALL
)
SELECT
    data_source, currency_pair, rate_date, close, coalesce(routes, 0)::INTEGER AS routes,
    implied_rate, close / implied_rate - 1 AS deviation
FROM closes LEFT JOIN implied USING (rate_date, base, quote)
