WITH announcements AS (
    SELECT currency, announced_at, rate_pct - expected_pct AS surprise
    FROM fx_policy_rates
    WHERE rate_pct IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY currency, announced_at ORDER BY decision_id DESC) = 1
),
pair_moves AS (
    SELECT
        currency, announced_at, surprise,
        if(left(currency_pair, 3) = currency, 1, -1) * ln(
            last(rate ORDER BY quoted_at, quote_id) FILTER (quoted_at >= announced_at)
            / last(rate ORDER BY quoted_at, quote_id) FILTER (quoted_at < announced_at)) AS move
    FROM announcements JOIN fx_event_quotes
        ON quoted_at >= announced_at - INTERVAL 1 HOUR AND quoted_at < announced_at + INTERVAL 1 HOUR
    WHERE currency IN (left(currency_pair, 3), right(currency_pair, 3))
        AND regexp_full_match(currency_pair, '[A-Z]{3}/[A-Z]{3}')
        AND left(currency_pair, 3) <> right(currency_pair, 3) AND isfinite(rate) AND rate > 0
    GROUP BY currency, announced_at, surprise, currency_pair
),
moves AS (
    SELECT unnest([currency, NULL]) AS currency, surprise, move
    FROM (
        SELECT currency, announced_at, surprise, avg(move) AS move FROM pair_moves
        WHERE surprise IS NOT NULL AND move IS NOT NULL GROUP BY ALL)
),
slopes AS (
    SELECT *, sum(surprise * move) OVER own / nullif(sum(surprise ^ 2) OVER own, 0) AS response
    FROM moves WINDOW own AS (PARTITION BY currency)
)
SELECT
    currency, count(*) AS announcements, response,
    sqrt(sum((move - response * surprise) ^ 2) / nullif(count(*) - 1, 0) / sum(surprise ^ 2))
        AS standard_error,
    if(abs(response) > 2 * standard_error, response, 0) AS applied_response
FROM slopes
GROUP BY currency, response
