WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY base, quote ORDER BY rate_date, rate) - 1 AS position
    FROM $with_fallback
),
measured AS (
    SELECT
        *,
        avg(rate) OVER (pair ORDER BY position ROWS 6 PRECEDING) AS ma_7,
        min(rate) OVER pair AS lowest,
        greatest(max(rate) OVER pair - min(rate) OVER pair, 0.0001) AS span,
        count(*) OVER pair = count(DISTINCT rate_date) OVER pair AS keys_unique
    FROM numbered
    WINDOW pair AS (PARTITION BY base, quote)
)
SELECT
    base, quote, position, rate_date, rate, ma_7,
    (rate - lowest) / span AS rate_scaled,
    (ma_7 - lowest) / span AS ma_7_scaled,
    is_fallback, keys_unique,
    regexp_full_match(base, '[A-Z]{3}') AND regexp_full_match(quote, '[A-Z]{3}') AS pair_valid
FROM measured
