SELECT
    base, quote,
    count(*) AS row_count,
    count(*) = count(DISTINCT [rate_date]) AS keys_unique,
    bool_and(coalesce(rate > 0 AND NOT isnan(rate), false)) AS rates_positive,
    coalesce(regexp_full_match(base, '[A-Z]{3}') AND regexp_full_match(quote, '[A-Z]{3}'), false)
        AS pair_valid,
    bool_and(real_date IS NOT NULL) AS dates_valid
FROM $dated_feed
WHERE NOT is_fallback
GROUP BY base, quote
