SELECT base, quote, real_date AS rate_date, rate, is_fallback
FROM $dated_feed
WHERE base IS NOT NULL AND quote IS NOT NULL AND isfinite(rate) AND rate > 0
    AND real_date IS NOT NULL AND (is_fallback OR real_date >= DATE '2025-09-03')
QUALIFY is_fallback = bool_and(is_fallback) OVER (PARTITION BY base, quote)
