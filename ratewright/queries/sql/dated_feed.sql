-- The public feed and the offline samples, with the date of each row if it is a real one.
SELECT
    *,
    CASE WHEN regexp_full_match(rate_date, '\d{4}-\d\d-\d\d')
        THEN TRY_CAST(rate_date AS DATE) END AS real_date
FROM (
    SELECT *, false AS is_fallback FROM fx_reference_feed
    UNION ALL SELECT *, true FROM fx_offline_samples
)
