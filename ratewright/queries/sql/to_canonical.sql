SELECT
    'reference_feed' AS data_source,
    replace(replace(upper(base || '/' || quote), '-', '/'), '_', '/') AS currency_pair,
    real_date::TIMESTAMP AT TIME ZONE 'UTC' AS timestamp,
    'reference_rate' AS source_kind,
    NULL::DOUBLE AS open, NULL::DOUBLE AS high, NULL::DOUBLE AS low,
    rate AS close,
    NULL::DOUBLE AS volume
FROM $dated_feed
WHERE NOT is_fallback
