-- Each distinct arrival, normalised, with the first rule that it breaks.
WITH spelled AS (
    SELECT DISTINCT *, replace(replace(upper(currency_pair), '-', '/'), '_', '/') AS slashed
    FROM fx_arrivals
),
normalised AS (
    SELECT
        * EXCLUDE (currency_pair, slashed),
        currency_pair AS pair_as_sent,
        CASE WHEN length(slashed) = 6 AND NOT contains(slashed, '/')
            THEN left(slashed, 3) || '/' || right(slashed, 3) ELSE slashed END AS currency_pair,
        CASE WHEN regexp_full_match(
                timestamp_text,
                '\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN TRY_CAST(
                regexp_replace(timestamp_text, '^(.{16})([Z+-])', '\1:00\2') AS TIMESTAMPTZ)
            END AS timestamp,
        nullif(open, 'NaN') AS o, nullif(high, 'NaN') AS h, nullif(low, 'NaN') AS l,
        nullif(close, 'NaN') AS c
    FROM spelled
)
SELECT
    * EXCLUDE (o, h, l, c),
    CASE
        WHEN NOT coalesce(regexp_full_match(currency_pair, '[A-Z]{3}/[A-Z]{3}'), false)
            THEN 'Invalid currency pair: ' || coalesce(currency_pair, '')
        WHEN timestamp IS NULL THEN 'timestamp must be timezone-aware'
        WHEN close IS NULL OR c <= 0 THEN 'close/reference rate must be positive'
        WHEN source_kind = 'ohlc' AND (open IS NULL OR high IS NULL OR low IS NULL)
            THEN 'OHLC source requires open/high/low'
        WHEN source_kind = 'ohlc' AND (o <= 0 OR h <= 0 OR l <= 0)
            THEN 'OHLC values must be positive'
        WHEN source_kind = 'ohlc' AND (h < o OR h < l OR h < c)
            THEN 'high is inconsistent with OHLC values'
        WHEN source_kind = 'ohlc' AND (l > o OR l > h OR l > c)
            THEN 'low is inconsistent with OHLC values'
        WHEN volume < 0 THEN 'volume cannot be negative'
        WHEN NOT (isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
            AND isfinite(volume)) THEN 'non-finite value'
        WHEN coalesce(source_kind, '') NOT IN ('ohlc', 'reference_rate') THEN 'unknown source_kind'
    END AS failure_reason
FROM normalised
