WITH flagged AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY data_source, source_kind, currency_pair, timestamp) > 1
            AS is_repeat,
        NOT coalesce(close > 0, false) AS bad_close,
        NOT coalesce(regexp_full_match(currency_pair, '[A-Z]{3}/[A-Z]{3}'), false) AS bad_pair,
        NOT coalesce(open BETWEEN low AND high, false) OR close NOT BETWEEN low AND high AS bad_bar
    FROM fx_rate_replica
)
SELECT
    data_source, source_kind,
    count(*) AS total_records,
    count(*) FILTER (is_repeat) AS duplicate_records,
    count(*) FILTER (bad_close) AS invalid_close_records,
    count(*) FILTER (bad_pair) AS invalid_currency_pair_records,
    count(*) FILTER (source_kind = 'ohlc' AND bad_bar) AS invalid_ohlc_records,
    max(timestamp) AS latest_record_timestamp,
    (epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(max(timestamp))) / 1e6
        AS freshness_lag_seconds
FROM flagged
GROUP BY ALL
