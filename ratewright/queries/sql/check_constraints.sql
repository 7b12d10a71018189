WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY data_source, currency_pair, timestamp) AS copies
    FROM fx_rate_replica
)
SELECT * FROM (
    SELECT data_source, currency_pair, timestamp, source_kind, close, unnest([
        if(data_source IS NULL, 'data_source_null', NULL),
        if(currency_pair IS NULL, 'currency_pair_null', NULL),
        if(timestamp IS NULL, 'timestamp_null', NULL),
        if(source_kind IS NULL, 'source_kind_null', NULL),
        if(close IS NULL, 'close_null', NULL),
        if(source_kind NOT IN ('ohlc', 'reference_rate'), 'kind_unknown', NULL),
        if(close <= 0, 'close_not_positive', NULL),
        if(source_kind = 'ohlc' AND open + high + low IS NULL, 'ohlc_incomplete', NULL),
        if(volume < 0, 'volume_negative', NULL),
        if(copies > 1 AND data_source || currency_pair IS NOT NULL AND timestamp IS NOT NULL,
            'key_repeated', NULL)
    ]) AS rule
    FROM counted
)
WHERE rule IS NOT NULL
