WITH versions AS (
    SELECT *, NULL AS arrival_seq FROM $stage_rates
    UNION ALL
    SELECT
        data_source, currency_pair, timestamp, source_kind, open, high, low, close, volume,
        arrival_seq
    FROM $screened_arrivals WHERE verdict = 'kept'
)
SELECT * FROM versions
QUALIFY row_number() OVER (
    PARTITION BY data_source, currency_pair, timestamp ORDER BY arrival_seq DESC NULLS LAST) = 1
