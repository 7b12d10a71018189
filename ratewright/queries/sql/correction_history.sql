WITH entries AS (
    SELECT
        data_source, currency_pair, timestamp, arrival_seq,
        source_kind, open, high, low, close, volume, received_at AS known_from
    FROM $valid_arrivals
    UNION ALL
    SELECT
        data_source, currency_pair, timestamp, NULL,
        source_kind, open, high, low, close, volume, updated_at
    FROM fx_rates SEMI JOIN $valid_arrivals USING (data_source, currency_pair, timestamp)
),
starts AS (
    SELECT * FROM entries
    WINDOW k AS (
        PARTITION BY data_source, currency_pair, timestamp ORDER BY arrival_seq NULLS FIRST)
    QUALIFY (source_kind, open, high, low, close, volume)
        IS DISTINCT FROM lag((source_kind, open, high, low, close, volume)) OVER k
)
SELECT
    data_source, currency_pair, timestamp, (row_number() OVER k)::INT AS version, arrival_seq,
    source_kind, open, high, low, close, volume, known_from, lead(known_from) OVER k AS known_to
FROM starts
WINDOW k AS (PARTITION BY data_source, currency_pair, timestamp ORDER BY arrival_seq NULLS FIRST)
