"""Explicit schemas for the input tables. Schema inference is never used."""

SERIES = "data_source string, currency_pair string"
KEY = f"{SERIES}, timestamp timestamp"
CONTENT = "source_kind string, open double, high double, low double, close double, volume double"
RECORD = f"{KEY}, {CONTENT}"

PROVIDERS = """
    data_source string, priority int, payload_format string, source_kind string,
    supports_ohlc boolean, supports_volume boolean, supports_historical boolean,
    frequency string, requires_api_key boolean"""

REQUESTS = """
    request_id bigint, run_id string, requested_at timestamp, base string, quote string,
    since timestamp, require_ohlc boolean, providers array<string>"""

RESPONSES = """
    response_id bigint, request_id bigint, run_id string, data_source string, attempt int,
    base string, quote string, since timestamp, fetched_at timestamp, latency_ms bigint,
    http_status int, transport_error string, body string"""

ARRIVALS = f"""
    arrival_seq bigint, run_id string, received_at timestamp, {SERIES}, timestamp_text string,
    {CONTENT}, provider_payload_hash string"""

RATES = f"{RECORD}, provider_payload_hash string, ingested_at timestamp, updated_at timestamp"

LINEAGE = """struct<
    record_version: int, decoder_version: string, response_id: bigint, position: int,
    run_id: string, fetched_at: timestamp, payload_sha256: string>"""

WATERMARKS = f"{SERIES}, watermark timestamp, last_successful_run_id string, updated_at timestamp"

REJECTION = f"""
    {SERIES}, source_timestamp timestamp, failure_reason string, payload string,
    quarantined_at timestamp"""

QUARANTINE = f"quarantine_id bigint, {REJECTION}"

DATED_RATES = "rate_date string, base string, quote string, rate double"

POLICY_RATES = """
    decision_id bigint, currency string, announced_at timestamp, rate_pct double,
    expected_pct double"""

EVENT_QUOTES = "quote_id bigint, currency_pair string, quoted_at timestamp, rate double"
