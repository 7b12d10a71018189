"""Tests for provider response decoding, call classification and failover."""

from datetime import timedelta
from itertools import takewhile

import pytest
from pyspark.sql import functions as F

from ratewright.functions import json_values
from ratewright.model import REFERENCE_RATE, SERIES_COLUMNS
from ratewright.operators import decoding
from ratewright.operators.failover import with_failure_lists
from ratewright.plans.extraction import extract
from ratewright.queries import extraction, monitoring
from ratewright.queries.defaults import AS_OF
from ratewright.queries.sql import load_sql_definition
from ratewright.sources import payloads, schemas
from tests import brute_force
from tests.support import assert_rows_equal, at, group_rows, collect_rows

JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    dict: "object",
    list: "array",
    type(None): "null",
}


@pytest.mark.parametrize("layout", payloads.FORMATS)
def test_decoding_matches_json_parser_for_each_format(spark, data, layout):
    expected = [row for row in brute_force.records(data) if row["layout"] == layout]
    assert {row["readable"] for row in expected} == {True, False}
    assert_rows_equal(
        getattr(extraction, f"decode_{layout}")(spark, data.path), expected
    )


def test_landing_splits_records_into_raw_table_and_quarantine(spark, data, tmp_path):
    expected = brute_force.records(data)
    assert_rows_equal(
        extraction.decode_all_providers(spark, data.path, output_dir=tmp_path), expected
    )

    valid_rows = [row for row in expected if row["failure_reason"] is None]
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/raw_records"), valid_rows)
    rejected_rows = collect_rows(spark.read.parquet(f"{tmp_path}/raw_quarantine"))
    assert len({row["quarantine_id"] for row in rejected_rows}) == len(expected) - len(
        valid_rows
    )
    assert all(
        isinstance(brute_force.parse_json(row["payload"]), dict)
        for row in rejected_rows
    )


def test_calls_are_classified(spark, data):
    expected = brute_force.calls(data)
    assert len({call["error_category"] for call in expected}) >= 7
    assert_rows_equal(extraction.classify_responses(spark, data.path), expected)


def test_schema_drift_counts_each_response_once_per_field(spark, data):
    responses = [
        call
        for call in brute_force.calls(data)
        if call["error_category"] not in ("transport", "unknown provider", "bad json")
    ]
    observed_fields = []
    for call in responses:
        container = brute_force.get_container(call["answer"], call["layout"]) or []
        items = container.values() if isinstance(container, dict) else container
        nested_records = (
            []
            if call["layout"] == "rate_snapshot"
            else [("record", item) for item in items]
        )
        field_keys = {
            (level, field, JSON_TYPES[type(value)])
            for level, item in [("top", call["answer"]), *nested_records]
            if isinstance(item, dict)
            for field, value in item.items()
        }
        observed_fields += [
            call | dict(zip(("level", "field", "json_type"), key)) for key in field_keys
        ]
    responses_by_source = group_rows(responses, "data_source")
    expected = [
        calls[0]
        | {
            "responses": len(calls),
            "share": len(calls) / len(responses_by_source[key[:1]]),
        }
        | {"first_seen": calls[0]["fetched_at"], "last_seen": calls[-1]["fetched_at"]}
        for key, calls in group_rows(
            observed_fields, "data_source", "level", "field", "json_type"
        ).items()
    ]
    assert_rows_equal(extraction.payload_schema_drift(spark, data.path), expected)


def test_eligible_providers_preserve_requested_order(spark, data):
    expected = []
    for request in brute_force.outcomes(data):
        for position, name in enumerate(request["eligible"], 1):
            expected.append(
                request | {"data_source": name, "place": position, "error": None}
            )
        if not request["eligible"]:
            expected.append(request | {"data_source": None, "place": None})
    assert_rows_equal(extraction.eligible_providers(spark, data.path), expected)


@pytest.mark.parametrize("max_attempts", [1, 3])
def test_outcomes_list_failures_before_first_success(spark, data, max_attempts):
    actual = extraction.failover_outcomes(spark, data.path, max_attempts=max_attempts)
    assert_rows_equal(actual, brute_force.outcomes(data, max_attempts))


def test_extraction_writes_selected_provider_records_and_all_outcomes(
    spark, data, tmp_path
):
    outcomes = brute_force.outcomes(data)
    actual = extraction.extract_with_failover(spark, data.path, output_dir=tmp_path)

    assert_rows_equal(
        actual, [row for request in outcomes for row in request["records"]]
    )
    outcome_summaries = [
        row | {"error": row["error"] and row["error"].split(":")[0]} for row in outcomes
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/request_outcomes").drop("currency_pair"),
        outcome_summaries,
    )
    failures_df = spark.read.parquet(f"{tmp_path}/request_failures").select(
        "request_id", "failure"
    )
    assert_rows_equal(
        failures_df,
        [row | {"failure": message} for row in outcomes for message in row["failures"]],
    )


def expected_health(data) -> list[dict]:
    calls_by_source = group_rows(
        (c for c in brute_force.calls(data) if c["fetched_at"] <= AS_OF), "data_source"
    )
    rows = []
    for provider in data.rows("providers"):
        calls = calls_by_source[(provider["data_source"],)]
        last_fetched_at = {
            call["error_category"] is None: call["fetched_at"] for call in calls
        }
        consecutive_failures = len(
            list(takewhile(lambda call: call["error_category"], reversed(calls)))
        )
        rows.append(
            provider
            | {"calls": len(calls), "consecutive_failures": consecutive_failures}
            | {
                "last_success_at": last_fetched_at.get(True),
                "last_failure_at": last_fetched_at.get(False),
            }
            | {
                "is_down": consecutive_failures >= 3
                and AS_OF - last_fetched_at[False] < timedelta(hours=24)
            }
        )
    return rows


def test_provider_health(spark, data):
    assert_rows_equal(
        extraction.provider_health(spark, data.path), expected_health(data)
    )


def test_routing_skips_providers_that_are_down(spark, data):
    down_providers = {
        row["data_source"] for row in expected_health(data) if row["is_down"]
    }
    expected = []
    for request in brute_force.outcomes(data):
        skipped = len(list(takewhile(down_providers.__contains__, request["eligible"])))
        provider = next(iter(request["eligible"][skipped:]), None)
        statuses = (
            ("primary", "fallback") if provider else ("none eligible", "all down")
        )
        expected.append(
            request
            | {
                "provider": provider,
                "skipped": skipped,
                "status": statuses[skipped > 0],
            }
        )
    assert down_providers
    assert_rows_equal(extraction.route_requests(spark, data.path), expected)


def test_extraction_metrics(spark, data):
    expected = []
    for calls in group_rows(
        brute_force.calls(data), "run_id", *SERIES_COLUMNS
    ).values():
        errors = [call["error_category"] for call in calls if call["error_category"]]
        latencies = [
            call["latency_ms"] for call in calls if call["latency_ms"] is not None
        ]
        records = [row for call in calls for row in call["records"]]
        valid_timestamps = [
            row["timestamp"] for row in records if row["failure_reason"] is None
        ]
        lag = (
            (calls[-1]["fetched_at"] - max(valid_timestamps)).total_seconds()
            if valid_timestamps
            else None
        )
        expected.append(
            calls[0]
            | {
                "calls": len(calls),
                "retries": sum(call["attempt"] > 1 for call in calls),
            }
            | {
                "failed_calls": len(errors),
                "last_error_category": errors[-1] if errors else None,
            }
            | {
                "extracted_records": len(records),
                "rejected_records": len(records) - len(valid_timestamps),
            }
            | {"total_latency_ms": sum(latencies) if latencies else None}
            | {"freshness_lag_seconds": lag}
        )
    assert_rows_equal(monitoring.extraction_run_metrics(spark, data.path), expected)


def test_sla_alerts_report_stale_series_and_failed_requests(spark, data):
    stale_series = data.sql(f"""
        SELECT 'stale series' AS alert_type, data_source, currency_pair, NULL AS request_id,
            epoch(TIMESTAMPTZ '{AS_OF}' - max(timestamp)) AS lag_seconds, NULL AS message
        FROM (FROM fx_rates UNION ALL BY NAME FROM ({load_sql_definition("valid_arrivals")}))
        WHERE timestamp <= '{AS_OF}' GROUP BY ALL HAVING lag_seconds > 72 * 3600""")
    failed_requests = [
        request
        | {"alert_type": "failed request", "data_source": None, "lag_seconds": None}
        | {
            "currency_pair": "{base}/{quote}".format(**request).upper(),
            "message": request["error"],
        }
        for request in brute_force.outcomes(data)
        if request["error"]
    ]
    assert stale_series and failed_requests
    assert_rows_equal(
        monitoring.sla_alerts(spark, data.path), stale_series + failed_requests
    )


# Fake providers: one unavailable, one with OHLC bars, one with reference rates only and one
# with a custom payload format.
API_RESPONSES = {
    "silent": ("bar_list", None),
    "bars": (
        "bar_list",
        '{"values": [{"datetime": "2025-03-07", "open": 2, "high": 4, "low": 1, "close": 3}]}',
    ),
    "fixing": ("rate_list", '[{"date": "2025-03-07", "quote": "SEK", "rate": 3}]'),
    "newcomer": ("ticks", '{"ticks": [{"t": 86400, "mid": "3.5"}]}'),
}


def run_extraction(spark, provider_names, require_ohlc, **options):
    call = {"request_id": 1, "base": "CHF", "quote": "SEK", "attempt": 1}
    providers, responses = [], []
    for response_id, (name, (payload_format, body)) in enumerate(API_RESPONSES.items()):
        source = {"data_source": name}
        providers.append(
            source
            | {
                "payload_format": payload_format,
                "supports_ohlc": payload_format == "bar_list",
            }
        )
        response = {"body": body, "transport_error": None if body else "no route"}
        responses.append(call | source | response | {"response_id": response_id})
    request = call | {"providers": provider_names, "require_ohlc": require_ohlc}
    result = extract(
        spark.createDataFrame([request], schemas.REQUESTS),
        spark.createDataFrame(responses, schemas.RESPONSES),
        spark.createDataFrame(providers, schemas.PROVIDERS),
        **options,
    )
    return with_failure_lists(result.outcomes, result.failures).first(), collect_rows(
        result.records
    )


def test_ohlc_request_skips_unavailable_and_reference_rate_providers(spark):
    outcome, [record] = run_extraction(
        spark, ["silent", "fixing", "bars"], require_ohlc=True
    )
    assert (outcome.provider, outcome.failures) == (
        "bars",
        ["silent: attempt 1: no route"],
    )
    assert (record["open"], record["close"]) == (2, 3)


def test_ohlc_request_fails_when_only_reference_rates_are_available(spark):
    outcome, records = run_extraction(spark, ["fixing"], require_ohlc=True)
    assert (outcome.error, records) == (
        "No provider satisfies the requested capabilities",
        [],
    )


def test_reference_rate_has_null_open_high_low_and_volume(spark):
    _, [record] = run_extraction(spark, ["fixing", "bars"], require_ohlc=False)
    assert [record[name] for name in ("open", "high", "low", "volume")] == [None] * 4


def test_custom_payload_format_needs_only_definition_and_registry_row(spark):
    ticks_format = payloads.PayloadFormat(
        source_kind=REFERENCE_RATE,
        entries=lambda payload: payloads.array_entries(
            payloads.get_member(payload, "ticks")
        ),
        fields=payloads.object_fields(time="t", close="mid"),
        timestamp=lambda raw_time: F.timestamp_seconds(json_values.as_number(raw_time)),
    )
    outcome, _ = run_extraction(spark, ["newcomer"], require_ohlc=False)
    assert outcome.failures == ["newcomer: attempt 1: unknown provider"]

    formats = {**decoding.FORMATS, "ticks": ticks_format}
    _, [record] = run_extraction(
        spark, ["newcomer"], require_ohlc=False, formats=formats
    )
    assert (record["timestamp"], record["close"]) == (at("1970-01-02"), 3.5)


def test_circuit_breaker_state_is_replayed_at_each_request_and_call(
    spark, data, tmp_path
):
    registered_providers = {row["data_source"] for row in data.rows("providers")}
    calls_by_source = group_rows(brute_force.calls(data), "data_source")
    calls_by_request = group_rows(brute_force.calls(data), "request_id")

    def is_down(provider: str, as_of) -> bool:
        recent_calls = [
            call for call in calls_by_source[(provider,)] if call["fetched_at"] < as_of
        ][-3:]
        tripped = (
            provider in registered_providers
            and sum(bool(c["error_category"]) for c in recent_calls) == 3
        )
        return tripped and as_of - recent_calls[-1]["fetched_at"] < timedelta(hours=24)

    expected = []
    for request in brute_force.outcomes(data):
        eligible, calls = (
            request["eligible"],
            calls_by_request[(request["request_id"],)],
        )
        available = [
            name for name in eligible if not is_down(name, request["requested_at"])
        ]
        skipped = eligible.index(available[0]) if available else len(eligible)
        statuses = (
            ["primary", "fallback"] if available else ["none eligible", "all down"]
        )
        calls_while_down = [
            call for call in calls if is_down(call["data_source"], call["fetched_at"])
        ]
        failed_calls = [call for call in calls_while_down if call["error_category"]]
        expected.append(
            request
            | {
                "provider": next(iter(available), None),
                "skipped": skipped,
                "calls": len(calls),
            }
            | {
                "status": statuses[skipped > 0],
                "calls_while_down": len(calls_while_down),
            }
            | {"good_while_down": len(calls_while_down) - len(failed_calls)}
            | {
                "wasted_latency_ms": sum(
                    call["latency_ms"] or 0 for call in failed_calls
                )
            }
        )
    assert_rows_equal(
        extraction.circuit_breaker_replay(spark, data.path, output_dir=tmp_path),
        expected,
    )
    expected_calls = [
        c for c in brute_force.calls(data) if is_down(c["data_source"], c["fetched_at"])
    ]
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/calls_while_down"), expected_calls
    )


def test_decoding_log_in_chunks_preserves_classification(spark, odd, monkeypatch):
    monkeypatch.setattr(decoding, "_CALLS_PER_SHARE", 10)
    assert_rows_equal(
        extraction.classify_responses(spark, odd.path), brute_force.calls(odd)
    )
