"""Queries for provider response decoding and failover."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratewright.model import RECORD_COLUMNS, BackoffPolicy, CircuitBreakerPolicy
from ratewright.operators import call_log, decoding, failover
from ratewright.plans import extraction
from ratewright.queries.defaults import AS_OF, resolve_output_folder
from ratewright.sources.folders import materialize
from ratewright.sources.inputs import Inputs
from ratewright.sources.payloads import FORMATS


def _decode_format(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    records = decoding.decode_records(
        inputs.responses(), inputs.providers(), {name: FORMATS[name]}
    )
    return records.select(
        "response_id", "request_id", "position", *RECORD_COLUMNS, "readable"
    )


def decode_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode bars from date-keyed responses, starting at the call's lower time bound."""
    return _decode_format(spark, data_dir, "daily_bars")


def decode_bar_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode daily or intraday bars, with optional volume, from list-format responses."""
    return _decode_format(spark, data_dir, "bar_list")


def decode_rate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the requested quote currency's rate from each snapshot of latest rates."""
    return _decode_format(spark, data_dir, "rate_snapshot")


def decode_rate_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the requested quote currency's rates from lists of dated reference rates."""
    return _decode_format(spark, data_dir, "rate_list")


def decode_all_providers(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write every call's records to the raw or quarantine table; return each record's status."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return extraction.land_records(
        inputs.responses(), inputs.providers(), folder, as_of
    )


def classify_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record counts and error category for each call."""
    inputs = Inputs(spark, data_dir)
    decoded = decoding.decode_responses(inputs.responses(), inputs.providers())
    calls = decoding.classify_calls(decoded)
    result_columns = ["row_count", "invalid_count", "error_category"]
    return calls.select(
        "response_id", "request_id", "data_source", "attempt", *result_columns
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types sent by each provider to detect schema drift."""
    inputs = Inputs(spark, data_dir)
    return decoding.payload_schema_drift(inputs.responses(), inputs.providers())


def eligible_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eligible providers for each request, in failover order."""
    inputs = Inputs(spark, data_dir)
    return failover.explode_eligible_providers(
        failover.shortlist_providers(inputs.requests(), inputs.providers())
    )


def extract_with_failover(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    max_attempts: int = BackoffPolicy.max_attempts,
) -> DataFrame:
    """Write each request's outcome and the records from its first successful provider."""
    inputs = Inputs(spark, data_dir)
    logs = inputs.requests(), inputs.responses()
    result = extraction.extract(
        *logs, inputs.providers(), max_attempts, every_call=False
    )
    return extraction.write_extraction(result, resolve_output_folder(spark, output_dir))


def failover_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    max_attempts: int = BackoffPolicy.max_attempts,
) -> DataFrame:
    """Return each request's successful provider and preceding failures, or its final error."""
    inputs = Inputs(spark, data_dir)
    outcomes = extraction.compute_request_outcomes(
        inputs.requests(), inputs.responses(), inputs.providers(), max_attempts
    )
    return outcomes.select(
        "request_id", "provider", "record_count", "failures", "error"
    )


def provider_health(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Flag providers as temporarily down after three consecutive failures within the last day."""
    inputs = Inputs(spark, data_dir)
    calls = extraction.materialize_classified_calls(
        inputs.responses(), inputs.providers()
    )
    return call_log.compute_provider_health(calls, inputs.providers(), as_of)


def route_requests(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Select a provider for each request as if sent at `as_of`, avoiding unhealthy providers."""
    inputs = Inputs(spark, data_dir)
    health = materialize(provider_health(spark, data_dir, as_of=as_of))
    candidates = failover.shortlist_providers(inputs.requests(), inputs.providers())
    return failover.route_requests(candidates, health)


def circuit_breaker_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    breaker: CircuitBreakerPolicy = CircuitBreakerPolicy(),
) -> DataFrame:
    """Route by provider health at request time, and write the calls made to unhealthy providers."""
    inputs = Inputs(spark, data_dir)
    replay_inputs = inputs.requests(), inputs.responses(), inputs.providers()
    return extraction.replay_breaker(
        *replay_inputs, breaker, resolve_output_folder(spark, output_dir)
    )
