"""Monitoring queries for providers, extractions and loads."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ratewright.model import DEFAULT_LOOKBACK, KEY_COLUMNS
from ratewright.operators import call_log, decoding, monitoring, watermarks
from ratewright.operators.merging import BY_CONTENT, plan_changes
from ratewright.operators.validation import (
    deduplicate_arrivals,
    valid_arrivals,
    validate_arrivals,
)
from ratewright.plans.extraction import extract, compute_request_outcomes
from ratewright.queries.defaults import AS_OF
from ratewright.sources.folders import materialize
from ratewright.sources.inputs import Inputs


def retry_backoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit retry delays against the backoff policy to find retry storms and excess attempts."""
    return call_log.retry_backoff_audit(Inputs(spark, data_dir).responses())


def provider_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past provider outages with their duration, impact and recovery time."""
    return call_log.provider_outages(Inputs(spark, data_dir).responses())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily calls, failures, throttling and approximate latency percentiles per provider."""
    return call_log.compute_daily_service_levels(Inputs(spark, data_dir).responses())


def extraction_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report calls, retries, records, latency, last error and freshness per run, provider and pair."""
    inputs = Inputs(spark, data_dir)
    decoded_df = decoding.decode_responses(inputs.responses(), inputs.providers())
    return monitoring.compute_extraction_metrics(decoding.classify_calls(decoded_df))


def load_run_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Dry-run the load and report arrival outcomes per run, provider and pair."""
    inputs = Inputs(spark, data_dir)
    validated_df = validate_arrivals(deduplicate_arrivals(inputs.arrivals()))
    required_columns = [
        "run_id",
        "arrival_seq",
        *KEY_COLUMNS,
        "provider_payload_hash",
        "failure_reason",
        "verdict",
    ]
    classified_df = watermarks.classify_by_lookback(
        validated_df, inputs.watermarks(), as_of, lookback
    )
    classified_df = materialize(classified_df.select(required_columns))
    changes_df = plan_changes(
        classified_df.filter(watermarks.is_loadable()), inputs.rates(), as_of
    )
    return monitoring.compute_load_metrics(classified_df, changes_df)


def run_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Dry-run the ingestion and report each run's calls and planned changes to the rate table."""
    inputs = Inputs(spark, data_dir)
    logs = inputs.requests(), inputs.responses()
    extraction = extract(*logs, inputs.providers(), tolerate_invalid=True)
    classified_df = watermarks.classify_by_lookback(
        extraction.records, inputs.watermarks(), as_of, lookback
    )
    classified_df = materialize(classified_df)
    changes_df = plan_changes(
        classified_df.filter(watermarks.is_loadable()),
        inputs.rates(),
        as_of,
        BY_CONTENT,
    )
    return monitoring.compute_ingestion_metrics(
        extraction.calls, classified_df, changes_df
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each candidate lookback would miss, per provider."""
    inputs = Inputs(spark, data_dir)
    arrivals_df = valid_arrivals(deduplicate_arrivals(inputs.arrivals()))
    return watermarks.profile_late_arrivals(arrivals_df, inputs.watermarks())


def sla_alerts(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """An alert for each series with nothing newer than 72 hours, and for each failed request."""
    inputs = Inputs(spark, data_dir)
    observed_keys_df = (
        inputs.rates()
        .select(KEY_COLUMNS)
        .unionByName(valid_arrivals(inputs.arrivals()).select(KEY_COLUMNS))
    )
    outcomes_df = compute_request_outcomes(
        inputs.requests(), inputs.responses(), inputs.providers()
    )
    return monitoring.sla_alerts(observed_keys_df, outcomes_df, as_of)
