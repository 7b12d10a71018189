"""Replay stored tables through the streaming jobs in micro-batches, with one stop and restart."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from ratewright.model import DEFAULT_LOOKBACK, KEY_COLUMNS, RECORD_COLUMNS, JobRun
from ratewright.queries.defaults import RUN
from ratewright.queries.loading import open_store
from ratewright.session import run_concurrently
from ratewright.sources.folders import scratch_folder
from ratewright.sources.inputs import Inputs
from ratewright.streaming.extraction import DecodeStream, FailoverStream
from ratewright.streaming.loading import LatestRateStream, LoadStream, TrendStream
from ratewright.streaming.monitoring import AlertStream, QualityStream
from ratewright.streaming.replay import Replay, replay_with_restart


def stream_load(
    spark: SparkSession,
    data_dir: str,
    *,
    run: JobRun = RUN,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Stream the arrivals into the rate table and return its contents."""
    inputs = Inputs(spark, data_dir)
    store, arrivals_replay = run_concurrently(
        spark,
        lambda: open_store(inputs, None),
        lambda: Replay(inputs.arrivals(), "received_at"),
    )
    replay_with_restart(
        LoadStream(store, run.id, lookback, clock=lambda: run.time).start,
        arrivals_replay,
    )
    return store.rates.read().select(*RECORD_COLUMNS, "arrival_seq")


def stream_decode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the call log as a stream and return the raw records."""
    inputs = Inputs(spark, data_dir)
    job = DecodeStream(spark, scratch_folder(spark, "stream"), inputs.providers())
    replay_with_restart(job.start, Replay(inputs.responses(), "fetched_at"))
    return job.raw_records.read().select(
        "response_id", "position", "fetched_at", *RECORD_COLUMNS
    )


def stream_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests and responses and return the provider selected for each request."""
    inputs = Inputs(spark, data_dir)
    job = FailoverStream(spark, scratch_folder(spark, "stream"), inputs.providers())
    replays = run_concurrently(
        spark,
        lambda: Replay(inputs.requests(), "requested_at"),
        lambda: Replay(inputs.responses(), "fetched_at"),
    )
    replay_with_restart(job.start, *replays)
    output_columns = [
        "request_id",
        "provider",
        "response_id",
        "failure_count",
        "status",
    ]
    return job.outcomes.read().select(output_columns)


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrivals and return the latest valid rate of each series."""
    job = LatestRateStream(spark, scratch_folder(spark, "stream"))
    replay_with_restart(
        job.start, Replay(Inputs(spark, data_dir).arrivals(), "received_at")
    )
    return job.latest.read()


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the arrivals and return hourly data quality metrics per provider."""
    job = QualityStream(spark, scratch_folder(spark, "stream"))
    replay_with_restart(
        job.start, Replay(Inputs(spark, data_dir).arrivals(), "received_at")
    )
    return job.windows.read()


def stream_provider_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the call log and return the one-hour sliding windows in which a provider was failing."""
    job = AlertStream(spark, scratch_folder(spark, "stream"))
    replay_with_restart(
        job.start,
        Replay(Inputs(spark, data_dir).responses().drop("body"), "fetched_at"),
    )
    return job.alerts()


def stream_volatility_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the rates in ingestion order and return the trend mart."""
    rates_df = (
        Inputs(spark, data_dir)
        .rates()
        .select(*KEY_COLUMNS, "close", "ingested_at", "updated_at")
    )
    job = TrendStream(spark, scratch_folder(spark, "stream"))
    replay_with_restart(job.start, Replay(rates_df, "ingested_at"))
    return job.mart.read().drop("updated_at")
