"""Streaming data quality and transport failure metrics per provider and time window.

Each micro-batch is aggregated into per-window increments, which are merged into the stored totals.
Windows never close, so late data is always counted.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewright.functions.times import add_duration
from ratewright.operators.decoding import deduplicate_responses
from ratewright.operators.validation import is_valid, validate_arrivals
from ratewright.sources.folders import materialize
from ratewright.sources.tables import Table, partition_by_month
from ratewright.streaming.runtime import SeenIds, start_stream

_WINDOW_KEY = ["data_source", "window_start"]
_WINDOW_SCHEMA = "data_source string, window_start timestamp"


class WindowTotals:
    """Per-window totals. Each row tracks the last applied batch ID to prevent double counting."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        schema = f"{_WINDOW_SCHEMA}, {schema}, batch_id bigint"
        self._table = Table(spark, path, schema, partition_by_month("window_start"))

    def read(self) -> DataFrame:
        """Return the totals for each window."""
        return self._table.read().drop("batch_id")

    def add(self, increments: DataFrame, aggs: list[Column], batch_id: int) -> None:
        """Merge a micro-batch's increments, skipping windows where it was already applied."""
        last_batch = F.col("batch_id")
        totals = (
            self._table.read(near=increments)
            .unionByName(increments, allowMissingColumns=True)
            .groupBy(_WINDOW_KEY)
            .agg(
                *aggs,
                F.bool_or(last_batch.isNull()).alias("touched"),
                F.max(last_batch).alias("batch_id"),
            )
            .filter(F.col("touched") & (last_batch.isNull() | (last_batch < batch_id)))
        )
        self._table.upsert(
            materialize(totals.withColumn("batch_id", F.lit(batch_id))), _WINDOW_KEY
        )


def _sum_aggregates(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


class QualityStream:
    """Counts total, duplicate, rejected and late arrivals per provider and hour in `windows`."""

    _SCHEMA = """
        deliveries bigint, repeats bigint, rejected bigint, late bigint,
        latest_record_timestamp timestamp"""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        late_after: timedelta = timedelta(hours=48),
    ) -> None:
        self._folder = folder
        self._late_after = late_after
        self._seen = SeenIds(spark, folder, "arrival_seq", "received_at")
        self.windows = WindowTotals(spark, f"{folder}/quality_windows", self._SCHEMA)

    def start(self, arrivals: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        return start_stream(arrivals, self.handle, self._folder, interval)

    def handle(self, arrivals: DataFrame, batch_id: int) -> None:
        """Update the data quality metrics from a micro-batch."""
        arrival_counts = arrivals.groupBy(arrivals.columns).agg(
            F.count("*").alias("deliveries")
        )
        is_new = F.col("is_new")
        is_late = F.col("received_at") > add_duration("timestamp", self._late_after)
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
        increments = materialize(
            validate_arrivals(self._seen.flag_new(arrival_counts, arrivals)).select(
                "arrival_seq",
                "received_at",
                "is_new",
                "data_source",
                hour.alias("window_start"),
                "deliveries",
                (F.col("deliveries") - _indicator(is_new)).alias("repeats"),
                _indicator(is_new & ~is_valid()).alias("rejected"),
                _indicator(is_new & is_valid() & is_late).alias("late"),
                F.when(is_valid(), F.col("timestamp")).alias("latest_record_timestamp"),
            )
        )
        aggs = _sum_aggregates("deliveries", "repeats", "rejected", "late")
        aggs.append(F.max("latest_record_timestamp").alias("latest_record_timestamp"))
        self.windows.add(increments, aggs, batch_id)
        self._seen.remember(increments.filter(is_new))


class AlertStream:
    """Counts calls and transport failures per provider and sliding one-hour window in `windows`."""

    _SCHEMA = "calls bigint, failures bigint"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._seen = SeenIds(spark, folder, "response_id", "fetched_at")
        self.windows = WindowTotals(spark, f"{folder}/call_windows", self._SCHEMA)

    def start(
        self, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query or resume from its checkpoint. Response bodies are never read."""
        calls = responses.select(
            "response_id", "data_source", "fetched_at", "transport_error"
        )
        return start_stream(calls, self.handle, self._folder, interval)

    def handle(self, calls: DataFrame, batch_id: int) -> None:
        """Update the call and failure counts from a micro-batch."""
        new_calls = materialize(
            self._seen.flag_new(deduplicate_responses(calls), calls).filter("is_new")
        )
        increments = new_calls.select(
            "data_source",
            F.window("fetched_at", "1 hour", "15 minutes")["start"].alias(
                "window_start"
            ),
            F.lit(1).alias("calls"),
            _indicator(F.isnotnull("transport_error")).alias("failures"),
        )
        self.windows.add(increments, _sum_aggregates("calls", "failures"), batch_id)
        self._seen.remember(new_calls)

    def alerts(self, min_failures: int = 3, min_failure_rate: float = 0.5) -> DataFrame:
        """Return windows that meet both thresholds. Later successful calls can clear an alert."""
        failure_rate = F.col("failures") / F.col("calls")
        is_failing = (F.col("failures") >= min_failures) & (
            failure_rate >= min_failure_rate
        )
        return (
            self.windows.read()
            .filter(is_failing)
            .withColumn("failure_share", failure_rate)
        )
