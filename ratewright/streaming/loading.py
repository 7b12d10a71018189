"""Streaming jobs that maintain the rate store, the latest rates table and the trend mart."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewright.model import DEFAULT_LOOKBACK, KEY_COLUMNS, SERIES_COLUMNS, JobRun
from ratewright.operators.measures import (
    recompute_measures,
    get_revision_context,
    get_revision_starts,
)
from ratewright.operators.merging import BY_ARRIVAL_ORDER
from ratewright.operators.relational import get_last_n_per_key
from ratewright.operators.validation import is_not_future_dated, valid_arrivals
from ratewright.operators.watermarks import propose_watermarks
from ratewright.plans.loading import commit_watermarks, persist_arrivals
from ratewright.plans.marts import ROLLING_SCHEMA, MonthIndex
from ratewright.session import run_concurrently
from ratewright.sources import schemas
from ratewright.sources.folders import materialize
from ratewright.sources.store import RateStore
from ratewright.sources.tables import Table, partition_by_month
from ratewright.streaming.runtime import start_stream


class LoadStream:
    """Incrementally loads arrivals into a store, with quarantine and watermarks.

    The result is independent of micro-batch boundaries: the lookback is measured from a snapshot of
    the watermarks at the stream's first start, and each key keeps its highest `arrival_seq`
    regardless of payload hashes. `clock` provides the upper time bound for each micro-batch.
    """

    def __init__(
        self,
        store: RateStore,
        name: str,
        lookback: timedelta = DEFAULT_LOOKBACK,
        clock: Callable[[], datetime] = lambda: datetime.now(UTC),
    ) -> None:
        self._store = store
        self._name = name
        self._lookback = lookback
        self._clock = clock
        self._folder = f"{store.folder}/streams/{name}"
        self._first_marks = Table(
            store.spark, f"{self._folder}/first_marks", schemas.WATERMARKS
        )
        if not self._first_marks.exists():
            self._first_marks.replace(store.watermarks.read())

    def start(self, arrivals: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from the checkpoint for this stream name if one exists."""
        return start_stream(arrivals, self.handle, self._folder, interval)

    def handle(self, arrivals: DataFrame, batch_id: int) -> None:
        """Load a micro-batch and commit its watermarks."""
        run = JobRun(f"{self._name}-{batch_id}", self._clock())
        watermarks = self._first_marks.read()
        load = persist_arrivals(
            self._store, arrivals, watermarks, run, self._lookback, BY_ARRIVAL_ORDER
        )
        commit_watermarks(self._store, propose_watermarks(load.changes, run))


class LatestRateStream:
    """Maintains the latest valid rate for each series in the `latest` table.

    The state holds one row per series. A correction to the latest observation replaces it; a
    late-arriving older observation does not.
    """

    _SCHEMA = f"""
        {schemas.KEY}, source_kind string, close double, arrival_seq bigint,
        received_at timestamp"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self.latest = Table(spark, f"{folder}/latest_rates", self._SCHEMA)

    def start(self, arrivals: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, restoring state from its checkpoint if one exists."""
        candidate = F.struct(
            "timestamp", "arrival_seq", "source_kind", "close", "received_at"
        )
        latest_rates = (
            valid_arrivals(arrivals)
            .filter(is_not_future_dated())
            .groupBy(SERIES_COLUMNS)
            .agg(F.max(candidate).alias("newest"))
            .select(*SERIES_COLUMNS, "newest.*")
        )
        return start_stream(latest_rates, self._write, self._folder, interval)

    def _write(self, updates: DataFrame, batch_id: int) -> None:
        self.latest.upsert(materialize(updates), SERIES_COLUMNS)


class TrendStream:
    """Maintains returns, moving averages and volatility in `mart` as rates arrive in any order.

    The mart stores closing prices, so no separate history is needed. A late row triggers
    recomputation of subsequent rows. Each key keeps the version with the latest `updated_at`,
    regardless of arrival order.
    """

    _SCHEMA = f"""
        {schemas.KEY}, close double, daily_return double, {ROLLING_SCHEMA}, updated_at timestamp"""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._months = MonthIndex(spark, folder)
        self.mart = Table(
            spark,
            f"{folder}/trends",
            self._SCHEMA,
            partition_by_month("timestamp"),
            KEY_COLUMNS,
        )

    def start(self, rates: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        return start_stream(rates, self.handle, self._folder, interval)

    def handle(self, rates: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch of new or corrected rates into the mart."""
        closes = rates.select(*KEY_COLUMNS, "close", "updated_at")
        revision_starts = materialize(get_revision_starts(closes))
        history = self.mart.read(near=self._months.needed(revision_starts)).select(
            closes.columns
        )
        versions = history.withColumn("is_new", F.lit(False)).union(
            closes.withColumn("is_new", F.lit(True))
        )
        context = get_revision_context(versions, revision_starts)
        context = materialize(
            get_last_n_per_key(context, KEY_COLUMNS, ["updated_at", "is_new", "close"])
        )
        run_concurrently(
            rates.sparkSession,
            lambda: self._months.update(context),
            lambda: self.mart.upsert(
                materialize(recompute_measures(context)), KEY_COLUMNS
            ),
        )
