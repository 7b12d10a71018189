"""Queries for loading new, late-arriving and corrected records, and for inspecting loads.

Loads write to a store in `output_dir`, which is seeded from the stored tables in `data_dir`.
Reusing an `output_dir` resumes from that store's existing state.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from ratewright.model import (
    DEFAULT_LOOKBACK,
    KEY_COLUMNS,
    STORED_COLUMNS,
    BackoffPolicy,
    JobRun,
)
from ratewright.operators import history, merging, watermarks
from ratewright.operators.validation import deduplicate_arrivals, valid_arrivals
from ratewright.plans import loading
from ratewright.plans.extraction import extract
from ratewright.queries.defaults import AS_OF, RUN, resolve_output_folder
from ratewright.session import run_concurrently
from ratewright.sources.folders import materialize
from ratewright.sources.inputs import Inputs
from ratewright.sources.store import RateStore
from ratewright.sources.tables import overwrite_table


def open_store(inputs: Inputs, output_dir: str | None) -> RateStore:
    """Open the store in `output_dir`, seeding it from the tables in `inputs` if it is new."""
    store = RateStore(inputs.spark, resolve_output_folder(inputs.spark, output_dir))
    return store.seed(inputs.rates(), inputs.watermarks(), inputs.quarantine())


def _read_rates_with_actions(store: RateStore, changes: DataFrame) -> DataFrame:
    return merging.with_actions(store.rates.read().select(STORED_COLUMNS), changes)


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run: JobRun = RUN,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Load the arrivals and return the updated rate table with each row's merge action."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir)
    result = loading.load_arrivals(store, inputs.arrivals(), run, lookback)
    return _read_rates_with_actions(store, result.changes)


def ingest_responses(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run: JobRun = RUN,
    lookback: timedelta = DEFAULT_LOOKBACK,
    max_attempts: int = BackoffPolicy.max_attempts,
) -> DataFrame:
    """Ingest raw provider responses and return the rate table with each row's merge action."""
    store, result = _ingest(
        Inputs(spark, data_dir), output_dir, run, lookback, max_attempts
    )
    return _read_rates_with_actions(store, result.changes).drop("provider_payload_hash")


def record_lineage(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run: JobRun = RUN,
    lookback: timedelta = DEFAULT_LOOKBACK,
    max_attempts: int = BackoffPolicy.max_attempts,
) -> DataFrame:
    """Ingest provider responses and return each stored rate with its decoder and source call."""
    store, _ = _ingest(Inputs(spark, data_dir), output_dir, run, lookback, max_attempts)
    return merging.flatten_lineage(store.rates.read())


def _ingest(
    inputs: Inputs,
    output_dir: str | None,
    run: JobRun,
    lookback: timedelta,
    max_attempts: int,
) -> tuple[RateStore, loading.LoadResult]:
    extraction_inputs = inputs.requests(), inputs.responses(), inputs.providers()
    store, extraction = run_concurrently(
        inputs.spark,
        lambda: open_store(inputs, output_dir),
        lambda: extract(*extraction_inputs, max_attempts, tolerate_invalid=True),
    )
    return store, loading.load_extraction(store, extraction, run, lookback)


def upsert_rates(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run: JobRun = RUN,
) -> DataFrame:
    """Backfill all valid arrivals regardless of age; return the rate table with merge actions."""
    inputs = Inputs(spark, data_dir)
    store = RateStore(spark, resolve_output_folder(spark, output_dir)).seed(
        inputs.rates()
    )
    return _read_rates_with_actions(
        store, loading.backfill(store, inputs.arrivals(), run)
    )


def scheduled_load_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    lookback: timedelta = DEFAULT_LOOKBACK,
    through: date | None = None,
) -> DataFrame:
    """Catch up on daily loads and return the final rate table with each row's write count."""
    inputs = Inputs(spark, data_dir)
    store = open_store(inputs, output_dir)
    loading.catch_up(store, inputs.arrivals(), lookback, through)
    return (
        store.rates.read()
        .select(*STORED_COLUMNS, "write_count")
        .fillna(0, ["write_count"])
    )


def resume_interrupted_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run: JobRun = RUN,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Simulate a failure before the watermark commit, rerun the load and count the stored rows."""
    inputs = Inputs(spark, data_dir)
    interrupted_store = open_store(inputs, output_dir)
    loading.persist_arrivals(
        interrupted_store,
        inputs.arrivals(),
        interrupted_store.watermarks.read(),
        run,
        lookback,
    )

    reopened_store = RateStore(spark, interrupted_store.folder)
    loading.load_arrivals(reopened_store, inputs.arrivals(), run, lookback)
    return reopened_store.census(run.time)


def lookback_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Classify each valid arrival as within its series' lookback, too late or future-dated."""
    inputs = Inputs(spark, data_dir)
    arrivals = valid_arrivals(deduplicate_arrivals(inputs.arrivals()))
    classified = watermarks.classify_by_lookback(
        arrivals, inputs.watermarks(), as_of, lookback
    )
    return classified.select("arrival_seq", *KEY_COLUMNS, "window_start", "verdict")


def advance_watermarks(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run: JobRun = RUN,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Write the watermarks that loading the arrivals would produce to `advanced_watermarks`."""
    inputs = Inputs(spark, data_dir)
    current_watermarks = inputs.watermarks()
    classified = watermarks.classify_by_lookback(
        valid_arrivals(inputs.arrivals()), current_watermarks, run.time, lookback
    )
    proposed = watermarks.propose_watermarks(
        classified.filter(watermarks.is_loadable()), run
    )
    path = f"{resolve_output_folder(spark, output_dir)}/advanced_watermarks"
    return overwrite_table(
        watermarks.advance_watermarks(current_watermarks, proposed), path
    )


def plan_extractions(
    spark: SparkSession, data_dir: str, *, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return each series' next extraction start and flag watermarks out of sync with the table."""
    inputs = Inputs(spark, data_dir)
    return watermarks.plan_extractions(inputs.rates(), inputs.watermarks(), lookback)


def filter_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up stored rates per request and provider, starting at the request's lower time bound."""
    inputs = Inputs(spark, data_dir)
    return watermarks.get_stored_rates_since(
        inputs.requests(), inputs.providers(), inputs.rates()
    )


def content_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid arrival's content hash, with flags for content and sender hash changes."""
    inputs = Inputs(spark, data_dir)
    arrivals = materialize(valid_arrivals(deduplicate_arrivals(inputs.arrivals())))
    comparison_columns = ["content_hash", "content_changed", "sender_hash_changed"]
    comparison = merging.compare_content_hashes(arrivals, inputs.rates())
    return comparison.select("arrival_seq", *KEY_COLUMNS, *comparison_columns)


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each re-sent observation with its validity interval."""
    inputs = Inputs(spark, data_dir)
    arrivals = valid_arrivals(deduplicate_arrivals(inputs.arrivals()))
    return history.build_correction_history(arrivals, inputs.rates())


def rate_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rate received as of each request's time, along with its provider."""
    inputs = Inputs(spark, data_dir)
    return history.trace_rate_provenance(
        inputs.requests(), valid_arrivals(inputs.arrivals())
    )
