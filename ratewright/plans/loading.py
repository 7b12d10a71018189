"""Load records into a rate store.

Every load writes the quarantine and rate tables before advancing the watermarks. Each write is
atomic and idempotent, so a load interrupted at any point can be recovered by rerunning it, and
rerunning a completed load is a no-op.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.hashing import content_hash
from ratewright.functions.times import utc_date
from ratewright.model import DEFAULT_LOOKBACK, KEY_COLUMNS, JobRun
from ratewright.operators import daily_loads, monitoring
from ratewright.operators.merging import (
    BY_CONTENT,
    BY_PROVIDER_HASH,
    MergeRule,
    plan_changes,
    with_lineage,
)
from ratewright.operators.quarantine import build_arrival_quarantine, rejected_records
from ratewright.operators.validation import (
    deduplicate_arrivals,
    is_valid,
    validate_arrivals,
)
from ratewright.operators.watermarks import (
    advance_watermarks,
    is_loadable,
    propose_watermarks,
    classify_by_lookback,
)
from ratewright.plans.extraction import ExtractionResult
from ratewright.session import run_concurrently
from ratewright.sources.folders import materialize
from ratewright.sources.store import RateStore
from ratewright.sources.tables import Table, overwrite_table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """All records with their validation and lookback results, and one change per loaded key."""

    screened: DataFrame
    changes: DataFrame

    def metrics(self) -> DataFrame:
        """Count records by outcome for each run, provider and currency pair."""
        return monitoring.compute_load_metrics(self.screened, self.changes)

    def written(self) -> DataFrame:
        """Return the changes that inserted or updated a row."""
        return self.changes.filter(F.col("action") != "unchanged")

    def skipped(self) -> int:
        """Count the valid records outside their series' load window."""
        return self.screened.filter(~is_loadable()).count()


def load_arrivals(
    store: RateStore,
    arrivals: DataFrame,
    run: JobRun,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> LoadResult:
    """Quarantine invalid arrivals, merge valid ones within the lookback, then advance watermarks.

    Outcome counts, including skipped late arrivals, are appended to `load_metrics`.
    """
    result = persist_arrivals(store, arrivals, store.watermarks.read(), run, lookback)
    *_, skipped_count = run_concurrently(
        store.spark,
        lambda: commit_watermarks(store, propose_watermarks(result.changes, run)),
        lambda: _append_report_once(
            result.metrics(), f"{store.folder}/load_metrics", run
        ),
        result.skipped,
    )
    _log.info(
        "run %s skipped %d valid arrivals outside the lookback", run.id, skipped_count
    )
    return result


def persist_arrivals(
    store: RateStore,
    arrivals: DataFrame,
    watermarks: DataFrame,
    run: JobRun,
    lookback: timedelta = DEFAULT_LOOKBACK,
    rule: MergeRule = BY_PROVIDER_HASH,
) -> LoadResult:
    """Write arrivals to the quarantine and rate tables without advancing the watermarks."""
    validated = validate_arrivals(deduplicate_arrivals(arrivals))
    classified = materialize(
        classify_by_lookback(validated, watermarks, run.time, lookback)
    )
    _, changes = run_concurrently(
        store.spark,
        lambda: store.add_to_quarantine(build_arrival_quarantine(classified, run.time)),
        lambda: merge_records(store, classified.filter(is_loadable()), run, rule),
    )
    return LoadResult(classified, changes)


def merge_records(
    store: RateStore,
    records: DataFrame,
    run: JobRun,
    rule: MergeRule = BY_PROVIDER_HASH,
) -> DataFrame:
    """Upsert valid, materialized records and return one change row per key.

    Only the partitions that the records belong to are read.
    """
    changes = materialize(
        plan_changes(records, store.rates.read(near=records), run.time, rule)
    )
    action = F.col("action")
    upserts = changes.filter(action != "unchanged")
    updates = changes.filter(action == "updated")
    store.rates.upsert(upserts, KEY_COLUMNS, replaced=updates)
    return changes


def commit_watermarks(store: RateStore, proposed: DataFrame) -> None:
    """Advance the stored watermarks. Call only after the corresponding rates are written."""
    store.watermarks.replace(advance_watermarks(store.watermarks.read(), proposed))


def backfill(store: RateStore, arrivals: DataFrame, run: JobRun) -> DataFrame:
    """Merge all valid arrivals regardless of timestamp, leaving the watermarks unchanged.

    Table constraints hold because validation is stricter and each key is written only once.
    """
    valid = validate_arrivals(arrivals).filter(is_valid())
    return merge_records(store, materialize(valid.drop("run_id", "received_at")), run)


def route_arrivals(store: RateStore, arrivals: DataFrame, run: JobRun) -> None:
    """Split arrivals into the `valid_arrivals` and quarantine tables without loading any rates."""
    validated = materialize(validate_arrivals(deduplicate_arrivals(arrivals)))
    valid = validated.filter(is_valid()).drop("failure_reason", "payload")
    run_concurrently(
        store.spark,
        lambda: overwrite_table(valid, f"{store.folder}/valid_arrivals"),
        lambda: store.add_to_quarantine(build_arrival_quarantine(validated, run.time)),
    )


def load_extraction(
    store: RateStore,
    extraction: ExtractionResult,
    run: JobRun,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> LoadResult:
    """Load records from the calls selected by failover, and log request outcomes and run metrics.

    Providers send no payload hash, so corrections are detected by comparing content. Each written
    row retains the lineage of its source record.
    """
    records = with_lineage(extraction.records).withColumn(
        "provider_payload_hash", content_hash()
    )
    classified = materialize(
        classify_by_lookback(records, store.watermarks.read(), run.time, lookback)
    )
    _, changes = run_concurrently(
        store.spark,
        lambda: store.add_to_quarantine(rejected_records(classified, run.time)),
        lambda: merge_records(store, classified.filter(is_loadable()), run, BY_CONTENT),
    )
    metrics = monitoring.compute_ingestion_metrics(
        extraction.calls, classified, changes
    )
    run_concurrently(
        store.spark,
        lambda: commit_watermarks(store, propose_watermarks(changes, run)),
        lambda: _append_report_once(
            extraction.outcomes, f"{store.folder}/request_outcomes", run
        ),
        lambda: _append_report_once(
            extraction.failures, f"{store.folder}/request_failures", run
        ),
        lambda: _append_report_once(metrics, f"{store.folder}/run_metrics", run),
    )
    return LoadResult(classified, changes)


def _append_report_once(report: DataFrame, path: str, run: JobRun) -> None:
    """Append a report to a log table unless the table already has rows for this run."""
    report = report.withColumn("load_run_id", F.lit(run.id))
    log_table = Table(report.sparkSession, path, report.schema)
    if (
        not log_table.exists()
        or log_table.read().filter(F.col("load_run_id") == run.id).isEmpty()
    ):
        log_table.append(report)


def catch_up(
    store: RateStore,
    arrivals: DataFrame,
    lookback: timedelta = DEFAULT_LOOKBACK,
    through: date | None = None,
) -> None:
    """Load pending arrivals as if one load had run per UTC day of `received_at`, in date order.

    All unprocessed arrivals are loaded, so a day that the previous run only partially loaded is
    completed using its start-of-day watermarks. `through` is the last day to load. Redeliveries
    share one `received_at`, so processed IDs are looked up only for the days in `arrivals`.
    """
    pending = deduplicate_arrivals(arrivals).withColumn(
        "load_date", utc_date("received_at")
    )
    if through:
        pending = pending.filter(F.col("load_date") <= through)
    pending = pending.join(store.handled.read(near=arrivals), "arrival_seq", "anti")
    validated = materialize(validate_arrivals(pending))

    def save_watermarks_and_apply_lookback() -> DataFrame:
        opening_watermarks = daily_loads.opening_marks(
            validated, store.watermarks.read()
        )
        store.opening_marks.add_missing(
            opening_watermarks, daily_loads.SERIES_DAY_COLUMNS
        )
        classified = daily_loads.apply_daily_lookback(
            validated, store.opening_marks.read(), lookback
        )
        return materialize(classified.filter(is_loadable()))

    rejected = build_arrival_quarantine(validated, daily_loads.daily_load_time())
    _, loadable = run_concurrently(
        store.spark,
        lambda: store.add_to_quarantine(rejected),
        save_watermarks_and_apply_lookback,
    )
    upserts = materialize(
        daily_loads.compute_final_writes(loadable, store.rates.read(near=loadable))
    )
    store.rates.upsert(upserts, KEY_COLUMNS, replaced=upserts.filter("was_stored"))
    commit_watermarks(store, daily_loads.compute_final_watermarks(loadable))
    store.handled.append(validated)
