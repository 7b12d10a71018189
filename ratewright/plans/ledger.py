"""Append-only audit ledger of batch Merkle roots, used to verify a batch's state as of any run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.model import JobRun
from ratewright.operators.lineage import (
    BATCH_COLUMNS,
    compute_batch_roots,
    with_batch_month,
    build_audit_events,
)
from ratewright.sources import schemas
from ratewright.sources.tables import Table

_EVENTS_SCHEMA = f"""
    run_id string, {schemas.SERIES}, month date, record_count bigint, merkle_root string,
    previous_root string, recorded_at timestamp"""


def open_ledger(spark: SparkSession, path: str) -> Table:
    """Return the ledger table at `path`, which is empty if no events have been written."""
    return Table(spark, path, _EVENTS_SCHEMA)


def seal_batches(ledger: Table, rates: DataFrame, run: JobRun) -> None:
    """Append an audit event for each batch in `rates` not yet recorded for this run."""
    events = ledger.read()
    run_events = events.filter(F.col("run_id") == run.id)
    missing_batches = (
        with_batch_month(rates)
        .select(BATCH_COLUMNS)
        .distinct()
        .join(run_events, BATCH_COLUMNS, "anti")
    )
    if run_events.isEmpty() or not missing_batches.isEmpty():
        ledger.append(build_audit_events(compute_batch_roots(rates), events, run))
