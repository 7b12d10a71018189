"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ratewright.queries import (
    extraction,
    forecasting,
    lineage,
    loading,
    marts,
    monitoring,
    quality,
    risk,
    series,
    streams,
)

QUERY_MODULES = (
    extraction,
    loading,
    quality,
    monitoring,
    marts,
    series,
    lineage,
    risk,
    forecasting,
    streams,
)

# Queries whose main purpose is to write to a store.
LOAD_QUERIES = {
    loading.incremental_load,
    loading.ingest_responses,
    loading.record_lineage,
    loading.resume_interrupted_load,
    loading.scheduled_load_runs,
    loading.upsert_rates,
    marts.load_and_refresh_marts,
    marts.refresh_quality_mart,
    lineage.audit_events,
    quality.quarantine_rates,
}


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public `(spark, data_dir)` query functions by name, in definition order."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and not name.startswith("_")
        and inspect.getfullargspec(member).args == ["spark", "data_dir"]
    }
