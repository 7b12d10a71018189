"""Spark session defaults and concurrent job execution."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, so time filters can skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Payloads and prices compress well, so even a small shuffle block is expensive to process.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A job generates more classes than the default cache holds, and streams reuse them every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Loads read explicit partition paths. Listing a few hundred is faster on the driver than in a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. Results do not depend on this tuning."""
    options = {**_SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("ratewright").config(map=options).getOrCreate()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
