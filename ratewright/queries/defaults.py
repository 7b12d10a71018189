"""Default parameters for the built-in queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from ratewright.model import JobRun
from ratewright.sources.folders import scratch_folder

AS_OF = datetime(2026, 1, 1, tzinfo=UTC)
RUN = JobRun("00000000-0000-4000-8000-000000000001", AS_OF)
# Boundary between the stored history and the month that has not been loaded yet.
HISTORY_END = datetime(2025, 12, 1, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if set, otherwise a new temporary folder."""
    return output_dir or scratch_folder(spark, "output")
