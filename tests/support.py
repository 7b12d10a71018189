"""Helpers for reading test tables without Spark and comparing results."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from ratewright.sources.tables import Table


def at(iso_timestamp: str) -> datetime:
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def collect_rows(result: DataFrame | pa.Table) -> list[dict]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    timestamp_columns = [
        field.name for field in table.schema if pa.types.is_timestamp(field.type)
    ]
    return [
        row
        | {name: row[name] and row[name].astimezone(UTC) for name in timestamp_columns}
        for row in table.to_pylist()
    ]


class Dataset:
    """A directory of Parquet input tables."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.path = str(folder)

    def rows(self, table_name: str) -> list[dict]:
        return collect_rows(pq.read_table(self.folder / f"fx_{table_name}.parquet"))

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            connection.execute("SET TimeZone = 'UTC'")
            for file in self.folder.glob("fx_*.parquet"):
                connection.read_parquet(str(file)).create_view(file.stem)
            return collect_rows(connection.sql(query).to_arrow_table())


@contextmanager
def override_conf(spark, values: dict[str, str]):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def simulate_write_failure(table_name: str):
    """Simulate a storage outage by failing every write to `table_name`."""
    original_write = Table._write

    def write_or_fail(table: Table, *args) -> None:
        if table.path.endswith(f"/{table_name}"):
            raise OSError(f"cannot write {table.path}")
        original_write(table, *args)

    with mock.patch.object(Table, "_write", write_or_fail):
        yield


@contextmanager
def track_shuffled_rows(spark):
    """Yield a list that, on exit, holds the shuffle write record count of each stage in the block."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_stage_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        job_ids = jvm_context.statusTracker().getJobIdsForTag(tag)
        stage_ids = {
            stage_id
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        # Spark evicts skipped stages from the status store first, so some may be missing.
        return set(filter(tracker.getStageInfo, stage_ids))

    tag, counts = uuid.uuid4().hex, []
    spark.sparkContext.addJobTag(tag)
    try:
        yield counts
    finally:
        spark.sparkContext.removeJobTag(tag)
    counts += [
        jvm_context.statusStore().lastStageAttempt(n).shuffleWriteRecords()
        for n in get_stage_ids()
    ]


def get_input_files(table: Table) -> set[str]:
    return set(table.read().inputFiles())


def group_rows(rows, *key_columns: str) -> dict[tuple, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[name] for name in key_columns)].append(row)
    return groups


def _values_match(actual, expected, absolute: float) -> bool:
    if not (isinstance(actual, float) and isinstance(expected, float | int)):
        return actual == expected
    both_nan = math.isnan(actual) and math.isnan(expected)
    return both_nan or math.isclose(actual, expected, rel_tol=1e-10, abs_tol=absolute)


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | list[dict], absolute: float = 1e-12
):
    """Assert that the rows match in any order, comparing only the columns of `actual`."""
    float_columns = [name for name, dtype in actual.dtypes if dtype == "double"]
    other_columns = [name for name in actual.columns if name not in float_columns]

    def sort_key(row: dict):
        floats = [
            math.inf if row[name] is None else row[name] for name in float_columns
        ]
        return [str(row[name]) for name in other_columns], [
            -math.inf if x != x else x for x in floats
        ]

    actual_rows = sorted(collect_rows(actual), key=sort_key)
    expected_rows = sorted(
        collect_rows(expected) if isinstance(expected, DataFrame) else expected,
        key=sort_key,
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name], absolute)
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"
    assert len(actual_rows) == len(expected_rows)
