"""Materialization and Arrow UDF helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import ratewright
from ratewright.sources.folders import scratch_folder, scratch_scope

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Caps physical partitions in `map_logical_partitions`, as a multiple of the session's setting.
_MAX_FAN_OUT = 64


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch storage and read them back, so they survive executor loss."""
    return append(rows, scratch_folder(rows.sparkSession, "stage"))


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build` and delete the intermediate tables it created."""
    path = scratch_folder(spark, "stage")
    with scratch_scope(spark):
        return append(build(), path)


def append(rows: DataFrame, path: str) -> DataFrame:
    """Append rows to a Parquet directory and return its full contents as a DataFrame."""
    spark = rows.sparkSession
    # Shuffle files are not needed after the write, so enable cleanup to free disk space.
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path, mode="append", compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(rows.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_batches(
    rows: DataFrame, func: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, making this package importable on local workers."""
    _add_package_to_worker_path(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_groups(
    rows: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run `applyInArrow` without partition coalescing, for small but compute-heavy groups."""
    spark = rows.sparkSession
    _add_package_to_worker_path(spark)
    return (
        rows.repartition(shuffle_partitions(spark), key)
        .groupBy(key)
        .applyInArrow(func, schema)
    )


def map_logical_partitions(
    rows: DataFrame,
    partition_col: str,
    routes: int,
    func: Callable[[Batches], Batches],
    schema: str,
) -> DataFrame:
    """Run `func` once per value of `partition_col`, which is one of `routes` consecutive integers.

    Each logical partition is sized to fit in one task, so a large corpus has millions of them, more
    than a shuffle supports. In that case, each physical partition holds several logical partitions,
    which are sorted and processed sequentially.
    """

    def process_partitions(batches: Batches) -> Batches:
        chunks = (
            chunk
            for batch in batches
            for chunk in _split_batch_by_key(batch, partition_col)
        )
        for _, partition_batches in groupby(
            chunks, key=lambda chunk: chunk[partition_col][0].as_py()
        ):
            yield from func(partition_batches)

    num_partitions = min(routes, _MAX_FAN_OUT * shuffle_partitions(rows.sparkSession))
    partitioned_df = rows.repartitionById(num_partitions, partition_col)
    if num_partitions < routes:
        partitioned_df = partitioned_df.sortWithinPartitions(partition_col)
    return map_batches(partitioned_df, process_partitions, schema)


def _split_batch_by_key(batch: pa.RecordBatch, name: str) -> Batches:
    """Split a batch sorted by column `name` into one slice per distinct value."""
    starts = np.unique(batch[name].to_numpy(), return_index=True)[1].tolist()
    return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))


def map_column(
    column: Column | str, func: Callable[[pa.Array], pa.Array], kind: str
) -> Column:
    """Apply `func` to a column as an Arrow UDF with return type `kind`."""

    def convert_batch(values: pa.Array) -> pa.Array:
        return func(values)

    _add_package_to_worker_path(SparkSession.active())
    return F.arrow_udf(convert_batch, kind)(column)


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Let local workers import this package without installing it. Clusters use `--py-files`."""
    sc = spark.sparkContext
    root = str(Path(ratewright.__file__).parents[1])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.startswith("local") and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def sanitize_utf8(name: str = "text") -> Column:
    """Replace invalid UTF-8 bytes, which Spark accepts but Arrow rejects, with U+FFFD."""
    return F.make_valid_utf8(name).alias("text")


def with_row_struct(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add `columns`, nesting the original columns in a `row` struct to avoid name collisions."""
    extra_columns = [column.alias(name) for name, column in columns.items()]
    return rows.select(F.struct("*").alias("row"), *extra_columns)
