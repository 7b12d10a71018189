"""Partitioned Parquet tables with upsert support and recovery from failed writes.

`spark.read.parquet(path)` returns a table's current rows. Each write is staged in a subdirectory
that Spark's readers ignore. Once staging completes, the write is committed: new files are moved
into the table and superseded files are archived in `_replaced`, where they remain recoverable. An
interrupted commit is completed on the next access. A table supports only one writer at a time.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewright.functions.times import utc_date, utc_month
from ratewright.sizing import get_file_rows, fits_broadcast
from ratewright.sources.folders import COMPRESSION, Folder, materialize, scratch_folder

Partitions = Mapping[str, Column]

_STAGED = "_staged"
_READY = "_ready"
_REPLACED = "_replaced"
_OUTDATED = "_outdated"
_SUCCESS_MARKER = "_SUCCESS"

# Compact a partition at this many small files. The size threshold scales with the rows per file.
_MAX_SMALL_FILES = 8
_SMALL_BYTES_PER_ROW = 4
# Above this many partitions, writing without a shuffle would produce too many small files.
_MAX_FILES_PER_TASK = 120

_move_lock = threading.Lock()


def partition_by_month(time_col: str) -> Partitions:
    """Partition by the UTC month of a timestamp column."""
    return {"period": utc_month(time_col)}


def partition_by_day(time_col: str) -> Partitions:
    """Partition by the UTC date of a timestamp column."""
    return {"period": utc_date(time_col)}


def partition_by_provider() -> Partitions:
    """Partition by provider name, sanitized for use in a path."""
    name = F.regexp_replace(
        F.lower(F.substring("data_source", 1, 40)), "[^a-z0-9]", "_"
    )
    return {"source": F.nullif(name, F.lit(""))}


@dataclass(frozen=True, eq=False)
class _UpsertKeys:
    """Matches upsert keys against existing rows while minimizing shuffle.

    `sieve` is a broadcast prefilter with join condition `on`. It holds the keys, or their ranges if
    there are too many keys. Unless it is `exact`, candidate rows are then joined to the full keys.
    """

    keys: DataFrame
    sieve: DataFrame | None
    on: list[Column]
    exact: bool

    @classmethod
    def of(cls, keys: DataFrame, gapless: bool) -> _UpsertKeys:
        *group_cols, range_col = keys.columns
        aliases = {name: f"_{name}" for name in keys.columns}
        key_matches = [F.col(name) == F.col(alias) for name, alias in aliases.items()]
        if not gapless and fits_broadcast(keys):
            return cls(
                keys,
                F.broadcast(keys.withColumnsRenamed(aliases)),
                key_matches,
                exact=True,
            )
        bounds = F.min(range_col).alias("_first"), F.max(range_col).alias("_last")
        ranges = materialize(keys.groupBy(*group_cols).agg(*bounds)).withColumnsRenamed(
            aliases
        )
        if not fits_broadcast(ranges):
            return cls(keys, None, [], exact=False)
        in_range = F.col(range_col).between(F.col("_first"), F.col("_last"))
        return cls(
            keys, F.broadcast(ranges), [*key_matches[:-1], in_range], exact=gapless
        )

    def found_in(self, existing: DataFrame) -> DataFrame:
        """Return the existing rows that match an upsert key."""
        candidates, _ = self._sift(existing)
        return (
            candidates
            if self.exact
            else candidates.join(self.keys, self.keys.columns, "semi")
        )

    def removed_from(self, existing: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the existing rows that match no upsert key, as (shuffled, unshuffled)."""
        candidates, unshuffled = self._sift(existing)
        shuffled = (
            candidates.limit(0)
            if self.exact
            else candidates.join(self.keys, self.keys.columns, "anti")
        )
        return shuffled, unshuffled

    def _sift(self, existing: DataFrame) -> tuple[DataFrame, DataFrame]:
        if self.sieve is None:
            return existing, existing.limit(0)
        return tuple(
            existing.join(self.sieve, self.on, how) for how in ("semi", "anti")
        )


@dataclass(frozen=True, eq=False)
class Table:
    """A Parquet table at `path`, partitioned by `partitions` and sorted within files by `order`."""

    spark: SparkSession
    path: str
    schema: StructType | str
    partitions: Partitions = field(default_factory=dict)
    order: Sequence[str] = ()

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._settled().has(_SUCCESS_MARKER)

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally pruned to the partitions that the rows of `near` belong to.

        As with any Parquet directory, the result must be consumed before the next write.
        """
        return self._scan(["."] if near is None else self._folders_of(near))

    def replace(self, rows: DataFrame, *, arranged: bool = False) -> None:
        """Overwrite the table with `rows`. Set `arranged` to skip the rebalance shuffle."""
        rows = self._conformed(rows)
        self._write(
            rows if arranged else self.arrange(rows), self._names_of(self.read())
        )

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._rewrite(rows, [])

    def add_missing(self, rows: DataFrame, key_cols: Sequence[str]) -> None:
        """Idempotently insert the rows whose key is not yet in the table."""
        if folders := self._folders_of(rows):
            self._rewrite(
                rows.join(self._scan(folders), list(key_cols), "anti"),
                self._crumbs(folders),
            )

    def upsert(
        self,
        rows: DataFrame,
        key_cols: Sequence[str],
        replaced: DataFrame | None = None,
        *,
        gapless: bool = False,
    ) -> None:
        """Upsert materialized rows, replacing existing rows with the same key and partition.

        Apart from compaction, only files with a matching row are rewritten. Rows per file are
        capped, so the cost scales with the change. If the rows that already exist are known, pass
        them as `replaced`. Set `gapless` if, grouped by all but the last key column, the input
        replaces every existing row between its minimum and maximum in that last column.
        """
        folders = self._folders_of(rows)
        if not folders:
            return
        keys = _UpsertKeys.of(
            (rows if replaced is None else replaced).select(*key_cols), gapless
        )
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -len(self.partitions) - 1
        )
        small_files = self._crumbs(folders)
        matched_files = []
        if any(map(self._folder.has, folders)) and self.exists():
            matched = keys.found_in(
                self._scan(folders).withColumn("_file", relative_path)
            )
            matched_files = sorted(
                set(matched.agg(F.collect_set("_file")).first()[0]) - set(small_files)
            )

        to_rebalance = [self._conformed(rows)]
        colocated = []
        if small_files:
            to_rebalance += keys.removed_from(self._scan(small_files))
        if matched_files:
            # Rows retained from a file already share a partition, so they need no rebalance.
            shuffled, unshuffled = keys.removed_from(self._scan(matched_files))
            to_rebalance = [*to_rebalance, shuffled]
            colocated = [unshuffled]
        self._write(
            _union_all(self.arrange(_union_all(*to_rebalance)), *colocated),
            small_files + matched_files,
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by table partition, splitting large partitions across tasks."""
        if not self.partitions:
            return rows
        return (
            rows.withColumns(self._labels)
            .hint("rebalance", *self._labels)
            .drop(*self._labels)
        )

    def materialize_arranged(self, rows: DataFrame, like: DataFrame) -> DataFrame:
        """Materialize rows clustered by partition, taking per-partition row counts from `like`.

        Large inputs avoid a shuffle: each task writes one temporary file per partition, and each
        partition's files are read back together.
        """
        rows_per_file = get_file_rows(self.spark)
        counts = dict(
            like.groupBy(self._folder_name).count().take(_MAX_FILES_PER_TASK + 1)
        )
        if sum(counts.values()) <= rows_per_file or len(counts) > _MAX_FILES_PER_TASK:
            return materialize(self.arrange(rows))
        path = scratch_folder(self.spark, "stage")
        staging = Table(self.spark, path, rows.schema, self.partitions, self.order)
        staging.replace(rows, arranged=True)
        # Use at least two tasks each, because Spark runs a union of single-task inputs as one task.
        dfs = [
            staging._scan([name]).coalesce(n // rows_per_file + 2)
            for name, n in counts.items()
        ]
        return _union_all(*dfs)

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _columns(self) -> StructType:
        schema = (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )
        return schema.toNullable()

    @cached_property
    def _labels(self) -> dict[str, Column]:
        exprs = self.partitions.items()
        return {
            name: F.coalesce(expr.cast("string"), F.lit("none")) for name, expr in exprs
        }

    @cached_property
    def _folder_name(self) -> Column:
        segments = [
            F.concat(F.lit(f"{name}="), value) for name, value in self._labels.items()
        ]
        return F.concat_ws("/", *segments) if segments else F.lit(".")

    def _folders_of(self, rows: DataFrame) -> list[str]:
        if not self.partitions:
            return ["."]
        return rows.agg(F.collect_set(self._folder_name)).first()[0]

    def _names_of(self, df: DataFrame) -> list[str]:
        depth = len(self.partitions) + 1
        return ["/".join(file.split("/")[-depth:]) for file in df.inputFiles()]

    def _scan(self, relative_paths: Collection[str]) -> DataFrame:
        paths = [
            f"{self.path}/{name}"
            for name in filter(self._settled().has, relative_paths)
        ]
        if not paths or not self._folder.has(_SUCCESS_MARKER):
            return self.spark.range(0).select().limit(0).to(self._columns)
        reader = self.spark.read.schema(self._columns)
        return reader.parquet(*paths, recursiveFileLookup=True)

    def _crumbs(self, folders: Collection[str]) -> list[str]:
        """List the small files in partitions that have reached the compaction threshold."""
        limit = get_file_rows(self.spark) * _SMALL_BYTES_PER_ROW
        table_dir, to_compact = self._settled(), []
        for folder in folders:
            if table_dir.count(folder) >= _MAX_SMALL_FILES:
                sizes = table_dir.sizes(folder).items()
                small_files = [
                    name
                    for name, size in sizes
                    if name.endswith(".parquet") and size < limit
                ]
                if len(small_files) >= _MAX_SMALL_FILES:
                    to_compact += [
                        f"{folder}/{name}".removeprefix("./") for name in small_files
                    ]
        return to_compact

    def _rewrite(self, rows: DataFrame, files: list[str]) -> None:
        rows = self._conformed(rows)
        if files:
            rows = rows.unionByName(self._scan(files))
        self._write(self.arrange(rows), files)

    def _conformed(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the table schema, filling missing columns with nulls."""
        present_cols = [name for name in self._columns.names if name in rows.columns]
        return rows.select(present_cols).to(self._columns)

    def _write(self, rows: DataFrame, outdated_files: Sequence[str]) -> None:
        rows = rows.withColumns(self._labels)
        if self.order:
            rows = rows.sortWithinPartitions(*self._labels, *self.order)
        staging_dir = f"{_STAGED}/{uuid.uuid4().hex}"
        writer = rows.write.option("maxRecordsPerFile", get_file_rows(self.spark))
        writer = writer.option("compression", COMPRESSION)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(
            f"{self.path}/{staging_dir}/rows", partitionBy=list(self._labels)
        )
        self._settled().write_text(
            f"{staging_dir}/{_OUTDATED}", "\n".join(outdated_files)
        )
        self._folder.move(staging_dir, _READY)
        self._settled()

    def _settled(self) -> Folder:
        """Complete any pending commit and return the table's folder."""
        folder = self._folder
        if folder.has(_READY):
            with _move_lock:
                if folder.has(_READY):
                    outdated_files = folder.read_text(
                        f"{_READY}/{_OUTDATED}"
                    ).splitlines()
                    for name in filter(folder.has, outdated_files):
                        folder.move(name, f"{_READY}/{name.replace('/', '-')}")
                    folder.merge(f"{_READY}/rows", ".")
                    folder.create(_REPLACED)
                    folder.move(_READY, f"{_REPLACED}/{uuid.uuid4().hex}")
        return folder


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `rows` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema)
    table.replace(rows)
    return table.read()


def _union_all(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda rows, df: rows.unionByName(df), dfs)
