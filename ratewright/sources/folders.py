"""Hadoop file system helpers and scratch storage that survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

COMPRESSION = "zstd"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A local, HDFS or object store folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._at(name))

    def count(self, subfolder: str) -> int:
        """Return the number of entries in a subfolder."""
        return len(self._entries(subfolder))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return sorted entry names in the folder or a subfolder, or `[]` if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(subfolder))

    def sizes(self, subfolder: str) -> dict[str, int]:
        """Return the size in bytes of each entry in a subfolder."""
        return {
            entry.getPath().getName(): entry.getLen()
            for entry in self._entries(subfolder)
        }

    def move(self, source: str, target: str) -> None:
        """Rename a file or subfolder."""
        if not self._files.rename(self._at(source), self._at(target)):
            raise OSError(f"could not move {self._at(source)} to {self._at(target)}")

    def merge(self, source: str, target: str) -> None:
        """Recursively move entries from `source` to `target`, skipping files that already exist."""
        for entry in self._entries(source):
            name = entry.getPath().getName()
            if not self.has(f"{target}/{name}"):
                self.move(f"{source}/{name}", f"{target}/{name}")
            elif entry.isDirectory():
                self.merge(f"{source}/{name}", f"{target}/{name}")

    def create(self, subfolder: str = ".") -> None:
        """Create the folder or a subfolder."""
        self._files.mkdirs(self._at(subfolder))

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._at(name), False)) as file:
            file.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._at(name))) as file:
            return file.readAllBytes().decode()

    def _at(self, name: str) -> JavaObject:
        return self._new_path(self._path, name)

    def _entries(self, subfolder: str) -> Sequence[JavaObject]:
        path = self._at(subfolder)
        return self._files.listStatus(path) if self._files.exists(path) else []


class _ScratchFolder(Folder):
    """A uniquely named temporary folder. This library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self.create()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Make a new folder under `spark.checkpoint.dir`.

    It lasts until the enclosing `scratch_scope` ends, or else until the application does.
    """
    scope_path = _scope.get()
    folder = _ScratchFolder(spark, scope_path or _get_shared_root(spark), prefix)
    if not scope_path:
        folder.remove_on_exit()
    return folder.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this context's scratch folders on exit. Long-running jobs need this to free storage.

    DataFrames materialized within the context cannot be read after it exits.
    """
    folder = _ScratchFolder(spark, _get_shared_root(spark), "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='ratewright-')}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This computes it once and truncates its lineage in a way that survives executor loss.
    Downstream reads also get column pruning and accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, "stage")
    df.write.mode("append").parquet(path, compression=COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)
