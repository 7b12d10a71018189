"""Shared streaming utilities: file source, query startup and deduplication state."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratewright.sources.folders import scratch_scope
from ratewright.sources.tables import Table, partition_by_day


def read_landing(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Read Parquet files from a landing directory and its subdirectories as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder, recursiveFileLookup=True)


def start_stream(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Run `handle_batch` on each micro-batch, resuming from any checkpoint under `folder`.

    With a trigger `interval` such as '1 minute', the query runs until stopped. Otherwise it stops
    after processing all available data. Some output rows store batch IDs, so the checkpoint and
    the tables alongside it must be kept together.
    """

    def handle_batch_with_cleanup(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            handle_batch(batch, batch_id)

    writer = stream.writeStream.outputMode("update").foreachBatch(
        handle_batch_with_cleanup
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{folder}/progress").start()


def filter_to_batch_range(df: DataFrame, batch: DataFrame, id_col: str) -> DataFrame:
    """Filter to the batch's ID range, enabling data skipping via Parquet min/max statistics."""
    min_id, max_id = batch.agg(F.min(id_col), F.max(id_col)).first()
    return df.filter(F.col(id_col).between(min_id, max_id))


class SeenIds:
    """Tracks processed IDs to detect duplicate deliveries, no matter how late they arrive.

    Duplicates share the same `time` value, so a micro-batch reads only its own date partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, id_col: str, time: str
    ) -> None:
        self._column = id_col
        schema = f"{id_col} bigint, {time} timestamp"
        self._table = Table(spark, f"{folder}/seen_ids", schema, partition_by_day(time))

    def flag_new(self, distinct_rows: DataFrame, batch: DataFrame) -> DataFrame:
        """Add an `is_new` flag to `distinct_rows`, the deduplicated rows of `batch`."""
        seen = (
            self._table.read(near=batch)
            .select(self._column)
            .withColumn("is_new", F.lit(False))
        )
        return distinct_rows.join(seen, self._column, "left").fillna(True, ["is_new"])

    def remember(self, new_rows: DataFrame) -> None:
        """Mark IDs as processed.

        This must be the micro-batch's last write, or a replay would treat its rows as duplicates.
        """
        self._table.add_missing(new_rows, [self._column])
