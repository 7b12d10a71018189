"""Replay a stored table through a streaming job to backfill it or test restart recovery."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewright.sources.folders import Folder, scratch_folder
from ratewright.streaming.runtime import read_landing

_NUM_WAVES = 3


class Replay:
    """Replays a table's rows unchanged as a file stream, bucketed by delivery time."""

    def __init__(self, rows: DataFrame, delivery_time_col: str) -> None:
        spark = rows.sparkSession
        path = scratch_folder(spark, "replay")
        self._folder = Folder(spark, path)
        self._folder.create("landed")

        epoch_seconds = F.unix_seconds(delivery_time_col)
        start, end = rows.agg(F.min(epoch_seconds), F.max(epoch_seconds) + 1).first()
        bucket = F.width_bucket(epoch_seconds, F.lit(start), F.lit(end), _NUM_WAVES)
        rows.withColumn("wave", bucket).write.partitionBy("wave").parquet(
            f"{path}/waiting"
        )

        self._waves = [
            name for name in self._folder.names("waiting") if name.startswith("wave=")
        ]
        files = [
            name
            for bucket in self._waves
            for name in self._folder.names(f"waiting/{bucket}")
        ]
        files_per_batch = max(1, math.ceil(len(files) / _NUM_WAVES))
        self.stream = read_landing(
            spark, f"{path}/landed", rows.schema, files_per_batch
        )

    def land(self, num_withheld: int = 0) -> None:
        """Move all pending buckets except the last `num_withheld` into the landing directory."""
        while len(self._waves) > num_withheld:
            bucket = self._waves.pop(0)
            self._folder.move(f"waiting/{bucket}", f"landed/{bucket}")


def replay_with_restart(
    start_query: Callable[..., StreamingQuery], *replays: Replay
) -> None:
    """Run `start_query(*streams)` on all but the last bucket, then restart it for the remainder."""
    for num_withheld in (1, 0):
        for replay in replays:
            replay.land(num_withheld)
        start_query(*(replay.stream for replay in replays)).awaitTermination()
