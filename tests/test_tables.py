"""Test that tables are plain Parquet, upserts are incremental and failed writes lose no data."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from ratewright.session import run_concurrently
from ratewright.sizing import BROADCAST_BYTES, FILE_ROWS
from ratewright.sources.folders import (
    Folder,
    materialize,
    scratch_folder,
    scratch_scope,
)
from ratewright.sources.tables import Table, partition_by_day, partition_by_month
from tests.support import at, get_input_files, track_shuffled_rows, override_conf

SCHEMA = "time timestamp, value int"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark, f"{tmp_path}/a table", SCHEMA, partition_by_month("time"), ["time"]
    )


@pytest.fixture
def rows(spark):
    def create_df(values_by_day: dict[str, int]):
        return spark.createDataFrame(
            [(at(f"2025-{day}"), n) for day, n in values_by_day.items()], SCHEMA
        )

    return create_df


def values(df) -> list[int]:
    return sorted(row.value for row in df.collect())


def test_missing_table_reads_as_empty(table):
    assert not table.exists()
    assert values(table.read()) == []


def test_upsert_rewrites_only_files_with_updated_rows(spark, table, rows):
    with override_conf(spark, {FILE_ROWS: "2"}):
        table.replace(rows({"01-01": 1, "02-01": 2, "02-02": 3, "02-03": 4}))
        files_before = get_input_files(table)
        table.upsert(rows({"01-02": 10, "02-01": 20, "03-01": 30}), ["time"])

    assert (
        values(table.read())
        == values(spark.read.parquet(table.path))
        == [1, 3, 4, 10, 20, 30]
    )
    assert values(table.read(near=rows({"02-20": 0}))) == [3, 4, 20]
    assert len(files_before) == 3 and len(files_before - get_input_files(table)) == 1


@pytest.mark.parametrize(
    "broadcast_bytes, step, gapless",
    [("1000000", 2, False), ("200", 2, False), ("200", 1, True)],
    ids=["by keys", "by ranges and keys", "by ranges"],
)
def test_upsert_does_not_shuffle_table_history(
    spark, tmp_path, broadcast_bytes, step, gapless
):
    def create_hourly_df(series: str, value_offset: int, *range_args: int):
        timestamp = F.timestamp_seconds(F.col("id") * 3600)
        columns = {
            "series": F.lit(series),
            "time": timestamp,
            "value": F.col("id") + value_offset,
        }
        return spark.range(*range_args).withColumns(columns)

    key_columns = ["series", "time"]
    table = Table(
        spark,
        str(tmp_path),
        f"series string, {SCHEMA}",
        partition_by_month("time"),
        key_columns,
    )
    table.replace(
        create_hourly_df("revised", 0, 2000).union(
            create_hourly_df("untouched", 2000, 2000)
        )
    )
    updated_ids = range(730, 760, step)
    with override_conf(spark, {BROADCAST_BYTES: broadcast_bytes}), track_shuffled_rows(
        spark
    ) as shuffle_row_counts:
        table.upsert(
            create_hourly_df("revised", 4000, 730, 760, step),
            key_columns,
            gapless=gapless,
        )
    assert values(table.read()) == sorted(
        n + 4000 * (n in updated_ids) for n in range(4000)
    )
    assert 0 < max(shuffle_row_counts) <= 30


def test_replace_drops_partitions_missing_from_new_data(table, rows):
    table.replace(rows({"01-01": 1}))
    table.replace(rows({}))
    assert table.exists() and values(table.read()) == []


def test_staging_failure_leaves_table_unchanged(spark, table, rows):
    table.append(rows({"01-01": 1}))
    with pytest.raises(Exception, match="made up"):
        table.replace(
            rows({"01-02": 2}).withColumn("value", F.raise_error("made up").cast("int"))
        )
    assert values(table.read()) == values(spark.read.parquet(table.path)) == [1]


@pytest.mark.parametrize("moves", [1, 2, 4, 5])
def test_interrupted_commit_is_completed_on_next_read(table, rows, moves):
    table.replace(rows({"01-01": 1, "01-02": 2, "02-01": 3}))
    original_move = Folder.move
    remaining_moves = iter(range(moves))

    def move_or_fail(*args):
        if next(remaining_moves, None) is None:
            raise OSError("the storage is down")
        original_move(*args)

    with mock.patch.object(Folder, "move", move_or_fail), pytest.raises(OSError):
        table.upsert(rows({"01-01": 10, "02-01": 30}), ["time"])
    assert values(table.read()) == [2, 10, 30]


def test_files_read_per_batch_stay_bounded(spark, tmp_path):
    table = Table(spark, str(tmp_path), SCHEMA, partition_by_day("time"))
    file_counts = []
    for start_hour in range(0, 100, 2):
        hours_df = spark.range(start_hour, start_hour + 3, numPartitions=1).toDF(
            "value"
        )
        batch_df = hours_df.withColumn(
            "time", F.timestamp_seconds(F.col("value") * 3600)
        )
        file_counts.append(len(table.read(near=batch_df).inputFiles()))
        table.add_missing(batch_df, ["value"])
    assert max(file_counts) <= 8 and values(table.read()) == list(range(101))


def test_scratch_space_is_under_checkpoint_dir(spark):
    [file_path] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_scope_cleans_up_only_its_own_dirs(spark):
    unscoped_dir = Path(scratch_folder(spark, "kept"))
    with scratch_scope(spark):
        [scoped_dir] = run_concurrently(
            spark, lambda: Path(scratch_folder(spark, "freed"))
        )
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(mock_spark, "stage")
