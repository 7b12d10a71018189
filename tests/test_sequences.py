"""Test that sliced windows match standard windows while splitting large groups across tasks."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ratewright.operators.rolling import with_rolling_means, with_rolling_moments
from ratewright.operators.sequences import OrderedGroups, max_of, min_of, sum_of
from ratewright.sizing import SLICE_ROWS
from tests.support import assert_rows_equal, override_conf


def reference_window():
    return Window.partitionBy("group").orderBy("time")


@pytest.fixture(scope="module")
def rows(spark):
    """Build a large time-skewed group, a large null-key group and small groups, with some nulls."""
    rng = random.Random(3)
    times_by_group = {
        "bursty": [None, -(10**15), *range(600), 10**15],
        None: range(0, 900, 3),
        "short": range(3),
        "single": [0],
    }
    data = [
        (group, time, rng.choice([None, *range(-5, 20)]))
        for group, times in times_by_group.items()
        for time in times
    ]
    rng.shuffle(data)
    return spark.createDataFrame(data, "group string, time long, value long")


@pytest.mark.parametrize(("before", "after"), [(1, 0), (0, 1), (40, 13)])
def test_bounded_window_frames_span_slice_boundaries(rows, crowded, before, after):
    def with_window_times(df, window):
        window_times = F.collect_list("time").over(window.rowsBetween(-before, after))
        return df.withColumn("seen", window_times)

    groups = OrderedGroups.of(rows, ["group"], ["time"], reach=max(before, after))
    assert groups.is_sliced
    actual_df = groups.nearby(with_window_times, before=before, after=after).to_frame()
    assert_rows_equal(actual_df, with_window_times(rows, reference_window()))


@pytest.mark.parametrize(
    ("method", "start", "end"),
    [
        (OrderedGroups.running, Window.unboundedPreceding, 0),
        (OrderedGroups.earlier, Window.unboundedPreceding, -1),
        (OrderedGroups.later, 1, Window.unboundedFollowing),
        (OrderedGroups.overall, Window.unboundedPreceding, Window.unboundedFollowing),
    ],
)
def test_unbounded_aggregates_span_slice_boundaries(rows, crowded, method, start, end):
    sparse_time = F.when(F.col("value") == 19, F.struct("time"))
    aggregations = {
        "total": sum_of("value"),
        "least": min_of("value"),
        "last_rare": max_of(sparse_time),
    }
    window = reference_window().rowsBetween(start, end)
    expected_columns = {
        name: agg.aggregate(agg.value).over(window)
        for name, agg in aggregations.items()
    }
    actual_df = method(
        OrderedGroups.of(rows, ["group"], ["time"]), **aggregations
    ).to_frame()
    assert_rows_equal(actual_df, rows.withColumns(expected_columns))


def get_max_window_size(groups: OrderedGroups) -> int:
    numbered_groups = groups.nearby(
        lambda df, window: df.withColumn("n", F.row_number().over(window))
    )
    return numbered_groups.to_frame().agg(F.max("n")).first()[0]


@pytest.mark.parametrize(("time", "ties"), [("id * id", False), ("7", True)])
def test_window_partition_size_is_bounded_even_with_duplicates(spark, time, ties):
    skewed_df = spark.range(300_000).selectExpr("'hot' AS group", f"{time} AS time")
    with override_conf(spark, {SLICE_ROWS: "100"}):
        groups = OrderedGroups.of(skewed_df, ["group"], ["time"], ties=ties)
    assert get_max_window_size(groups) < 300
    position_stats_df = (
        groups.numbered()
        .to_frame()
        .agg(F.count_distinct("position"), F.max("position"))
    )
    assert tuple(position_stats_df.first()) == (300_000, 299_999)


def test_slice_size_grows_when_slice_count_exceeds_broadcast_limit(
    spark, crowded, monkeypatch
):
    monkeypatch.setattr("ratewright.operators.sequences.MAX_SLICES", 10)
    skewed_df = spark.range(5000).selectExpr("'hot' AS group", "id AS time")
    assert (
        250
        < get_max_window_size(
            OrderedGroups.of(skewed_df, ["group"], ["time"], max_rows=80)
        )
        < 2500
    )


def test_small_groups_are_not_sliced(spark, crowded):
    small_groups_df = spark.range(1000).selectExpr("id div 2 AS group", "id AS time")
    assert not OrderedGroups.of(small_groups_df, ["group"], ["time"]).is_sliced


def test_window_offset_exceeding_reach_raises(rows):
    with pytest.raises(ValueError, match="reach of 1"):
        OrderedGroups.of(rows, ["group"], ["time"], reach=1).nearby(
            lambda df, _: df, before=2
        )


@pytest.mark.parametrize("length", [1, 2, 7, 12, 30])
def test_blockwise_rolling_aggregates_preserve_precision(spark, length):
    rng = random.Random(length)
    values = [rng.random() for _ in range(40)] + [1e9] + [1000.01] * 50
    nullable_values = [None if rng.random() < 0.3 else value for value in values]
    df = spark.createDataFrame(
        [("g", time, *pair) for time, pair in enumerate(zip(values, nullable_values))],
        "group string, time int, value double, gappy double",
    )
    df = with_rolling_means(
        df, reference_window(), "value", {"mean": length, "longer": 3 * length}
    )
    for row in with_rolling_moments(
        df, reference_window(), "gappy", length, "moments"
    ).collect():
        window_slice = slice(max(0, row.time + 1 - length), row.time + 1)
        non_null_values = [
            value for value in nullable_values[window_slice] if value is not None
        ]
        mean = statistics.fmean(non_null_values) if non_null_values else None
        stddev = statistics.stdev(non_null_values) if len(non_null_values) > 1 else None
        assert row.mean == pytest.approx(
            statistics.fmean(values[window_slice]), rel=1e-14
        )
        for actual, expected in zip(row.moments, (len(non_null_values), mean, stddev)):
            assert actual == (
                None
                if expected is None
                else pytest.approx(expected, rel=1e-13, abs=1e-12)
            )
