from collections import Counter

from pyspark.sql import functions as F

from ratewright.llm.ordering import with_global_rank, with_running_total
from tests.support import override_conf

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_ranks_are_contiguous_and_skewed_key_spans_partitions(spark):
    df = spark.range(0, 4000, numPartitions=8).select(
        (F.col("id") % 10 == 0).alias("rare")
    )
    with override_conf(spark, NO_COALESCE_CONF):
        ranked_df = with_global_rank(df, ["rare"])
    actual = sorted((row.rank, row.rare) for row in ranked_df.collect())
    assert actual == [(rank, rank >= 3600) for rank in range(4000)]
    assert len(ranked_df.inputFiles()) > 4


def test_running_totals_restart_in_each_group(spark):
    df = spark.range(3000).withColumn("group", F.least(F.col("id") % 7, F.lit(2)))
    with override_conf(spark, NO_COALESCE_CONF):
        actual = (
            with_running_total(df, "id", ["id"], by=["group"]).orderBy("id").collect()
        )
    totals = Counter()
    for row in actual:
        assert row.before == totals[row.group]
        totals[row.group] += row.id
    assert len(actual) == 3000
