import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratewright.llm import runtime
from tests.support import override_conf

SMALL_BATCH_CONF = {
    "spark.sql.shuffle.partitions": "2",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


@pytest.mark.parametrize("routes, partitions", [(3, 3), (50, 4)])
def test_maps_each_logical_partition_separately_with_bounded_shuffle_partitions(
    spark, monkeypatch, routes, partitions
):
    def collect_ids(batches):
        yield pa.record_batch(
            {"ids": [[n for batch in batches for n in batch["id"].to_pylist()]]}
        )

    monkeypatch.setattr(runtime, "_MAX_FAN_OUT", 2)
    df = spark.range(500).withColumn("route", (F.col("id") % routes + 10).cast("int"))
    with override_conf(spark, SMALL_BATCH_CONF):
        grouped_df = runtime.map_logical_partitions(
            df, "route", routes, collect_ids, "ids array<long>"
        )
        actual = grouped_df.withColumn("partition", F.spark_partition_id()).collect()
    expected = [list(range(start, 500, routes)) for start in range(routes)]
    assert sorted(sorted(row.ids) for row in actual) == expected
    assert len({row.partition for row in actual}) == partitions
