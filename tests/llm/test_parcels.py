import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratewright.llm.parcels import DuplicateKeyFinder, build_entries


@pytest.mark.parametrize("later_only", [False, True])
def test_hot_key_partitioning_is_balanced_and_independent_of_row_order(
    spark, later_only
):
    finder = DuplicateKeyFinder([("key", "i8")], [("id", "i8")], later_only)
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 9000)
    df = spark.range(0, 12_000, numPartitions=4).withColumn("key", key)

    def generate_entries(batches):
        for batch in batches:
            yield build_entries(
                finder.layout, key=batch["key"].to_numpy(), id=batch["id"].to_numpy()
            )

    def get_partition_ids(input_df):
        duplicates_df = finder.find(
            input_df,
            ["id"],
            generate_entries,
            12_000,
            lambda e: pa.record_batch({"id": e["id"]}),
            "id long",
        )
        return dict(duplicates_df.select("id", F.spark_partition_id()).collect())

    partition_by_id = get_partition_ids(df)
    duplicate_ids = {n for n in range(12_000) if n % 3 == 0 or n >= 9000}
    assert set(partition_by_id) == (
        duplicate_ids - {0} if later_only else duplicate_ids | set(range(3000))
    )
    assert (
        max(list(partition_by_id.values()).count(partition) for partition in range(8))
        < len(partition_by_id) / 6
    )
    assert get_partition_ids(df.sortWithinPartitions(F.desc("id"))) == partition_by_id
