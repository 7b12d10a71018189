"""Tamper evidence for stored rates. A *batch* is one series in one UTC month.

A proof shows that dates, pairs and closes have not changed since it was created. It does not
guarantee that they were correct, and only a full-record proof covers the other fields.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions.hashing import (
    FULL_LEAF_VERSION,
    full_record_leaf,
    record_leaf,
)
from ratewright.functions.numbers import is_finite
from ratewright.functions.times import utc_month
from ratewright.model import KEY_COLUMNS, SERIES_COLUMNS, JobRun
from ratewright.operators import merkle
from ratewright.operators.relational import lookup_join
from ratewright.operators.sequences import OrderedGroups
from ratewright.sources.folders import materialize

BATCH_COLUMNS = [*SERIES_COLUMNS, "month"]


def with_batch_month(rates: DataFrame) -> DataFrame:
    """Add the UTC `month` column used in the batch key."""
    return rates.withColumn("month", utc_month("timestamp"))


def compute_leaf_hashes(rates: DataFrame) -> DataFrame:
    """Compute each row's `leaf_hash` and `position` within its batch."""
    numbered = (
        OrderedGroups.of(with_batch_month(rates), BATCH_COLUMNS).numbered().to_frame()
    )
    return numbered.select(
        *KEY_COLUMNS, "month", "position", record_leaf().alias("leaf_hash")
    )


def compute_batch_roots(rates: DataFrame) -> DataFrame:
    """Compute the `record_count` and `merkle_root` of each batch. Input keys must be unique."""
    return merkle.roots(
        OrderedGroups.of(with_batch_month(rates), BATCH_COLUMNS), record_leaf()
    )


def compute_full_record_roots(records: DataFrame) -> DataFrame:
    """Compute full-record batch roots with their `leaf_version`. Duplicates and nulls are allowed."""
    leaves = with_batch_month(records).select(
        *BATCH_COLUMNS, "timestamp", full_record_leaf().alias("leaf")
    )
    batches = OrderedGroups.of(leaves, BATCH_COLUMNS, ["timestamp", "leaf"], ties=True)
    return merkle.roots(batches, F.col("leaf")).withColumn(
        "leaf_version", F.lit(FULL_LEAF_VERSION)
    )


def verify_full_records(replica: DataFrame, proofs: DataFrame) -> DataFrame:
    """Verify every field of a replica's rows against sealed roots from `compute_full_record_roots`."""
    return _compare(
        proofs, compute_full_record_roots(replica), [*BATCH_COLUMNS, "leaf_version"]
    )


def verify_batches(replica: DataFrame, proofs: DataFrame) -> DataFrame:
    """Verify a replica, which may contain invalid or duplicate rows, against sealed batch roots."""
    hashable = with_batch_month(
        replica.select(*KEY_COLUMNS, "close")
        .dropna(subset=KEY_COLUMNS)
        .filter(is_finite("close"))
    )
    batches = OrderedGroups.of(
        hashable, BATCH_COLUMNS, ["timestamp", "close"], ties=True
    )
    return _compare(proofs, merkle.roots(batches, record_leaf()), BATCH_COLUMNS)


def _compare(
    expected_roots: DataFrame, actual_roots: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Compare both roots and counts, since duplicating the last row can leave a root unchanged."""

    def prepare_join_side(roots: DataFrame, side: str) -> DataFrame:
        # Wrapping the join keys in a struct makes the join null-safe.
        keyed = roots.select(F.struct(*join_keys), "record_count", "merkle_root")
        return keyed.toDF("batch", f"{side}_count", f"{side}_root")

    is_intact = (F.col("sealed_count") == F.col("found_count")) & (
        F.col("sealed_root") == F.col("found_root")
    )
    status = (
        F.when(F.isnull("found_count"), "missing")
        .when(F.isnull("sealed_count"), "new")
        .when(is_intact, "intact")
        .otherwise("changed")
    )
    joined = prepare_join_side(expected_roots, "sealed").join(
        prepare_join_side(actual_roots, "found"), "batch", "full"
    )
    comparison_columns = ["sealed_count", "found_count", "sealed_root", "found_root"]
    return joined.select("batch.*", *comparison_columns, status.alias("status"))


def build_inclusion_proofs(rates: DataFrame, predicate: Column) -> DataFrame:
    """Build a Merkle inclusion proof linking each row matching `predicate` to its batch root.

    Only batches containing a matching row are hashed.
    """
    claim = F.when(predicate, F.col("timestamp")).alias("claim")
    records = with_batch_month(rates).select(*KEY_COLUMNS, "month", "close", claim)
    batch_sizes = records.groupBy(BATCH_COLUMNS).agg(
        F.count("*").alias("size"), F.count("claim").alias("claims")
    )
    matched_batches = materialize(batch_sizes.filter(F.col("claims") > 0))
    total_rows, max_batch_size = (
        matched_batches.agg(F.sum("size"), F.max("size")).fillna(0).first()
    )
    records = lookup_join(
        records, matched_batches.select(BATCH_COLUMNS), BATCH_COLUMNS, "semi"
    )
    batches = OrderedGroups.of(
        records, BATCH_COLUMNS, max_rows=total_rows, largest_group=max_batch_size
    )
    return merkle.proofs(batches, record_leaf(), F.col("claim")).select(
        *SERIES_COLUMNS,
        F.col("claim").alias("timestamp"),
        "month",
        "position",
        F.col("node").alias("leaf_hash"),
        "siblings",
        "merkle_root",
    )


def verify_inclusion(replica: DataFrame, proofs: DataFrame) -> DataFrame:
    """Verify individual records in a replica against their materialized inclusion proofs.

    A record is 'proven' when every replica row with its key reproduces the sealed root. The rest
    of the batch is not needed, so corruption elsewhere in the batch does not affect the result.
    """
    matched_records = lookup_join(
        replica.select(*KEY_COLUMNS, "close"),
        proofs.select(KEY_COLUMNS),
        KEY_COLUMNS,
        "semi",
    )
    leaf_stats = matched_records.groupBy(KEY_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min(record_leaf()).alias("least_leaf"),
        F.max(record_leaf()).alias("greatest_leaf"),
    )
    computed_root = merkle.root_from_proof(
        F.col("least_leaf"), F.col("position"), F.col("siblings")
    )
    is_proven = (F.col("least_leaf") == F.col("greatest_leaf")) & (
        computed_root == F.col("merkle_root")
    )
    status = (
        F.when(F.isnull("copies"), "missing")
        .when(is_proven, "proven")
        .otherwise("altered")
    )
    return proofs.join(leaf_stats, KEY_COLUMNS, "left").select(
        *KEY_COLUMNS,
        F.coalesce("copies", F.lit(0)).alias("copies"),
        "merkle_root",
        status.alias("status"),
    )


def compute_anchor_digests(proofs: DataFrame) -> DataFrame:
    """Compute a digest of each month's batch roots that can be published without revealing rates."""
    digests = merkle.roots(
        OrderedGroups.of(proofs, ["month"], SERIES_COLUMNS), F.col("merkle_root")
    )
    record_counts = proofs.groupBy("month").agg(
        F.sum("record_count").alias("record_count")
    )
    return (
        digests.withColumnsRenamed(
            {"record_count": "batch_count", "merkle_root": "anchor_digest"}
        )
        .join(record_counts, "month")
        .select("month", "batch_count", "record_count", "anchor_digest")
    )


def compute_dataset_version_roots(rates: DataFrame) -> DataFrame:
    """Compute a Merkle root over each provider's full history to identify the dataset version."""
    histories = OrderedGroups.of(rates, ["data_source"], ["currency_pair", "timestamp"])
    return merkle.roots(histories, record_leaf()).select(
        "data_source",
        "record_count",
        merkle.tree_height(F.col("record_count")).alias("levels"),
        F.col("merkle_root").alias("dataset_root"),
    )


def build_audit_events(proofs: DataFrame, ledger: DataFrame, run: JobRun) -> DataFrame:
    """Build the events a run appends to the ledger, each linked to its batch's previous root."""
    previous_roots = (
        ledger.filter(F.col("recorded_at") < run.time)
        .groupBy(BATCH_COLUMNS)
        .agg(
            F.max_by("merkle_root", F.struct("recorded_at", "run_id")).alias(
                "previous_root"
            )
        )
    )
    return (
        proofs.join(ledger.filter(F.col("run_id") == run.id), BATCH_COLUMNS, "anti")
        .join(previous_roots, BATCH_COLUMNS, "left")
        .withColumns({"run_id": F.lit(run.id), "recorded_at": F.lit(run.time)})
    )
