"""Queries that compute Merkle roots over rates and use them to verify data integrity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.model import JobRun
from ratewright.operators import lineage, public_feed
from ratewright.plans.ledger import open_ledger, seal_batches
from ratewright.plans.loading import load_arrivals
from ratewright.queries.defaults import AS_OF, HISTORY_END, RUN, resolve_output_folder
from ratewright.session import run_concurrently
from ratewright.sources.folders import materialize
from ratewright.sources.inputs import Inputs
from ratewright.sources.store import RateStore
from ratewright.sources.tables import overwrite_table

_PRE_LOAD_RUN = JobRun("seal-1", HISTORY_END)
_POST_LOAD_RUN = JobRun("seal-2", AS_OF)


def leaf_hashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored record's leaf hash and position within its series-month batch."""
    return lineage.compute_leaf_hashes(Inputs(spark, data_dir).rates())


def merkle_roots(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the Merkle root of each series-month batch to `batch_proofs`."""
    roots = lineage.compute_batch_roots(Inputs(spark, data_dir).rates())
    return overwrite_table(
        roots, f"{resolve_output_folder(spark, output_dir)}/batch_proofs"
    )


def verify_batches(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the stored table's batch roots, then verify the warehouse replica against them."""
    proofs = merkle_roots(spark, data_dir, output_dir=output_dir)
    return lineage.verify_batches(Inputs(spark, data_dir).replica(), proofs)


def full_record_proofs(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write full-record roots to `record_proofs`, then verify every field of the replica."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    proofs = overwrite_table(
        lineage.compute_full_record_roots(inputs.rates()), f"{folder}/record_proofs"
    )
    return lineage.verify_full_records(inputs.replica(), proofs)


def anchor_digests(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the stored table's batch roots and hash them into one publishable digest per month."""
    return lineage.compute_anchor_digests(
        merkle_roots(spark, data_dir, output_dir=output_dir)
    )


def inclusion_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle inclusion proof for each corrected record within its batch."""
    was_corrected = F.col("updated_at") > F.col("ingested_at")
    return lineage.build_inclusion_proofs(
        Inputs(spark, data_dir).rates(), was_corrected
    )


def verify_inclusion_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each corrected record in the warehouse replica using only its inclusion proof."""
    proofs = materialize(inclusion_proofs(spark, data_dir))
    return lineage.verify_inclusion(Inputs(spark, data_dir).replica(), proofs)


def dataset_version_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one root per provider that identifies the exact version of its full history."""
    return lineage.compute_dataset_version_roots(Inputs(spark, data_dir).rates())


def reference_proofs(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Write one root per pair over its last 120 days of public rates to `reference_proofs`."""
    proofs = public_feed.build_pair_proofs(
        Inputs(spark, data_dir).reference_feed(), as_of
    )
    return overwrite_table(
        proofs, f"{resolve_output_folder(spark, output_dir)}/reference_proofs"
    )


def audit_events(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Record batch roots before and after a load, retry the last write and return the ledger."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    ledger = open_ledger(spark, f"{folder}/audit_ledger")
    store = RateStore(spark, folder)

    def seed_and_load() -> None:
        load_arrivals(
            store.seed(inputs.rates(), inputs.watermarks()), inputs.arrivals(), RUN
        )

    run_concurrently(
        spark,
        lambda: seal_batches(ledger, inputs.rates(), _PRE_LOAD_RUN),
        seed_and_load,
    )
    seal_batches(ledger, store.rates.read(), _POST_LOAD_RUN)
    seal_batches(ledger, store.rates.read(), _POST_LOAD_RUN)
    return ledger.read()
