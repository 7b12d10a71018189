"""Upsert planning for a batch of valid records against the target table.

The result is a change set no larger than the batch. The store applies it, rewriting only the files
that contain updated rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.hashing import content_hash
from ratewright.model import (
    CONTENT_COLUMNS,
    KEY_COLUMNS,
    LINEAGE_COLUMNS,
    RECORD_COLUMNS,
    RECORD_VERSION,
)
from ratewright.operators.relational import (
    get_last_n_per_key,
    lookup_join,
    split_by_series_months,
    get_matching_rates,
)
from ratewright.sizing import fits_broadcast
from ratewright.sources.folders import materialize

ACTIONS = ["inserted", "updated", "unchanged"]


@dataclass(frozen=True)
class MergeRule:
    """Deduplication order and update condition for an upsert.

    Attributes:
        newest_by: Sort columns for deduplication; the last record per key is kept.
        compare: Columns compared with the target row, using null-safe equality.
        must_exceed: Whether an update requires greater values rather than just different ones.
    """

    newest_by: Sequence[str]
    compare: Sequence[str]
    must_exceed: bool = False


BY_PROVIDER_HASH = MergeRule(["arrival_seq"], ["provider_payload_hash"])
BY_CONTENT = MergeRule(["fetched_at", "response_id", "position"], CONTENT_COLUMNS)
BY_ARRIVAL_ORDER = MergeRule(["arrival_seq"], ["arrival_seq"], must_exceed=True)


def plan_changes(
    records: DataFrame,
    target: DataFrame,
    run_time: datetime,
    rule: MergeRule = BY_PROVIDER_HASH,
) -> DataFrame:
    """Return the latest record per key with its merge `action` and audit timestamps."""
    incoming = F.struct(*rule.compare)
    existing = F.col("stored")
    audit_columns = [
        name for name in ("ingested_at", "write_count") if name in target.columns
    ]
    matched = get_matching_rates(target, records).select(
        *KEY_COLUMNS, *audit_columns, incoming.alias("stored")
    )
    should_update = incoming > existing if rule.must_exceed else incoming != existing
    action = (
        F.when(existing.isNull(), "inserted")
        .when(should_update, "updated")
        .otherwise("unchanged")
    )
    return (
        get_last_n_per_key(records, KEY_COLUMNS, rule.newest_by)
        .join(matched, KEY_COLUMNS, "left")
        .withColumns(
            {
                "action": action,
                "ingested_at": F.coalesce("ingested_at", F.lit(run_time)),
                "updated_at": F.lit(run_time),
            }
        )
        .drop("stored")
    )


def with_actions(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Label each row of a merged table with its `action`, or 'retained' if not in the batch."""
    actions = changes.select(*KEY_COLUMNS, "action")
    if fits_broadcast(actions):
        return table.join(F.broadcast(actions), KEY_COLUMNS, "left").fillna(
            "retained", ["action"]
        )
    affected, unaffected = split_by_series_months(table, actions)
    labelled = affected.join(actions, KEY_COLUMNS, "left").unionByName(
        unaffected, allowMissingColumns=True
    )
    return labelled.fillna("retained", ["action"])


def with_lineage(records: DataFrame) -> DataFrame:
    """Add a `lineage` struct with each decoded record's version and lineage columns."""
    version = F.lit(RECORD_VERSION).alias("record_version")
    return records.withColumn("lineage", F.struct(version, *LINEAGE_COLUMNS))


def flatten_lineage(table: DataFrame) -> DataFrame:
    """Flatten `lineage` into top-level columns; `record_version` defaults to 1 for legacy rows."""
    version = F.coalesce("lineage.record_version", F.lit(1)).alias("record_version")
    lineage_fields = [f"lineage.{name}" for name in LINEAGE_COLUMNS]
    return table.select(
        *RECORD_COLUMNS, "ingested_at", "updated_at", version, *lineage_fields
    )


def compare_content_hashes(records: DataFrame, target: DataFrame) -> DataFrame:
    """Add `content_hash` and flag whether the content and provider hash differ from the target row.

    If the flags disagree, the provider hash missed a correction or changed for identical content.
    Both are null for keys not in the target.
    """
    content = F.struct(*CONTENT_COLUMNS)
    provider_hash = F.struct("provider_payload_hash")
    matched = materialize(
        get_matching_rates(target, records).select(
            *KEY_COLUMNS,
            content.alias("stored_content"),
            provider_hash.alias("stored_hash"),
        )
    )
    return (
        lookup_join(records, matched, KEY_COLUMNS)
        .withColumns(
            {
                "content_hash": content_hash(),
                "content_changed": content != F.col("stored_content"),
                "sender_hash_changed": provider_hash != F.col("stored_hash"),
            }
        )
        .drop("stored_content", "stored_hash")
    )
