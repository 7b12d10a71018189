"""Dead-letter table operations: quarantining records, backlog reporting and revalidation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions import json_values as json
from ratewright.functions.times import assume_utc, utc_month
from ratewright.model import (
    CONTENT_COLUMNS,
    KEY_COLUMNS,
    NUMERIC_COLUMNS,
    SERIES_COLUMNS,
)
from ratewright.operators.relational import lookup_join, get_matching_rates
from ratewright.operators.validation import is_valid, validate_arrivals
from ratewright.sources.folders import materialize


def build_arrival_quarantine(
    validated: DataFrame, run_time: datetime | Column
) -> DataFrame:
    """Build quarantine entries for invalid deduplicated arrivals, preserving their raw payloads."""
    entry_id = F.concat_ws("-", F.lit("arrival"), "arrival_seq")
    return _entries(validated.filter(~is_valid()), entry_id, run_time)


def rejected_records(records: DataFrame, run_time: datetime) -> DataFrame:
    """Build quarantine entries for invalid records decoded from provider responses."""
    rejected = records.filter(~is_valid()).withColumn(
        "arrival_seq", F.lit(None).cast("long")
    )
    entry_id = F.concat_ws("-", F.lit("response"), "response_id", "position")
    return _entries(rejected, entry_id, run_time)


def _entries(
    rejected: DataFrame, entry_id: Column, run_time: datetime | Column
) -> DataFrame:
    """Project records to the quarantine schema. Source-derived IDs keep reruns idempotent."""
    return rejected.select(
        entry_id.alias("quarantine_id"),
        "arrival_seq",
        *SERIES_COLUMNS,
        F.col("timestamp").alias("source_timestamp"),
        "failure_reason",
        "payload",
        F.lit(run_time).alias("quarantined_at"),
    )


def summarize_quarantine_backlog(quarantine: DataFrame, rates: DataFrame) -> DataFrame:
    """Count entries per provider, month and reason, split by whether their key is in `rates`."""
    entries = quarantine.withColumnRenamed("source_timestamp", "timestamp")
    key_counts = entries.groupBy(
        *KEY_COLUMNS,
        utc_month("quarantined_at").alias("month"),
        F.substring_index("failure_reason", ":", 1).alias("reason"),
    ).agg(F.count("*").alias("entries"), F.min("quarantined_at").alias("oldest"))
    stored_keys = get_matching_rates(rates, entries).select(
        *KEY_COLUMNS, F.lit(True).alias("is_stored")
    )
    status = (
        F.when(F.isnull("currency_pair") | F.isnull("timestamp"), "unmatchable")
        .when(F.col("is_stored"), "resolved")
        .otherwise("unresolved")
    )
    return (
        key_counts.join(stored_keys, KEY_COLUMNS, "left")
        .groupBy("data_source", "month", "reason")
        .agg(
            F.sum("entries").alias("entries"),
            *(
                F.sum(F.when(status == name, F.col("entries")).otherwise(0)).alias(name)
                for name in ["unmatchable", "resolved", "unresolved"]
            ),
            F.min(F.when(status == "unresolved", F.col("oldest"))).alias(
                "oldest_unresolved_at"
            ),
        )
    )


def revalidate(quarantine: DataFrame, rates: DataFrame) -> DataFrame:
    """Revalidate each payload against the current rules, treating naive timestamps as UTC.

    Adds the canonical record and a `status`. For each key not already stored, the valid entry with
    the highest ID is marked 'released'.
    """
    validated = materialize(
        validate_arrivals(_parse_payloads(quarantine)).select(
            "quarantine_id",
            "has_payload",
            *KEY_COLUMNS,
            *CONTENT_COLUMNS,
            "failure_reason",
        )
    )
    valid = validated.filter(is_valid())
    stored_keys = get_matching_rates(rates, valid).select(
        *KEY_COLUMNS, F.lit(True).alias("is_stored")
    )
    keys = (
        valid.groupBy(KEY_COLUMNS)
        .agg(F.max("quarantine_id").alias("last_id"))
        .join(stored_keys, KEY_COLUMNS, "left")
    )
    status = (
        F.when(~F.col("has_payload"), "no payload")
        .when(~is_valid(), "still invalid")
        .when(F.col("is_stored"), "already stored")
        .when(F.col("quarantine_id") < F.col("last_id"), "superseded")
        .otherwise("released")
    )
    return lookup_join(validated, materialize(keys), KEY_COLUMNS).select(
        "quarantine_id",
        *KEY_COLUMNS,
        *CONTENT_COLUMNS,
        F.when(F.col("has_payload"), F.col("failure_reason")).alias("failure_reason"),
        status.alias("status"),
    )


def _parse_payloads(quarantine: DataFrame) -> DataFrame:
    field_mapping = {
        name: name for name in ["currency_pair", "timestamp", *CONTENT_COLUMNS]
    }
    raw_fields = F.col("sent")
    return (
        quarantine.withColumn("document", json.parse_document(F.col("payload")))
        .withColumn("sent", json.fields(F.col("document"), field_mapping))
        .select(
            "quarantine_id",
            "data_source",
            raw_fields.isNotNull().alias("has_payload"),
            json.as_string(raw_fields["currency_pair"]).alias("currency_pair"),
            assume_utc(json.as_string(raw_fields["timestamp"])).alias("timestamp_text"),
            json.as_string(raw_fields["source_kind"]).alias("source_kind"),
            *(json.as_number(raw_fields[name]).alias(name) for name in NUMERIC_COLUMNS),
        )
    )
