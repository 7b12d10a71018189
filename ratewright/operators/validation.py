"""Bringing records into canonical form and deciding whether they may be stored."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType, TimestampType

from ratewright.functions.pairs import normalize_pair
from ratewright.functions.rules import failure_reason
from ratewright.functions.times import utc_midnight, parse_zoned_timestamp
from ratewright.model import CONTENT_COLUMNS, NUMERIC_COLUMNS, RECORD_COLUMNS
from ratewright.operators.relational import block_filter_pushdown

_REQUIRED_COLUMNS = {"currency_pair", "timestamp", "close"}


def to_canonical(
    rows: DataFrame,
    data_source: str,
    source_kind: str,
    columns: Mapping[str, Column | str],
) -> DataFrame:
    """Map any table onto the canonical record. Fields that it lacks stay null.

    `columns` says where `currency_pair`, `timestamp`, `close` and any other numbers come from.
    A date stands for its midnight UTC. A time without a zone, typed or written, names no instant
    and becomes null, so that validation rejects it.
    """
    if (
        not _REQUIRED_COLUMNS
        <= set(columns)
        <= _REQUIRED_COLUMNS | set(NUMERIC_COLUMNS)
    ):
        raise ValueError(
            f"map {sorted(_REQUIRED_COLUMNS)} and, optionally, open, high, low and volume"
        )
    missing = {name: F.lit(None) for name in NUMERIC_COLUMNS if name not in columns}
    mapped = rows.select(*columns.values()).toDF(*columns).withColumns(missing)
    return mapped.select(
        F.lit(data_source).alias("data_source"),
        normalize_pair(F.col("currency_pair")).alias("currency_pair"),
        _to_timestamp(F.col("timestamp"), mapped.schema["timestamp"].dataType).alias(
            "timestamp"
        ),
        F.lit(source_kind).alias("source_kind"),
        *(F.col(name).try_cast("double").alias(name) for name in NUMERIC_COLUMNS),
    )


def _to_timestamp(time: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampType):
        return time
    if isinstance(data_type, DateType):
        return utc_midnight(time)
    if isinstance(data_type, StringType):
        return parse_zoned_timestamp(time)
    return F.lit(None).cast("timestamp")


def stage_rates(rates: DataFrame) -> DataFrame:
    """The canonical columns with their numbers as doubles. No row is dropped or repaired."""
    return rates.select(RECORD_COLUMNS).withColumns(
        {name: F.col(name).cast("double") for name in NUMERIC_COLUMNS}
    )


def normalize_pairs(records: DataFrame) -> DataFrame:
    """Respell `currency_pair` as BASE/QUOTE, keeping the sender's spelling in `pair_as_sent`."""
    sent = F.col("currency_pair")
    return records.withColumns(
        {"pair_as_sent": sent, "currency_pair": normalize_pair(sent)}
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Normalise canonical records and add `failure_reason`, which is null for valid ones."""
    checked = normalize_pairs(records).withColumn("failure_reason", failure_reason())
    return block_filter_pushdown(
        checked, "currency_pair", "timestamp", "failure_reason"
    )


def validate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Turn each arrival's `timestamp_text` into its `timestamp`, then validate it.

    An invalid arrival also gets a `payload`: its pair, time, kind and numbers as sent, in JSON.
    """
    timed = arrivals.withColumn(
        "timestamp", parse_zoned_timestamp(F.col("timestamp_text"))
    )
    as_sent = F.struct(
        F.col("pair_as_sent").alias("currency_pair"),
        F.col("timestamp_text").alias("timestamp"),
        *CONTENT_COLUMNS,
    )
    return (
        validate_records(timed)
        .withColumn("payload", F.when(~is_valid(), F.to_json(as_sent)))
        .drop("pair_as_sent", "timestamp_text")
    )


def valid_arrivals(arrivals: DataFrame) -> DataFrame:
    """The arrivals that pass validation, normalised."""
    return validate_arrivals(arrivals).filter(is_valid())


def deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """One delivery of each arrival. Copies are merged before the shuffle as well as after it."""
    return arrivals.dropDuplicates(["arrival_seq"])


def is_valid() -> Column:
    """Whether a validated record broke no rule."""
    return F.isnull("failure_reason")


def is_not_future_dated() -> Column:
    """Whether an arrival describes a moment that had come when it was received."""
    return F.col("timestamp") <= F.col("received_at")
