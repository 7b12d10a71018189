"""Compute the result of many consecutive daily loads in a single pass.

Each load depends on the previous one, but only through two values that have a closed form:

* A row rejected as late is older than its watermark, so it could not have advanced it. The watermark
  before a load is therefore a running maximum over the valid, non-future-dated rows of earlier days.
* Whether a load updates a key or leaves it unchanged, the stored hash then equals that load's hash.
  So a load writes exactly when its hash differs from the previous load's.

All window partitions here hold one row per day, so their size is bounded by the number of days.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewright.functions.times import utc_midnight
from ratewright.model import CONTENT_COLUMNS, KEY_COLUMNS, SERIES_COLUMNS
from ratewright.operators.relational import (
    get_last_n_per_key,
    lookup_join,
    get_matching_rates,
)
from ratewright.operators.validation import is_valid
from ratewright.operators.watermarks import lookback_columns

SERIES_DAY_COLUMNS = [*SERIES_COLUMNS, "load_date"]


def daily_load_time() -> Column:
    """Return the load timestamp: midnight UTC at the end of `load_date`."""
    return utc_midnight(F.date_add("load_date", 1))


def opening_marks(records: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Return each series' `watermark` before each `load_date` on which it has validated records."""
    can_advance_watermark = is_valid() & (F.col("timestamp") <= daily_load_time())
    preceding_days = (
        Window.partitionBy(SERIES_COLUMNS)
        .orderBy("load_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    watermark = F.greatest("watermark", F.max("newest").over(preceding_days))
    return (
        records.filter(can_advance_watermark)
        .groupBy(SERIES_DAY_COLUMNS)
        .agg(F.max("timestamp").alias("newest"))
        .join(watermarks, SERIES_COLUMNS, "left")
        .select(*SERIES_DAY_COLUMNS, watermark.alias("watermark"))
    )


def apply_daily_lookback(
    records: DataFrame, watermarks: DataFrame, lookback: timedelta
) -> DataFrame:
    """Apply the lookback check to validated records using each daily load's opening watermarks."""
    with_watermarks = lookup_join(records, watermarks, SERIES_DAY_COLUMNS)
    return with_watermarks.withColumns(
        lookback_columns(daily_load_time(), lookback)
    ).drop("watermark")


def compute_final_writes(
    accepted_records: DataFrame, stored_rates: DataFrame
) -> DataFrame:
    """Return the last written row and its `write_count` for each key written by any load.

    A record is ignored if the stored row came from that record or from one loaded after it. A day
    loaded in several parts counts as one write.
    """
    payload_hash = F.struct("provider_payload_hash")
    existing_rates = get_matching_rates(stored_rates, accepted_records).select(
        *KEY_COLUMNS,
        "ingested_at",
        "updated_at",
        "write_count",
        F.col("arrival_seq").alias("stored_seq"),
        payload_hash.alias("stored"),
    )
    is_same_load = daily_load_time().eqNullSafe(F.col("updated_at"))
    is_newer = F.when(
        is_same_load, F.col("arrival_seq") > F.col("stored_seq")
    ).otherwise(daily_load_time() > F.col("updated_at"))
    load_window = Window.partitionBy(KEY_COLUMNS).orderBy("load_date")
    previous_hash = F.coalesce(F.lag(payload_hash).over(load_window), "stored")
    writes = (
        get_last_n_per_key(
            accepted_records, [*KEY_COLUMNS, "load_date"], ["arrival_seq"]
        )
        .join(existing_rates, KEY_COLUMNS, "left")
        .filter(F.isnull("stored_seq") | is_newer)
        .withColumn("writes", ~payload_hash.eqNullSafe(previous_hash))
        .filter("writes")
    )
    written_values = F.struct(*CONTENT_COLUMNS, "provider_payload_hash", "arrival_seq")
    already_counted = is_same_load & F.isnotnull("write_count")
    write_count = F.zeroifnull(F.max("write_count")) + F.count_if(~already_counted)
    return (
        writes.groupBy(KEY_COLUMNS)
        .agg(
            F.max_by(written_values, "load_date").alias("last"),
            F.min(F.coalesce("ingested_at", daily_load_time())).alias("ingested_at"),
            F.max(daily_load_time()).alias("updated_at"),
            write_count.cast("int").alias("write_count"),
            F.bool_or(F.isnotnull("stored")).alias("was_stored"),
        )
        .select(
            *KEY_COLUMNS,
            "last.*",
            "ingested_at",
            "updated_at",
            "write_count",
            "was_stored",
        )
    )


def compute_final_watermarks(accepted_records: DataFrame) -> DataFrame:
    """Return each series' latest timestamp as its watermark, with the first load that reached it."""
    sort_key = F.struct("timestamp", -F.unix_date("load_date"))
    watermarks = accepted_records.groupBy(SERIES_COLUMNS).agg(
        F.max("timestamp").alias("watermark"),
        F.max_by("load_date", sort_key).alias("load_date"),
    )
    return watermarks.select(
        *SERIES_COLUMNS,
        "watermark",
        F.concat_ws("-", F.lit("daily"), "load_date").alias("last_successful_run_id"),
        daily_load_time().alias("updated_at"),
    )
