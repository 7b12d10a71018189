"""Per-series high watermarks, with a lookback window for late-arriving and corrected rows.

These watermarks are stored as table rows. Spark's streaming watermark is global to a query, so a
fast series would cause a slower series' rows to be dropped as late.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions.pairs import build_pair
from ratewright.functions.times import utc_midnight, add_duration, utc_month
from ratewright.model import DEFAULT_LOOKBACK, KEY_COLUMNS, SERIES_COLUMNS, JobRun
from ratewright.operators.relational import lookup_join
from ratewright.operators.sequences import OrderedGroups, max_of, min_of, sum_of
from ratewright.operators.validation import is_not_future_dated, is_valid
from ratewright.sources.folders import materialize
from ratewright.sources.payloads import FORMATS, PayloadFormat, dispatch_by_format

WATERMARK_COLUMNS = ["watermark", "last_successful_run_id", "updated_at"]


def with_watermark(df: DataFrame, watermarks: DataFrame) -> DataFrame:
    """Add the `watermark` of each row's series, or null if the series has none."""
    return lookup_join(
        df, watermarks.select(*SERIES_COLUMNS, "watermark"), SERIES_COLUMNS
    )


def classify_by_lookback(
    records: DataFrame,
    watermarks: DataFrame,
    run_time: datetime,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Add `window_start` and a `verdict` of 'kept', 'too late' or 'future' to validated records.

    Both bounds are inclusive, and a series without a watermark gets a full load. `verdict` is null
    for invalid records.
    """
    watermarked = with_watermark(records, watermarks)
    return watermarked.withColumns(lookback_columns(F.lit(run_time), lookback)).drop(
        "watermark"
    )


def lookback_columns(run_time: Column, lookback: timedelta) -> dict[str, Column]:
    """Return the columns that `classify_by_lookback` adds, for rows that already have a `watermark`."""
    window_start = add_duration("watermark", -lookback)
    event_time = F.col("timestamp")
    status = (
        F.when(event_time > run_time, "future")
        .when(event_time < window_start, "too late")
        .otherwise("kept")
    )
    return {"window_start": window_start, "verdict": F.when(is_valid(), status)}


def is_loadable() -> Column:
    """Return whether a classified record is valid and within its series' time bounds."""
    return F.col("verdict") == "kept"


def propose_watermarks(persisted: DataFrame, run: JobRun) -> DataFrame:
    """Return a candidate watermark at the latest persisted timestamp of each series."""
    return persisted.groupBy(SERIES_COLUMNS).agg(
        F.max("timestamp").alias("watermark"),
        F.lit(run.id).alias("last_successful_run_id"),
        F.lit(run.time).alias("updated_at"),
    )


def advance_watermarks(watermarks: DataFrame, proposed: DataFrame) -> DataFrame:
    """Return all watermarks after upserting new or later proposals, which are flagged as `advanced`."""
    old = watermarks.select(*SERIES_COLUMNS, F.struct(*WATERMARK_COLUMNS).alias("old"))
    new = proposed.select(*SERIES_COLUMNS, F.struct(*WATERMARK_COLUMNS).alias("new"))
    has_advanced = F.coalesce(
        F.col("new.watermark") > F.col("old.watermark"), F.isnull("old")
    )
    latest = F.when(has_advanced, F.col("new")).otherwise(F.col("old"))
    return old.join(new, SERIES_COLUMNS, "full").select(
        *SERIES_COLUMNS,
        *(latest[name].alias(name) for name in WATERMARK_COLUMNS),
        has_advanced.alias("advanced"),
    )


def plan_extractions(
    rates: DataFrame, watermarks: DataFrame, lookback: timedelta = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute each series' next extraction start time and check its watermark against the stored rows."""
    since = add_duration("watermark", -lookback)
    stored_stats = (
        with_watermark(rates.select(KEY_COLUMNS), watermarks)
        .groupBy(SERIES_COLUMNS)
        .agg(
            F.max("timestamp").alias("newest_stored"),
            F.count_if(since.isNull() | (F.col("timestamp") >= since)).alias(
                "rows_to_reread"
            ),
        )
    )
    watermark = F.col("watermark")
    latest_stored = F.col("newest_stored")
    watermark_state = (
        F.when(watermark.isNull(), "missing")
        .when(latest_stored.isNull(), "orphan")
        .when(watermark < latest_stored, "behind")
        .when(watermark > latest_stored, "ahead")
        .otherwise("current")
    )
    return stored_stats.join(watermarks, SERIES_COLUMNS, "full").select(
        *SERIES_COLUMNS,
        watermark,
        latest_stored,
        since.alias("since"),
        watermark_state.alias("mark_state"),
        F.coalesce("rows_to_reread", F.lit(0)).alias("rows_to_reread"),
    )


def get_stored_rates_since(
    requests: DataFrame,
    providers: DataFrame,
    rates: DataFrame,
    formats: Mapping[str, PayloadFormat] = FORMATS,
) -> DataFrame:
    """Summarise stored rates per request and listed provider, starting at that provider's lower bound.

    Joining requests to rates would pair every request for a popular series with all its rows. To avoid
    that fan-out, the bounds are unioned into the series and a window aggregates the rows after each.
    """
    request_providers = requests.select(
        "request_id",
        "since",
        build_pair().alias("currency_pair"),
        F.explode(F.array_distinct("providers")).alias("data_source"),
    )
    provider_formats = providers.select("data_source", "payload_format")
    lower_bound = dispatch_by_format(
        formats, lambda payload_format: payload_format.lower_bound(F.col("since"))
    )
    request_bounds = lookup_join(
        request_providers, provider_formats, ["data_source"], "inner"
    ).select(
        *SERIES_COLUMNS,
        lower_bound.alias("timestamp"),
        F.lit(False).alias("is_stored"),
        "request_id",
    )
    # Months that contain no lower bound can be pre-aggregated before the shuffle.
    month = utc_month("timestamp")
    boundary_months = request_bounds.agg(F.collect_set(F.unix_date(month))).first()[0]
    time_bucket = F.when(
        F.unix_date(month).isin(boundary_months), F.col("timestamp")
    ).otherwise(utc_midnight(month))
    stored_stats = rates.groupBy(*SERIES_COLUMNS, time_bucket.alias("timestamp")).agg(
        F.lit(True).alias("is_stored"),
        F.count("*").alias("row_count"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )

    # A null bound sorts first, and a bound sorts before a stored row with the same timestamp.
    timeline = materialize(
        request_bounds.unionByName(stored_stats, allowMissingColumns=True)
    )
    aggregated = OrderedGroups.of(
        timeline, SERIES_COLUMNS, ["timestamp", "is_stored", "request_id"]
    ).later(
        row_count=sum_of("row_count"),
        first_timestamp=min_of("first_timestamp"),
        last_timestamp=max_of("last_timestamp"),
    )
    return (
        aggregated.to_frame()
        .filter(~F.col("is_stored"))
        .select(
            "request_id",
            "data_source",
            F.col("timestamp").alias("lower_bound"),
            F.coalesce("row_count", F.lit(0)).alias("row_count"),
            "first_timestamp",
            "last_timestamp",
        )
    )


def profile_late_arrivals(
    arrivals: DataFrame,
    watermarks: DataFrame,
    lookback_days: Sequence[int] = (0, 1, 3, 7, 14, 30, 60),
) -> DataFrame:
    """Count, per provider, the arrivals that each candidate lookback would miss.

    Expects deduplicated, valid arrivals. Lateness is measured against the series' high watermark
    at the time of arrival.
    """
    eligible = arrivals.filter(is_not_future_dated()).select(
        *KEY_COLUMNS, "arrival_seq"
    )
    ordered_arrivals = OrderedGroups.of(
        materialize(with_watermark(eligible, watermarks)), order=["arrival_seq"]
    )
    high_watermark = F.greatest("watermark", "newest_before")

    def count_missed(days: int) -> Column:
        is_too_late = F.col("timestamp") < add_duration(
            high_watermark, -timedelta(days=days)
        )
        return F.struct(
            F.lit(days).alias("lookback_days"), F.count_if(is_too_late).alias("missed")
        )

    counts = (
        ordered_arrivals.earlier(newest_before=max_of("timestamp"))
        .to_frame()
        .groupBy("data_source")
        .agg(
            F.count("*").alias("arrivals"),
            F.array(*map(count_missed, lookback_days)).alias("misses"),
        )
    )
    missed_share = (F.col("missed") / F.col("arrivals")).alias("missed_share")
    return counts.select("*", F.inline("misses")).select(
        "data_source", "lookback_days", "arrivals", "missed", missed_share
    )
