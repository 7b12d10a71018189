"""Run metrics and SLA alerts."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.times import seconds_between
from ratewright.model import KEY_COLUMNS, SERIES_COLUMNS
from ratewright.operators.call_log import CALL_ORDER
from ratewright.operators.merging import ACTIONS
from ratewright.operators.validation import is_valid
from ratewright.operators.watermarks import is_loadable

_RUN_SERIES_KEY = ["run_id", *SERIES_COLUMNS]


def compute_extraction_metrics(calls: DataFrame) -> DataFrame:
    """Aggregate calls, retries, records, latency, last error and freshness per run and series."""
    is_failed = F.isnotnull("error_category")
    last_error = F.max(F.when(is_failed, F.struct(*CALL_ORDER, "error_category")))
    freshness_lag = seconds_between(F.max("newest_timestamp"), F.max("fetched_at"))
    return calls.groupBy(_RUN_SERIES_KEY).agg(
        F.count("*").alias("calls"),
        F.count_if(F.col("attempt") > 1).alias("retries"),
        F.count_if(is_failed).alias("failed_calls"),
        F.sum("row_count").alias("extracted_records"),
        F.sum("invalid_count").alias("rejected_records"),
        F.sum("latency_ms").alias("total_latency_ms"),
        last_error["error_category"].alias("last_error_category"),
        freshness_lag.alias("freshness_lag_seconds"),
    )


def compute_load_metrics(validated: DataFrame, changes: DataFrame) -> DataFrame:
    """Count a load's records by outcome for each run, provider and pair.

    `validated` holds all records with their validation and lookback results, and `changes` holds
    the deduplicated records. Loadable records missing from `changes` count as superseded.
    """
    status = (
        F.when(~is_valid(), "rejected").when(is_loadable(), "kept").otherwise("skipped")
    )
    events = validated.select(
        *_RUN_SERIES_KEY, "timestamp", status.alias("fate")
    ).unionByName(
        changes.select(*_RUN_SERIES_KEY, "timestamp", F.col("action").alias("fate"))
    )
    counts = {
        name: F.count_if(F.col("fate") == name)
        for name in ["rejected", "skipped", "kept", *ACTIONS]
    }
    return events.groupBy(_RUN_SERIES_KEY).agg(
        (counts["rejected"] + counts["skipped"] + counts["kept"]).alias("received"),
        counts["rejected"].alias("rejected"),
        counts["skipped"].alias("skipped"),
        (counts["kept"] - sum(counts[action] for action in ACTIONS)).alias(
            "superseded"
        ),
        *(counts[action].alias(action) for action in ACTIONS),
        F.max(F.when(F.col("fate") == "kept", F.col("timestamp"))).alias(
            "newest_timestamp"
        ),
    )


def compute_ingestion_metrics(
    calls: DataFrame, validated: DataFrame, changes: DataFrame
) -> DataFrame:
    """Join extraction metrics with load metrics for each run, provider and pair."""
    count_columns = ["quarantined", "skipped", "superseded", *ACTIONS]
    load_metrics = compute_load_metrics(validated, changes).withColumnRenamed(
        "rejected", "quarantined"
    )
    load_metrics = load_metrics.select(*_RUN_SERIES_KEY, *count_columns)
    joined = compute_extraction_metrics(calls).join(
        load_metrics, _RUN_SERIES_KEY, "left"
    )
    return joined.fillna(0, count_columns)


def sla_alerts(
    observations: DataFrame,
    outcomes: DataFrame,
    as_of: datetime,
    max_lag: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Return an alert for each series lagging beyond `max_lag` and each request no provider served.

    Future-dated observations are excluded from the freshness check.
    """
    stale_series = (
        observations.select(KEY_COLUMNS)
        .filter(F.col("timestamp") <= as_of)
        .groupBy(SERIES_COLUMNS)
        .agg(seconds_between(F.max("timestamp"), F.lit(as_of)).alias("lag_seconds"))
        .filter(F.col("lag_seconds") > max_lag.total_seconds())
        .withColumn("alert_type", F.lit("stale series"))
    )
    failed_requests = outcomes.filter(F.isnull("provider")).select(
        F.lit("failed request").alias("alert_type"),
        "currency_pair",
        "request_id",
        F.col("error").alias("message"),
    )
    alerts = stale_series.unionByName(failed_requests, allowMissingColumns=True)
    return alerts.select(
        "alert_type", *SERIES_COLUMNS, "request_id", "lag_seconds", "message"
    )
