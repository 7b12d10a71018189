"""Provider metrics derived from the call log: health, outages, retries and latency."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from ratewright.functions.times import utc_date
from ratewright.model import BackoffPolicy, CircuitBreakerPolicy
from ratewright.operators.decoding import deduplicate_responses
from ratewright.operators.relational import lookup_join
from ratewright.operators.sequences import OrderedGroups, min_of

CALL_ORDER = ["fetched_at", "response_id"]

_TOO_MANY_REQUESTS = 429
# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_LATENCY_ACCURACY = 2000


def compute_provider_health(
    calls: DataFrame,
    providers: DataFrame,
    as_of: datetime,
    breaker: CircuitBreakerPolicy = CircuitBreakerPolicy(),
) -> DataFrame:
    """Compute circuit breaker state per registered provider from classified calls up to `as_of`."""
    calls = calls.filter(F.col("fetched_at") <= as_of)
    is_failure = F.isnotnull("error_category")
    sort_key = F.struct(*CALL_ORDER)
    last_successes = (
        calls.filter(~is_failure)
        .groupBy("data_source")
        .agg(F.max(sort_key).alias("last_good"))
    )
    call_stats = (
        lookup_join(calls, last_successes, ["data_source"])
        .groupBy("data_source")
        .agg(
            F.count("*").alias("calls"),
            F.count_if(F.isnull("last_good") | (sort_key > F.col("last_good"))).alias(
                "consecutive_failures"
            ),
            F.max("last_good.fetched_at").alias("last_success_at"),
            F.max(F.when(is_failure, F.col("fetched_at"))).alias("last_failure_at"),
        )
    )
    is_tripped = F.col("consecutive_failures") >= breaker.threshold
    return (
        providers.select("data_source")
        .join(call_stats, "data_source", "left")
        .fillna(0, ["calls", "consecutive_failures"])
        .withColumn(
            "is_down",
            is_tripped & (F.col("last_failure_at") > as_of - breaker.cooldown),
        )
    )


def provider_outages(responses: DataFrame, min_calls: int = 3) -> DataFrame:
    """Find runs of at least `min_calls` consecutive transport failures per provider.

    Failures belong to the same outage if and only if they share the same next answered call.
    """
    calls = deduplicate_responses(responses).select(
        "data_source",
        "request_id",
        *CALL_ORDER,
        F.isnull("transport_error").alias("answered"),
    )
    sort_key = F.struct(*CALL_ORDER)
    failures = (
        OrderedGroups.of(calls, ["data_source"], CALL_ORDER, max_rows=responses.count())
        .later(recovery=min_of(F.when(F.col("answered"), sort_key)))
        .to_frame()
        .filter(~F.col("answered"))
    )
    outages = failures.groupBy("data_source", "recovery").agg(
        F.min(sort_key).alias("first"),
        F.max("fetched_at").alias("last_failure_at"),
        F.count("*").alias("failed_calls"),
        F.count_distinct("request_id").alias("requests"),
    )
    return outages.filter(F.col("failed_calls") >= min_calls).select(
        "data_source",
        F.col("first.response_id").alias("first_response_id"),
        F.col("first.fetched_at").alias("started_at"),
        "last_failure_at",
        F.col("recovery.fetched_at").alias("recovered_at"),
        "failed_calls",
        "requests",
    )


def retry_backoff_audit(
    responses: DataFrame, policy: BackoffPolicy = BackoffPolicy()
) -> DataFrame:
    """Compare the delay before each retry with the policy's exponential backoff."""
    keys = ["request_id", "data_source"]
    order = ["attempt", "response_id"]
    calls = deduplicate_responses(responses).select(
        *keys, *order, "fetched_at", "latency_ms"
    )

    def add_retry_delays(df: DataFrame, window: WindowSpec) -> DataFrame:
        start_us = F.unix_micros("fetched_at")
        prev_latency_us = F.lag("latency_ms").over(window) * 1000.0
        backoff_ms = policy.first_wait_ms * F.pow(
            2.0, F.lag("attempt").over(window) - 1.0
        )
        return df.withColumns(
            {
                "is_retry": backoff_ms.isNotNull(),
                "wait_ms": (start_us - F.lag(start_us).over(window) - prev_latency_us)
                / 1000,
                "policy_ms": F.least(backoff_ms, F.lit(float(policy.longest_wait_ms))),
            }
        )

    attempts = OrderedGroups.of(calls, keys, order, reach=1, max_rows=responses.count())
    actual_wait = F.col("wait_ms")
    expected_wait = F.col("policy_ms")
    verdict = (
        F.when(F.col("attempt") > policy.max_attempts, "over limit")
        .when(actual_wait.isNull(), "unknown")
        .when(actual_wait < expected_wait, "too soon")
        .when(
            actual_wait > expected_wait * (100 + policy.jitter_percent) / 100,
            "too late",
        )
        .otherwise("ok")
    )
    return (
        attempts.nearby(add_retry_delays)
        .to_frame()
        .filter("is_retry")
        .select(
            "response_id",
            *keys,
            "attempt",
            actual_wait,
            expected_wait,
            verdict.alias("verdict"),
        )
    )


def compute_daily_service_levels(responses: DataFrame) -> DataFrame:
    """Compute exact call counts and approximate latency percentiles per provider and UTC day."""
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
    latency = F.col("latency_ms").cast("double")
    estimates = F.percentile_approx(
        latency, list(percentiles.values()), _LATENCY_ACCURACY
    )
    return (
        deduplicate_responses(responses)
        .groupBy("data_source", utc_date("fetched_at").alias("call_date"))
        .agg(
            F.count("*").alias("calls"),
            F.count("transport_error").alias("transport_failures"),
            F.count_if(F.col("http_status") == _TOO_MANY_REQUESTS).alias("throttled"),
            F.count("latency_ms").alias("timed_calls"),
            *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
        )
    )
