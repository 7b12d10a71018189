"""Replay the circuit breaker over the call log to see what it would have done at the time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from ratewright.functions.times import add_duration
from ratewright.model import CircuitBreakerPolicy
from ratewright.operators import failover
from ratewright.operators.as_of import greatest_as_of
from ratewright.operators.call_log import CALL_ORDER
from ratewright.operators.relational import lookup_join
from ratewright.operators.sequences import OrderedGroups


def compute_breaker_states(
    calls: DataFrame, providers: DataFrame, policy: CircuitBreakerPolicy
) -> DataFrame:
    """Return each registered provider's `state` after every classified call, with its effective time."""

    def add_tripped_flag(df: DataFrame, window: WindowSpec) -> DataFrame:
        failure_count = F.count("error_category").over(
            window.rowsBetween(1 - policy.threshold, 0)
        )
        return df.withColumn("tripped", failure_count == policy.threshold)

    registered_calls = lookup_join(
        calls, providers.select("data_source"), ["data_source"], "semi"
    )
    calls_by_provider = OrderedGroups.of(
        registered_calls, ["data_source"], CALL_ORDER, reach=policy.threshold - 1
    )
    down_until = F.when(F.col("tripped"), add_duration("fetched_at", policy.cooldown))
    # A call only affects events that occur strictly after it.
    effective_at = add_duration("fetched_at", timedelta(microseconds=1)).alias("at")
    state = F.struct(*CALL_ORDER, down_until.alias("down_until")).alias("state")
    return (
        calls_by_provider.nearby(add_tripped_flag)
        .to_frame()
        .select("data_source", effective_at, state)
    )


def calls_while_down(calls: DataFrame, states: DataFrame) -> DataFrame:
    """Return the calls that were sent to a provider while it was down."""
    output_columns = [
        "request_id",
        "data_source",
        *CALL_ORDER,
        "latency_ms",
        "error_category",
    ]
    with_health = _with_health(
        calls.select(output_columns), states, "fetched_at", "response_id"
    )
    return with_health.filter("is_down").select(output_columns)


def replay_requests(
    shortlists: DataFrame,
    calls: DataFrame,
    states: DataFrame,
    calls_while_down: DataFrame,
) -> DataFrame:
    """Route requests by provider health at request time and report the cost of ignoring the breaker."""
    request_times = shortlists.select("request_id", "requested_at")
    candidates = failover.explode_eligible_providers(shortlists).dropna(
        subset="data_source"
    )
    with_health = _with_health(
        candidates.join(request_times, "request_id"),
        states,
        "requested_at",
        "request_id",
    )
    routes = failover.select_first_available_provider(
        with_health.unionByName(request_times, allowMissingColumns=True)
    )

    failed = F.isnotnull("error_category")
    call_counts = calls.groupBy("request_id").agg(F.count("*").alias("calls"))
    while_down_stats = calls_while_down.groupBy("request_id").agg(
        F.count("*").alias("calls_while_down"),
        F.count_if(~failed).alias("good_while_down"),
        F.sum(F.when(failed, F.col("latency_ms"))).alias("wasted_latency_ms"),
    )
    return (
        request_times.join(routes, "request_id")
        .join(call_counts, "request_id", "left")
        .join(while_down_stats, "request_id", "left")
        .fillna(0)
    )


def _with_health(
    df: DataFrame, states: DataFrame, time_col: str, id_col: str
) -> DataFrame:
    with_time = df.withColumn("at", F.col(time_col))
    with_state = greatest_as_of(with_time, states, ["data_source"], "at", [id_col])
    return with_state.withColumn(
        "is_down", (F.col("at") < F.col("state.down_until")).eqNullSafe(True)
    )
