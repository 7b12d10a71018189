"""Provider failover: select each request's first eligible provider that responded successfully."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.functions.pairs import build_pair
from ratewright.model import BackoffPolicy
from ratewright.operators.relational import lookup_join
from ratewright.operators.sequences import OrderedGroups, max_of
from ratewright.sizing import fits_broadcast

# Error messages returned to callers when a request fails.
NO_ELIGIBLE_PROVIDER_ERROR = "No provider satisfies the requested capabilities"
ALL_PROVIDERS_FAILED_ERROR = "All eligible providers failed"
FAILURE_TEMPLATE = "%s: attempt %d: %s"
FAILURE_SEPARATOR = " | "

_ATTEMPT_ORDER = ["place", "attempt", "response_id"]


def shortlist_providers(requests: DataFrame, providers: DataFrame) -> DataFrame:
    """Return one row per request with its `eligible` providers in the caller's priority order.

    A request for OHLC bars never falls back to a reference-rate provider. No other capability is
    checked. Unregistered providers are skipped and duplicates keep their first position.
    """
    requested_providers = requests.select(
        "request_id",
        "requested_at",
        "require_ohlc",
        build_pair().alias("currency_pair"),
        F.posexplode_outer(F.array_distinct("providers")).alias(
            "listed_at", "data_source"
        ),
    )
    candidates = lookup_join(
        requested_providers,
        providers.select("data_source", "supports_ohlc"),
        ["data_source"],
    )
    is_eligible = F.isnotnull("supports_ohlc") & (
        F.col("supports_ohlc") | ~F.col("require_ohlc")
    )
    eligible_providers = F.collect_list(
        F.when(is_eligible, F.struct("listed_at", "data_source"))
    )
    return candidates.groupBy("request_id", "requested_at", "currency_pair").agg(
        F.sort_array(eligible_providers)["data_source"].alias("eligible")
    )


def explode_eligible_providers(shortlists: DataFrame) -> DataFrame:
    """Return one row per request and eligible provider, or an error row if none is eligible."""
    eligible_providers = shortlists.select(
        "request_id", F.posexplode_outer("eligible").alias("before", "data_source")
    )
    return eligible_providers.select(
        "request_id",
        "data_source",
        (F.col("before") + 1).alias("place"),
        F.when(F.isnull("data_source"), NO_ELIGIBLE_PROVIDER_ERROR).alias("error"),
    )


def get_attempted_calls(
    shortlists: DataFrame,
    calls: DataFrame,
    max_attempts: int = BackoffPolicy.max_attempts,
) -> DataFrame:
    """Return each request's calls up to and including its first success.

    `failure` holds the error message and is null on success. A provider exhausts its attempts
    before the next one is tried. Calls after the first success, beyond `max_attempts`, to
    ineligible providers or without a matching request are excluded.
    """
    candidates = (
        lookup_join(
            calls.filter(F.col("attempt").between(1, max_attempts)),
            shortlists.select("request_id", "eligible"),
            ["request_id"],
            "inner",
        )
        .withColumn("place", F.array_position("eligible", F.col("data_source")))
        .filter(F.col("place") > 0)
    )
    is_success = F.isnull("error_category")
    cause = F.coalesce("transport_error", "error_category")
    failure = F.when(
        ~is_success, F.format_string(FAILURE_TEMPLATE, "data_source", "attempt", cause)
    )
    return (
        OrderedGroups.of(
            candidates, ["request_id"], _ATTEMPT_ORDER, max_rows=calls.count()
        )
        .earlier(already_served=max_of(is_success))
        .to_frame()
        .filter(~F.col("already_served").eqNullSafe(True))
        .select(
            "request_id",
            *_ATTEMPT_ORDER,
            "data_source",
            "row_count",
            failure.alias("failure"),
        )
    )


def resolve_requests(shortlists: DataFrame, attempted_calls: DataFrame) -> DataFrame:
    """Return one outcome per request: its successful call or `error`, and its failure count."""
    successful_call = F.when(
        F.isnull("failure"), F.struct("data_source", "response_id", "row_count")
    )
    summaries = attempted_calls.groupBy("request_id").agg(
        F.max(successful_call).alias("winner"),
        F.count("failure").alias("failure_count"),
    )
    is_served = F.isnotnull("winner")
    none_eligible = F.size("eligible") == 0
    status = (
        F.when(is_served, "served")
        .when(none_eligible, "none eligible")
        .otherwise("unserved")
    )
    return shortlists.join(summaries, "request_id", "left").select(
        "request_id",
        "requested_at",
        "currency_pair",
        status.alias("status"),
        F.col("winner.data_source").alias("provider"),
        F.col("winner.response_id").alias("response_id"),
        F.coalesce("winner.row_count", F.lit(0)).alias("record_count"),
        F.coalesce("failure_count", F.lit(0)).alias("failure_count"),
        F.when(none_eligible, NO_ELIGIBLE_PROVIDER_ERROR)
        .when(~is_served, ALL_PROVIDERS_FAILED_ERROR)
        .alias("error"),
    )


def with_failure_lists(outcomes: DataFrame, attempted_calls: DataFrame) -> DataFrame:
    """Add each request's ordered `failures`, and append them to the error of unserved requests.

    This collects all of a request's failures into one row, so use it only for reports that need
    that format. Jobs that only log failures write one row per failure.
    """
    ordered_failures = F.sort_array(
        F.collect_list(F.struct(*_ATTEMPT_ORDER, "failure"))
    )["failure"]
    failed_calls = attempted_calls.filter(F.isnotnull("failure"))
    failure_lists = failed_calls.groupBy("request_id").agg(
        ordered_failures.alias("failures")
    )
    detailed_error = F.concat(
        "error", F.lit(": "), F.concat_ws(FAILURE_SEPARATOR, "failures")
    )
    return outcomes.join(failure_lists, "request_id", "left").withColumns(
        {
            "error": F.when(F.col("status") == "unserved", detailed_error).otherwise(
                F.col("error")
            ),
            "failures": F.coalesce("failures", F.array()),
        }
    )


def filter_candidate_responses(
    responses: DataFrame,
    shortlists: DataFrame,
    max_attempts: int = BackoffPolicy.max_attempts,
) -> DataFrame:
    """Filter out calls that `get_attempted_calls` would ignore, before they are decoded.

    Eligibility is checked only if a broadcast join is possible; a shuffle costs more than it saves.
    """
    candidates = responses.filter(F.col("attempt").between(1, max_attempts))
    eligible_providers = shortlists.select(
        "request_id", F.explode("eligible").alias("data_source")
    )
    if fits_broadcast(eligible_providers):
        return candidates.join(
            F.broadcast(eligible_providers), eligible_providers.columns, "semi"
        )
    return candidates


def filter_to_winning_calls(df: DataFrame, attempted_calls: DataFrame) -> DataFrame:
    """Keep rows from each request's first successful call, so its records come from one response."""
    return df.join(attempted_calls.filter(F.isnull("failure")), "response_id", "semi")


def route_requests(shortlists: DataFrame, health: DataFrame) -> DataFrame:
    """Route each request to its first available eligible provider, or report why there is none."""
    provider_states = health.select("data_source", "is_down")
    return select_first_available_provider(
        lookup_join(
            explode_eligible_providers(shortlists), provider_states, ["data_source"]
        )
    )


def select_first_available_provider(eligible_providers: DataFrame) -> DataFrame:
    """Select each request's route from `explode_eligible_providers` rows with an `is_down` flag."""
    routes = eligible_providers.groupBy("request_id").agg(
        F.min(F.when(~F.col("is_down"), F.struct("place", "data_source"))).alias(
            "route"
        ),
        F.count("data_source").alias("eligible"),
    )
    priority = F.col("route.place")
    status = (
        F.when(priority == 1, "primary")
        .when(priority > 1, "fallback")
        .when(F.col("eligible") > 0, "all down")
        .otherwise("none eligible")
    )
    return routes.select(
        "request_id",
        F.col("route.data_source").alias("provider"),
        F.coalesce(priority - 1, "eligible").cast("int").alias("skipped"),
        status.alias("status"),
    )
