"""Event study of currency responses to interest rate surprises."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions.numbers import is_valid_rate
from ratewright.functions.pairs import split_pair, is_valid_pair
from ratewright.operators.relational import get_last_n_per_key
from ratewright.sizing import fits_broadcast
from ratewright.sources.folders import materialize

_ANNOUNCEMENT_KEY = ["currency", "announced_at"]


def slope_through_origin(
    n: Column, sum_xx: Column, sum_xy: Column, sum_yy: Column
) -> tuple[Column, Column]:
    """Return the no-intercept slope of y on x and its standard error, from sums over `n` points."""
    slope = F.try_divide(sum_xy, sum_xx)
    return slope, F.sqrt(
        F.try_divide(F.greatest(sum_yy - slope * sum_xy, F.lit(0.0)), (n - 1) * sum_xx)
    )


def zero_if_insignificant(estimate: Column, standard_error: Column) -> Column:
    """Return the estimate if it is more than two standard errors from zero, otherwise 0."""
    return F.when(F.abs(estimate) > 2 * standard_error, estimate).otherwise(0.0)


def estimate_policy_response(
    quotes: DataFrame, policy_rates: DataFrame, window: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Estimate the log return per point of surprise, by currency and pooled (null currency).

    `response` is the slope of a regression through the origin. `applied_response` equals `response`
    if it is significant given its `standard_error`, and is 0 otherwise.
    """
    surprise, move = F.col("surprise"), F.col("move")
    sums = map(F.sum, (surprise * surprise, surprise * move, move * move))
    response, standard_error = slope_through_origin(F.count("*"), *sums)
    aggregations = [
        F.count("*").alias("announcements"),
        response.alias("response"),
        standard_error.alias("standard_error"),
        zero_if_insignificant(response, standard_error).alias("applied_response"),
    ]
    moves = materialize(compute_announcement_moves(quotes, policy_rates, window))
    pooled = moves.agg(*aggregations)
    return (
        moves.groupBy("currency")
        .agg(*aggregations)
        .unionByName(pooled, allowMissingColumns=True)
    )


def compute_announcement_moves(
    quotes: DataFrame, policy_rates: DataFrame, window: timedelta
) -> DataFrame:
    """Compute each announcement's `surprise` and its currency's mean `move` against all others.

    A pair's move is the log return between its last quotes in the pre- and post-event `window`.
    """
    window_micros = window // timedelta(microseconds=1)

    def time_bucket(column: str) -> Column:
        return F.floor(F.unix_micros(column) / window_micros)

    # Explode each announcement into three time buckets so the range join runs as an equi-join.
    buckets = F.sequence(
        time_bucket("announced_at") - 1, time_bucket("announced_at") + 1
    )
    announcements = (
        get_last_n_per_key(
            policy_rates.filter(F.isnotnull("rate_pct")),
            _ANNOUNCEMENT_KEY,
            ["decision_id"],
        )
        .withColumn("surprise", F.col("rate_pct") - F.col("expected_pct"))
        .filter(F.isnotnull("surprise"))
        .select(*_ANNOUNCEMENT_KEY, "surprise", F.explode(buckets).alias("period"))
    )
    if fits_broadcast(announcements):
        announcements = F.broadcast(announcements)

    base, quote = split_pair("currency_pair").values()
    legs = F.stack(F.lit(2), base, F.lit(1), quote, F.lit(-1)).alias("currency", "sign")
    valid_quotes = quotes.filter(
        is_valid_rate("rate") & is_valid_pair(F.col("currency_pair"))
    )
    offset_micros = F.unix_micros("quoted_at") - F.unix_micros("announced_at")

    def last_log_rate(start_micros: int) -> Column:
        in_window = offset_micros.between(
            start_micros, start_micros + window_micros - 1
        )
        return F.log(
            F.max(F.when(in_window, F.struct("quoted_at", "quote_id", "rate")))["rate"]
        )

    return (
        valid_quotes.select("*", time_bucket("quoted_at").alias("period"), legs)
        .join(announcements, ["currency", "period"])
        .groupBy(*_ANNOUNCEMENT_KEY, "surprise", "currency_pair", "sign")
        .agg(
            (F.col("sign") * (last_log_rate(0) - last_log_rate(-window_micros))).alias(
                "move"
            )
        )
        .filter(F.isnotnull("move"))
        .groupBy(*_ANNOUNCEMENT_KEY, "surprise")
        .agg(F.avg("move").alias("move"))
    )
