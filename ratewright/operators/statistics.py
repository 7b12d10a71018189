"""Moments and quantiles of rates and their returns."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions.numbers import is_finite
from ratewright.functions.times import utc_month
from ratewright.model import SERIES_COLUMNS
from ratewright.operators.measures import with_daily_returns, log_returns
from ratewright.operators.relational import lookup_join
from ratewright.operators.sequences import OrderedGroups, sum_of
from ratewright.sizing import get_slice_rows
from ratewright.sources.folders import materialize

MIN_OBSERVATIONS = 5
BAND_QUANTILES = (0.05, 0.5, 0.95)

# Approximate return quantiles have a relative rank error of at most 1 / accuracy.
_RETURN_ACCURACY = 5000
# Keeps floating-point noise in a constant series from counting as an outlier.
_CLIP_TOLERANCE = 1e-12
_CLIP_RESULT_SCHEMA = "rounds int, kept bigint, mu double, sigma double"


def quantile_name(probability: float) -> str:
    """Return the column name for a quantile: 'p05' for 0.05, 'p99_9' for 0.999."""
    return f"p{probability * 100:02g}".replace(".", "_")


def moments() -> list[Column]:
    """Return aggregates `n`, `mu` and `sigma`: the count, mean and sample standard deviation of `log_return`."""
    return [
        F.count("log_return").alias("n"),
        F.avg("log_return").alias("mu"),
        F.stddev_samp("log_return").alias("sigma"),
    ]


def compute_return_moments(
    rates: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Compute per-observation drift and volatility for series with enough observations."""
    per_series = log_returns(rates).groupBy(SERIES_COLUMNS).agg(*moments())
    return per_series.where(F.col("n") >= min_observations - 1)


def compute_series_quantiles(
    rates: DataFrame,
    value_column: str = "close",
    probabilities: Sequence[float] = BAND_QUANTILES,
) -> DataFrame:
    """Compute exact quantiles of a column per series, interpolated linearly at index `(n - 1) * p`.

    Spark's `percentile` holds a whole group in memory. This function instead ranks rows in slices
    and selects only those adjacent to each index.
    """
    ranked = (
        OrderedGroups.of(
            rates.where(F.isnotnull(value_column)), order=[value_column, "timestamp"]
        )
        .numbered()
        .overall(n=sum_of(F.lit(1)))
    )

    def interpolate_quantile(probability: float) -> Column:
        index = (F.col("n") - 1) * probability
        lower, upper = (
            F.max(F.when(F.col("position") == position, F.col(value_column)))
            for position in (F.floor(index), F.ceil(index))
        )
        interpolated = lower + (upper - lower) * (index - F.floor(index))
        return interpolated.alias(quantile_name(probability))

    return (
        ranked.to_frame()
        .groupBy(*SERIES_COLUMNS, "n")
        .agg(*map(interpolate_quantile, probabilities))
    )


def estimate_return_quantiles(
    rates: DataFrame, probabilities: Sequence[float] = (0.01, 0.05, 0.5, 0.95, 0.99)
) -> DataFrame:
    """Compute approximate return quantiles across all pairs for each provider, both monthly and overall."""
    returns = with_daily_returns(rates).where(F.isnotnull("daily_return"))
    estimates = F.percentile_approx(
        "daily_return", list(probabilities), _RETURN_ACCURACY
    )
    grouping_sets = [["data_source", "month"], ["data_source"]]
    return (
        returns.withColumn("month", utc_month("timestamp"))
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.count("*").alias("n"),
            *(
                estimates[index].alias(quantile_name(p))
                for index, p in enumerate(probabilities)
            ),
        )
    )


def compute_robust_return_moments(
    rates: DataFrame, num_stddevs: float = 4.0, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Compute drift and volatility after iterative sigma clipping.

    Each iteration drops returns more than `num_stddevs` standard deviations from the mean.
    A series that fits in one task is clipped entirely within that task. Larger series are clipped
    together, with one distributed aggregation per iteration, until all of them converge.
    """
    if num_stddevs < 1:
        raise ValueError("clipping at less than one deviation would drop every return")
    returns = log_returns(rates).where(is_finite("log_return"))
    returns = materialize(returns.select(*SERIES_COLUMNS, "log_return"))
    series_counts = returns.groupBy(SERIES_COLUMNS).agg(F.count("*").alias("total"))
    large_series = materialize(
        series_counts.where(F.col("total") > get_slice_rows(rates.sparkSession))
    )

    if large_series.isEmpty():
        clipped = _sigma_clip_in_task(returns, num_stddevs)
    else:
        large_series_returns = materialize(
            lookup_join(returns, large_series, SERIES_COLUMNS, "semi")
        )
        clipped = _sigma_clip_in_task(
            lookup_join(returns, large_series, SERIES_COLUMNS, "anti"), num_stddevs
        )
        clipped = clipped.unionByName(
            _sigma_clip_distributed(large_series_returns, num_stddevs)
        )
    dropped_count = (F.col("total") - F.col("kept")).alias("dropped")
    return clipped.where(F.col("total") >= min_observations - 1).select(
        *SERIES_COLUMNS, "rounds", "kept", dropped_count, "mu", "sigma"
    )


def _sigma_clip_in_task(returns: DataFrame, num_stddevs: float) -> DataFrame:
    def sigma_clip(values: np.ndarray) -> tuple[int, int, float, float]:
        iterations = 0
        while True:
            mu, sigma = values.mean(), values.std(ddof=1)
            is_outlier = np.abs(values - mu) > num_stddevs * sigma + _CLIP_TOLERANCE
            if not is_outlier.any():
                return iterations, len(values), mu, sigma
            values = values[~is_outlier]
            iterations = iterations + 1

    @F.pandas_udf(_CLIP_RESULT_SCHEMA)
    def sigma_clip_udf(return_arrays: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(sigma_clip, return_arrays), columns=["rounds", "kept", "mu", "sigma"]
        )

    return (
        returns.groupBy(SERIES_COLUMNS)
        .agg(F.count("*").alias("total"), F.collect_list("log_return").alias("returns"))
        .where(F.col("total") > 1)
        .withColumn("clipped", sigma_clip_udf("returns"))
        .select(*SERIES_COLUMNS, "total", "clipped.*")
    )


def _sigma_clip_distributed(returns: DataFrame, num_stddevs: float) -> DataFrame:
    """Sigma-clip with one small state row per series, since the remaining returns always form a range."""
    log_return = F.col("log_return")
    summary_aggs = [
        *moments(),
        F.min(log_return).alias("least"),
        F.max(log_return).alias("greatest"),
    ]

    def is_inlier(value: Column) -> Column:
        return (
            F.abs(value - F.col("mu")) <= num_stddevs * F.col("sigma") + _CLIP_TOLERANCE
        )

    has_converged = is_inlier(F.col("least")) & is_inlier(F.col("greatest"))
    initial_aggs = [F.count("*").alias("total"), F.lit(0).alias("rounds")]
    state = materialize(
        returns.groupBy(SERIES_COLUMNS).agg(*initial_aggs, *summary_aggs)
    )
    while not (unconverged := state.where(~has_converged)).isEmpty():
        updated_state = (
            lookup_join(returns, unconverged, SERIES_COLUMNS, "inner")
            .where(
                log_return.between(F.col("least"), F.col("greatest"))
                & is_inlier(log_return)
            )
            .groupBy(*SERIES_COLUMNS, "total", (F.col("rounds") + 1).alias("rounds"))
            .agg(*summary_aggs)
        )
        state = materialize(state.where(has_converged).unionByName(updated_state))
    return state.select(
        *SERIES_COLUMNS, "total", "rounds", F.col("n").alias("kept"), "mu", "sigma"
    )
