"""Calm, normal and stressed regimes, fitted by clustering volatility across all series."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F

from ratewright.functions.numbers import is_finite
from ratewright.model import KEY_COLUMNS
from ratewright.operators.measures import VOLATILITY_WINDOW, with_volatility
from ratewright.operators.sequences import OrderedGroups, sum_of
from ratewright.operators.signals import MIN_VOLATILITY
from ratewright.sources.folders import materialize

REGIMES = ("calm", "normal", "stressed")

_HISTOGRAM_BINS = 1024
# Round centroids so they do not depend on floating-point summation order across tasks.
_CENTRE_DECIMALS = 10


def compute_volatility_scores(rates: DataFrame) -> DataFrame:
    """Compute each full window's `volatility` and `score` (log volatility demeaned per series).

    Demeaning makes pegged and highly volatile currencies comparable.
    """

    def add_volatility(rows: DataFrame, window: WindowSpec) -> DataFrame:
        flagged = rows.withColumn(
            "is_full", F.row_number().over(window) > VOLATILITY_WINDOW
        )
        return with_volatility(flagged, window, "volatility")

    is_scorable = (
        F.col("is_full")
        & (F.col("volatility") > MIN_VOLATILITY)
        & is_finite("volatility")
    )
    log_volatility = F.when(is_scorable, F.log("volatility"))
    return (
        OrderedGroups.of(rates, reach=VOLATILITY_WINDOW)
        .nearby(add_volatility)
        .overall(
            level_sum=sum_of(log_volatility),
            level_count=sum_of(log_volatility.isNotNull().cast("int")),
        )
        .with_columns(score=log_volatility - F.try_divide("level_sum", "level_count"))
        .to_frame()
        .filter(F.isnotnull("score"))
        .select(*KEY_COLUMNS, "volatility", "score")
    )


def classify_volatility_regimes(rates: DataFrame) -> DataFrame:
    """Label each scored observation with its `regime` index (0 is calm) and regime centroid."""
    scores = materialize(compute_volatility_scores(rates))
    return label_regimes(scores, fit_cluster_centres(scores))


def fit_cluster_centres(
    scores: DataFrame, num_clusters: int = len(REGIMES)
) -> list[float]:
    """Return ascending k-means centroids; fewer than `num_clusters` if too few scores are distinct.

    Spark aggregates the scores into a fixed-size histogram. 1-D clusters are contiguous, so the
    optimum over its bins is found exactly, without iterating over the data or random initialization.
    """
    min_score, max_score = scores.agg(F.min("score"), F.max("score")).first()
    if min_score is None:
        return []
    bin_width = (max_score - min_score) / _HISTOGRAM_BINS or 1.0
    histogram = (
        scores.groupBy(F.floor((F.col("score") - min_score) / bin_width))
        .agg(F.count("*"), F.sum("score"))
        .collect()
    )
    _, bin_counts, bin_sums = np.array(sorted(histogram), dtype=float).T
    centroids = _optimal_cluster_means(
        bin_counts, bin_sums, min(num_clusters, len(bin_counts))
    )
    return np.round(centroids, _CENTRE_DECIMALS).tolist()


def _optimal_cluster_means(
    bin_counts: np.ndarray, bin_sums: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Return the means of the `num_clusters` contiguous bin ranges that minimize squared error.

    Uses dynamic programming to maximize the equivalent objective, sum(range_sum^2 / range_count).
    """
    prefix_counts, prefix_sums = (
        np.concatenate([[0], values.cumsum()]) for values in (bin_counts, bin_sums)
    )
    range_counts = prefix_counts - prefix_counts[:, None]
    range_sums = prefix_sums - prefix_sums[:, None]
    gain = np.divide(
        range_sums**2,
        range_counts,
        out=np.full(range_counts.shape, -np.inf),
        where=range_counts > 0,
    )

    best_gain, backpointers = gain[0], []
    for _ in range(num_clusters - 1):
        candidates = best_gain[:, None] + gain
        backpointers.append(candidates.argmax(axis=0))
        best_gain = candidates.max(axis=0)
    edges = [len(bin_counts)]
    for range_starts in reversed(backpointers):
        edges.insert(0, range_starts[edges[0]])
    edges.insert(0, 0)
    return np.diff(prefix_sums[edges]) / np.diff(prefix_counts[edges])


def label_regimes(scores: DataFrame, centroids: list[float]) -> DataFrame:
    """Assign each `score` to the nearest centroid, adding `regime` and `regime_centre`."""
    thresholds = [(lower + upper) / 2 for lower, upper in pairwise(centroids)]
    regime = sum(
        ((F.col("score") > threshold).cast("int") for threshold in thresholds), F.lit(0)
    )
    centroid = F.get(F.lit(centroids).cast("array<double>"), regime)
    return scores.withColumns({"regime": regime, "regime_centre": centroid})
