"""Scenario bands based on volatility regimes, interest rate differentials and macro shocks.

For each series and shock, the log return over the horizon is the sum of:

* carry: under uncovered interest parity, the higher-yielding currency falls by the differential;
* jump: the shock's change in the differential, times the response estimated from past decisions;
* noise: the series' baseline volatility, scaled by a Markov regime model fitted to its history.

The response, regimes and transition matrix are pooled across all series. The noise distribution
therefore depends only on the initial regime, and is simulated per shock and regime, not per series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from ratewright.functions.numbers import is_finite, is_valid_rate
from ratewright.functions.times import seconds_between
from ratewright.model import KEY_COLUMNS, SERIES_COLUMNS
from ratewright.operators.features import with_policy_factors
from ratewright.operators.measures import log_return
from ratewright.operators.policy_events import (
    zero_if_insignificant,
    slope_through_origin,
)
from ratewright.operators.regimes import (
    REGIMES,
    label_regimes,
    fit_cluster_centres,
    compute_volatility_scores,
)
from ratewright.operators.scenarios import Simulation
from ratewright.operators.sequences import OrderedGroups
from ratewright.operators.statistics import BAND_QUANTILES, quantile_name
from ratewright.session import run_concurrently
from ratewright.sources.folders import materialize

_SECONDS_PER_YEAR = 365.25 * 86_400
# Log-volatility offset from the adjacent centroid, used for regimes not observed in the data.
_DEFAULT_CENTROID_STEP = math.log(2)


@dataclass(frozen=True)
class Shock:
    """A change in the base-minus-quote differential in percentage points, or market-wide stress.

    If set, `response` (log return per percentage point) overrides the estimated response.
    """

    name: str
    differential_change: float = 0.0
    holds_stressed: bool = False
    response: float | None = None


SHOCKS = (
    Shock("baseline"),
    Shock("base tightens", differential_change=1.0),
    Shock("quote tightens", differential_change=-1.0),
    Shock("market stress", holds_stressed=True),
)


def macro_regime_scenarios(
    rates: DataFrame,
    policy_rates: DataFrame,
    shocks: Sequence[Shock] = SHOCKS,
    simulation: Simulation = Simulation(),
) -> DataFrame:
    """Return the regime, carry, jump and rate quantiles for each series and shock.

    `measured_response` is applied only if it is significant given `response_error`. A series with
    no regime defaults to normal and uses the standard deviation of all its returns. If it has too
    few returns, `no_band_reason` is set. A null differential is treated as zero. If
    `regimes_learned` is below three, missing regimes get half or twice the adjacent volatility.
    """
    closes = rates.filter(is_valid_rate("close")).select(*KEY_COLUMNS, "close")
    states, scores = run_concurrently(
        rates.sparkSession,
        lambda: materialize(_series_states(closes, policy_rates)),
        lambda: materialize(compute_volatility_scores(closes)),
    )
    fitted_centroids = fit_cluster_centres(scores)
    centroids = _pad_regime_centroids(fitted_centroids)
    labelled = label_regimes(scores, centroids)
    transition_matrix = estimate_transition_matrix(labelled)
    response, standard_error = (
        F.lit(value).cast("double") for value in _estimate_policy_response(states)
    )

    latest_regimes = labelled.groupBy(SERIES_COLUMNS).agg(
        F.max_by("regime", "timestamp").alias("regime"),
        F.max_by(F.col("volatility") / F.exp("score"), "timestamp").alias(
            "usual_volatility"
        ),
    )
    scenarios = F.array(
        *(
            _build_scenario_struct(shock, centroids, transition_matrix, simulation)
            for shock in shocks
        )
    )
    change = F.col("differential_change")
    differential = F.coalesce("rate_differential", F.lit(0.0)) + change
    carry = -differential / 100 * F.col("years_per_period") * simulation.horizon
    jump = (
        change
        * F.coalesce("stated_response", zero_if_insignificant(response, standard_error))
        + 0.0
    )
    volatility = F.coalesce("usual_volatility", "sigma")
    noise = F.col("noise")[F.coalesce("regime", F.lit(REGIMES.index("normal")))]
    quantiles = [
        (F.col("latest_close") * F.exp(carry + jump + volatility * noise[index])).alias(
            quantile_name(p)
        )
        for index, p in enumerate(BAND_QUANTILES)
    ]
    return (
        states.join(latest_regimes, SERIES_COLUMNS, "left")
        .select("*", F.inline(scenarios))
        .select(
            *SERIES_COLUMNS,
            "scenario",
            F.get(F.lit(list(REGIMES)), "regime").alias("regime"),
            volatility.alias("usual_volatility"),
            "rate_differential",
            "latest_close",
            carry.alias("carry"),
            jump.alias("jump"),
            response.alias("measured_response"),
            standard_error.alias("response_error"),
            F.lit(len(fitted_centroids)).alias("regimes_learned"),
            *quantiles,
            F.when(volatility.isNull(), "fewer than two returns").alias(
                "no_band_reason"
            ),
        )
    )


def _pad_regime_centroids(fitted_centroids: list[float]) -> list[float]:
    centroids = fitted_centroids or [0.0]
    if len(centroids) == 1:
        centroids = [centroids[0] - _DEFAULT_CENTROID_STEP, *centroids]
    return (
        centroids
        if len(centroids) == len(REGIMES)
        else [*centroids, centroids[-1] + _DEFAULT_CENTROID_STEP]
    )


def _estimate_policy_response(states: DataFrame) -> tuple[float | None, float | None]:
    """Return the pooled slope of returns regressed on differential changes, and its standard error.

    Providers of the same pair report the same returns, so they are averaged into one series.
    """
    sum_columns = ("n", "xx", "xy", "yy")
    pair_sums = (
        states.filter("n > 0")
        .groupBy("currency_pair")
        .agg(*(F.avg(c).alias(c) for c in sum_columns))
    )
    return tuple(pair_sums.agg(*slope_through_origin(*map(F.sum, sum_columns))).first())


def estimate_transition_matrix(labelled: DataFrame) -> np.ndarray:
    """Estimate one-step transition probabilities from each regime (row) to the next (column)."""
    transitions = OrderedGroups.of(labelled, reach=1).nearby(
        lambda rows, window: rows.withColumn("previous", F.lag("regime").over(window))
    )
    # A self-transition pseudocount avoids division by zero for regimes with no transitions.
    counts = np.eye(len(REGIMES))
    for previous, regime, count in (
        transitions.to_frame().groupBy("previous", "regime").count().collect()
    ):
        if previous is not None:
            counts[previous, regime] += count
    return counts / counts.sum(axis=1, keepdims=True)


def _series_states(closes: DataFrame, policy_rates: DataFrame) -> DataFrame:
    """Compute each series' latest state and its sums for regressing returns on policy changes."""

    def add_changes(rows: DataFrame, window: WindowSpec) -> DataFrame:
        change = F.col("rate_differential") - F.lag("rate_differential").over(window)
        return rows.withColumns({"log_return": log_return(window), "change": change})

    with_policy = with_policy_factors(closes, policy_rates)
    series = OrderedGroups.of(with_policy, reach=1, max_rows=closes.count())
    is_event = is_finite("change") & (F.col("change") != 0) & is_finite("log_return")
    event_change, event_return = (
        F.when(is_event, F.col(name)) for name in ("change", "log_return")
    )
    years = seconds_between(F.min("timestamp"), F.max("timestamp")) / _SECONDS_PER_YEAR
    return (
        series.nearby(add_changes)
        .to_frame()
        .groupBy(SERIES_COLUMNS)
        .agg(
            F.max_by("close", "timestamp").alias("latest_close"),
            F.max_by("rate_differential", "timestamp").alias("rate_differential"),
            F.stddev_samp("log_return").alias("sigma"),
            F.try_divide(years, F.count("log_return")).alias("years_per_period"),
            F.count(event_return).alias("n"),
            F.sum(event_change * event_change).alias("xx"),
            F.sum(event_change * event_return).alias("xy"),
            F.sum(event_return * event_return).alias("yy"),
        )
    )


def _build_scenario_struct(
    shock: Shock,
    centroids: list[float],
    transition_matrix: np.ndarray,
    simulation: Simulation,
) -> Column:
    """Build a shock's struct with noise quantiles by initial regime, in baseline volatilities."""
    stressed = len(REGIMES) - 1
    if shock.holds_stressed:
        noise = [
            _simulate_noise_quantiles(
                stressed, centroids, np.eye(len(REGIMES)), simulation
            )
        ] * len(REGIMES)
    else:
        noise = [
            _simulate_noise_quantiles(i, centroids, transition_matrix, simulation)
            for i in range(len(REGIMES))
        ]
    return F.struct(
        F.lit(shock.name).alias("scenario"),
        F.lit(float(shock.differential_change)).alias("differential_change"),
        F.lit(shock.response).cast("double").alias("stated_response"),
        F.lit(noise).alias("noise"),
    )


def _simulate_noise_quantiles(
    initial_regime: int,
    centroids: list[float],
    transition_matrix: np.ndarray,
    simulation: Simulation,
) -> list[float]:
    rng = np.random.default_rng(simulation.seed)
    thresholds = transition_matrix.cumsum(axis=1)[:, :-1]
    regime = np.full(simulation.paths, initial_regime)
    variance = np.zeros(simulation.paths)
    for _ in range(simulation.horizon):
        regime = (rng.random((simulation.paths, 1)) >= thresholds[regime]).sum(axis=1)
        variance += np.exp(2 * np.array(centroids))[regime]
    terminal_noise = np.sqrt(variance) * rng.standard_normal(simulation.paths)
    # Use antithetic variates so the noise adds no drift.
    return np.quantile(
        np.concatenate([terminal_noise, -terminal_noise]), BAND_QUANTILES
    ).tolist()
