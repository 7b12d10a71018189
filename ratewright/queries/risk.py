"""Risk queries: return statistics, scenario bands and volatility regimes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratewright.model import KEY_COLUMNS
from ratewright.operators import (
    macro,
    measures,
    policy_events,
    regimes,
    scenarios,
    statistics,
)
from ratewright.operators.scenarios import Simulation
from ratewright.queries.defaults import AS_OF
from ratewright.sources.inputs import Inputs


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's log return and position in its series."""
    returns_df = measures.log_returns(Inputs(spark, data_dir).rates())
    return returns_df.select(*KEY_COLUMNS, "position", "close", "log_return")


def return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' drift and volatility over its full history."""
    return statistics.compute_return_moments(Inputs(spark, data_dir).rates())


def robust_return_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' drift and volatility after clipping outliers."""
    return statistics.compute_robust_return_moments(Inputs(spark, data_dir).rates())


def series_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 5th, 50th and 95th percentiles of each series' close."""
    return statistics.compute_series_quantiles(Inputs(spark, data_dir).rates())


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the tail quantiles and median of returns per provider, monthly and overall."""
    return statistics.estimate_return_quantiles(Inputs(spark, data_dir).rates())


def scenario_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    simulation: Simulation = Simulation(),
) -> DataFrame:
    """Compute the 5th, 50th and 95th percentiles of each series' rate at the simulation horizon."""
    return scenarios.scenario_quantiles(
        Inputs(spark, data_dir).rates(), as_of, simulation
    )


def scenario_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often each series' realized rate fell within the scenario band."""
    return scenarios.scenario_backtest(Inputs(spark, data_dir).rates())


def stress_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each series' worst return, best return and maximum drawdown to its latest rate."""
    return scenarios.stress_scenarios(Inputs(spark, data_dir).rates())


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each observation as calm, normal or stressed using regimes fitted across series."""
    return regimes.classify_volatility_regimes(Inputs(spark, data_dir).rates()).drop(
        "volatility"
    )


def macro_regime_scenarios(
    spark: SparkSession, data_dir: str, *, simulation: Simulation = Simulation()
) -> DataFrame:
    """Compute each series' scenario band from its regime and carry, with and without macro shocks."""
    inputs = Inputs(spark, data_dir)
    rates_df = inputs.rates()
    policy_rates_df = inputs.policy_rates()
    return macro.macro_regime_scenarios(
        rates_df, policy_rates_df, simulation=simulation
    )


def policy_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each currency's response per point of interest-rate surprise, with its uncertainty."""
    inputs = Inputs(spark, data_dir)
    return policy_events.estimate_policy_response(
        inputs.event_quotes(), inputs.policy_rates()
    )
