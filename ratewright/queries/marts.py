"""Queries for the analytical marts and their individual measures."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.model import DEFAULT_LOOKBACK, KEY_COLUMNS, JobRun
from ratewright.operators import measures, quality, validation
from ratewright.plans.loading import LoadResult, load_arrivals
from ratewright.plans.marts import Marts
from ratewright.queries.defaults import AS_OF, HISTORY_END, RUN, resolve_output_folder
from ratewright.session import run_concurrently
from ratewright.sources.folders import materialize
from ratewright.sources.inputs import Inputs
from ratewright.sources.store import RateStore
from ratewright.sources.tables import Table


def stage_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored rates with the canonical columns used by the marts."""
    return validation.stage_rates(Inputs(spark, data_dir).rates())


def _read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_rates(spark, data_dir).select(*KEY_COLUMNS, "close")


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's return relative to the previous observation in its series."""
    return measures.with_daily_returns(stage_rates(spark, data_dir))


def weekly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's return since the first close of its week (starting Monday)."""
    return measures.with_weekly_returns(_read_closes(spark, data_dir))


def monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each observation's return since the first close of its month."""
    return measures.add_monthly_returns(_read_closes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the last 30 returns at each observation."""
    return measures.add_rolling_volatility(_read_closes(spark, data_dir)).drop(
        "daily_return"
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages of the last 7, 30 and 90 closes at each observation."""
    return measures.add_moving_averages(_read_closes(spark, data_dir))


def rolling_sample_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each 90-observation moving average to identify partial windows."""
    return measures.add_rolling_sample_count(_read_closes(spark, data_dir))


def intraday_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's high-low range as a fraction of its low; null for reference rates."""
    spreads = measures.with_intraday_spread(stage_rates(spark, data_dir))
    return spreads.select(*KEY_COLUMNS, "source_kind", "intraday_spread_pct")


def currency_performance(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the performance mart: daily, week-to-date and month-to-date returns."""
    mart = Marts(spark, resolve_output_folder(spark, output_dir)).performance
    mart.replace(measures.build_currency_performance(stage_rates(spark, data_dir)))
    return mart.read()


def volatility_trends(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the trend mart: intraday spread, rolling volatility and moving averages."""
    mart = Marts(spark, resolve_output_folder(spark, output_dir)).trends
    mart.replace(measures.build_volatility_trends(stage_rates(spark, data_dir)))
    return mart.read()


def build_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Stage and test the stored rates, write all three marts and return a per-series summary."""
    marts = Marts(spark, resolve_output_folder(spark, output_dir))
    marts.build(Inputs(spark, data_dir).rates(), as_of)
    return marts.overview()


def load_and_refresh_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run: JobRun = RUN,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Load the arrivals, incrementally refresh the marts and return the recomputed rows.

    For an existing store, changed rows are identified by the run timestamp, so a rerun also
    recovers from a refresh that failed after its load completed.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    store = RateStore(spark, folder)
    marts = Marts(spark, folder)

    def build_missing_marts(rates: DataFrame) -> None:
        if not marts.has_series_marts():
            marts.build_series_marts(rates)

    changed_keys = _prepare_and_load(build_missing_marts, store, inputs, run, lookback)
    measure_columns = [
        *measures.RETURN_COLUMNS,
        "intraday_spread_pct",
        *measures.ROLLING_COLUMNS,
    ]
    return marts.refresh(store.rates, changed_keys).select(
        *KEY_COLUMNS, "close", *measure_columns
    )


def refresh_quality_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run: JobRun = RUN,
    lookback: timedelta = DEFAULT_LOOKBACK,
) -> DataFrame:
    """Load the arrivals and refresh the quality mart; return it with deltas from its baseline."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    store = RateStore(spark, folder)
    marts = Marts(spark, folder)
    baseline = Table(spark, f"{folder}/first_quality_metrics", marts.quality.schema)

    def build_missing_baseline(rates: DataFrame) -> None:
        if not baseline.exists():
            marts.build_quality(rates, HISTORY_END, unique_keys=True)
            baseline.replace(marts.quality.read())

    changed_keys = _prepare_and_load(
        build_missing_baseline, store, inputs, run, lookback
    )
    marts.refresh_quality(store.rates, changed_keys, run.time)
    return quality.quality_changes(marts.quality.read(), baseline.read())


def _prepare_and_load(
    prepare: Callable[[DataFrame], None],
    store: RateStore,
    inputs: Inputs,
    run: JobRun,
    lookback: timedelta,
) -> DataFrame:
    """Call `prepare` on the pre-load rates, load the arrivals and return the rows the run wrote."""

    def seed_and_load() -> LoadResult:
        store.seed(inputs.rates(), inputs.watermarks())
        return load_arrivals(store, inputs.arrivals(), run, lookback)

    if not store.rates.exists():
        _, result = run_concurrently(
            store.spark, lambda: prepare(inputs.rates()), seed_and_load
        )
        return result.written()
    prepare(store.rates.read())
    seed_and_load()
    return materialize(
        store.rates.read().filter(F.col("updated_at") == run.time).select(KEY_COLUMNS)
    )
