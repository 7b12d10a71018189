"""Queries over the stored series and the public feed: latest values, charts and signals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.pairs import build_pair
from ratewright.model import KEY_COLUMNS
from ratewright.operators import daily, public_feed, selection, signals
from ratewright.operators.sequences import OrderedGroups
from ratewright.queries.defaults import AS_OF, resolve_output_folder
from ratewright.session import run_concurrently
from ratewright.sources.folders import materialize
from ratewright.sources.inputs import Inputs
from ratewright.sources.tables import overwrite_table


def latest_rates(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest observation of each series, with its age."""
    return selection.latest_rates(Inputs(spark, data_dir).rates(), as_of)


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each observation with its position in its series."""
    return selection.add_series_position(
        Inputs(spark, data_dir).rates().select(*KEY_COLUMNS, "close")
    )


def recent_series(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last 120 days of rates for the requested pairs, numbered in time order."""
    inputs = Inputs(spark, data_dir)
    pairs_df = inputs.requests().select(build_pair().alias("currency_pair"))
    recent_df = selection.recent_series(inputs.rates(), pairs_df, as_of)
    return recent_df.select(*KEY_COLUMNS, "position", "source_kind", "close")


def scale_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale each stored series and its 7-observation moving average to [0, 1] for charting."""
    series = OrderedGroups.of(
        Inputs(spark, data_dir).rates(), reach=public_feed.CHART_MEAN_LENGTH - 1
    )
    scaled_df = public_feed.scale_series(series, "close").to_frame()
    return scaled_df.select(
        *KEY_COLUMNS, "close", "ma_7", "close_scaled", "ma_7_scaled"
    )


def with_fallback(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each pair's live reference rates, falling back to its labelled offline sample."""
    inputs = Inputs(spark, data_dir)
    live_df = public_feed.filter_live_rows(inputs.reference_feed(), as_of)
    return public_feed.with_fallback(
        live_df, public_feed.filter_valid_rows(inputs.offline_samples())
    )


def reference_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Build each pair's chart data and checks. Write pairs without data to `unavailable_pairs`."""
    inputs = Inputs(spark, data_dir)
    rates_df = materialize(with_fallback(spark, data_dir, as_of=as_of))
    unavailable_df = public_feed.find_unavailable_pairs(
        inputs.reference_feed(), inputs.offline_samples(), rates_df
    )
    charts_df, _ = run_concurrently(
        spark,
        lambda: public_feed.build_dashboard_series(rates_df),
        lambda: overwrite_table(
            unavailable_df,
            f"{resolve_output_folder(spark, output_dir)}/unavailable_pairs",
        ),
    )
    return charts_df


def resample_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each series to daily bars so providers with different frequencies are comparable."""
    return daily.resample_daily_bars(Inputs(spark, data_dir).rates())


def consolidated_daily_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one daily rate per pair from the top-ranked provider and flag source changes."""
    inputs = Inputs(spark, data_dir)
    return daily.consolidated_daily_rates(inputs.rates(), inputs.providers())


def provider_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each provider's deviation from the other providers' consensus, per pair and month."""
    return daily.provider_divergence(Inputs(spark, data_dir).rates())


def monthly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten pairs with the largest moves per provider and month."""
    return daily.monthly_top_movers(Inputs(spark, data_dir).rates())


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing weekdays within each series for backfilling."""
    return daily.series_gaps(Inputs(spark, data_dir).rates())


def frozen_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive observations with the same close."""
    return signals.frozen_rate_runs(Inputs(spark, data_dir).rates())


def trend_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observations where the 7- and 30-observation moving averages cross."""
    return signals.trend_crossovers(Inputs(spark, data_dir).rates())


def anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag bad ticks and jumps: returns over four standard deviations from the previous 30."""
    return signals.anomaly_flags(Inputs(spark, data_dir).rates())
