"""Build the analytical marts from stored rates and refresh them incrementally after loads."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.functions.times import utc_month
from ratewright.model import KEY_COLUMNS, SERIES_COLUMNS
from ratewright.operators import measures, quality
from ratewright.operators.measures import (
    MOVING_AVERAGE_COLUMNS,
    RETURN_COLUMNS,
    ROLLING_COLUMNS,
    VOLATILITY_COLUMN,
)
from ratewright.operators.relational import lookup_join
from ratewright.operators.validation import stage_rates
from ratewright.session import run_concurrently
from ratewright.sources import schemas
from ratewright.sources.folders import materialize
from ratewright.sources.tables import Table, partition_by_month

_log = logging.getLogger(__name__)


def _double_fields_ddl(*names: str) -> str:
    return ", ".join(f"{name} double" for name in names)


ROLLING_SCHEMA = f"{_double_fields_ddl(VOLATILITY_COLUMN, *MOVING_AVERAGE_COLUMNS)}, rolling_sample_count bigint"
_PERFORMANCE_SCHEMA = f"{schemas.KEY}, {_double_fields_ddl('close', *RETURN_COLUMNS)}"
_TRENDS_SCHEMA = f"""
    {schemas.KEY}, source_kind string, close double, intraday_spread_pct double, {ROLLING_SCHEMA}"""
_QUALITY_COUNTS_SCHEMA = """
    data_source string, source_kind string, total_records bigint, duplicate_records bigint,
    invalid_close_records bigint, invalid_currency_pair_records bigint,
    invalid_ohlc_records bigint, latest_record_timestamp timestamp"""
_QUALITY_SCHEMA = f"{_QUALITY_COUNTS_SCHEMA}, freshness_lag_seconds double"
_MONTHLY_QUALITY_SCHEMA = f"{_QUALITY_COUNTS_SCHEMA}, month date"
_MONTH_COUNTS_SCHEMA = f"{schemas.SERIES}, month date, count bigint"
_STAGING_TESTS_SCHEMA = "test string, failing_rows bigint"


class MonthIndex:
    """Row counts per series and month, used to prune partitions during an incremental refresh."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._counts = Table(
            spark, f"{folder}/series_months", _MONTH_COUNTS_SCHEMA, order=["month"]
        )

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return self._counts.exists()

    def rebuild(self, rates: DataFrame) -> None:
        """Recompute the row counts from the full history."""
        self._counts.replace(measures.count_rows_by_month(rates))

    def needed(self, revision_starts: DataFrame) -> DataFrame:
        """Return a key for each indexed month needed to recompute from `revision_starts`."""
        return measures.get_required_months(self._counts.read(), revision_starts)

    def update(self, context: DataFrame) -> None:
        """Recount the months affected by a revision, which `context` must contain in full."""
        affected_rows = context.filter(
            utc_month("timestamp") >= utc_month("revise_from")
        )
        self._counts.upsert(
            materialize(measures.count_rows_by_month(affected_rows)),
            [*SERIES_COLUMNS, "month"],
        )


class Marts:
    """The performance, trend and quality marts under one folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        layout = partition_by_month("timestamp"), KEY_COLUMNS
        self.performance = Table(
            spark, f"{folder}/currency_performance", _PERFORMANCE_SCHEMA, *layout
        )
        self.trends = Table(
            spark, f"{folder}/volatility_trends", _TRENDS_SCHEMA, *layout
        )
        self.quality = Table(spark, f"{folder}/data_quality_metrics", _QUALITY_SCHEMA)
        self.staging_tests = Table(
            spark, f"{folder}/staging_tests", _STAGING_TESTS_SCHEMA
        )
        self._monthly_quality = Table(
            spark, f"{folder}/monthly_quality", _MONTHLY_QUALITY_SCHEMA
        )
        self._months = MonthIndex(spark, folder)

    def build(self, rates: DataFrame, as_of: datetime) -> None:
        """Stage and test the rates and overwrite all three marts. Test failures are non-fatal."""
        staged = stage_rates(rates)

        def run_tests_and_build_quality() -> None:
            self.build_quality(
                staged, as_of, unique_keys=not self._test(staged)["unique_key"]
            )

        run_concurrently(
            self.spark,
            lambda: self.build_series_marts(staged),
            run_tests_and_build_quality,
        )

    def has_series_marts(self) -> bool:
        """Return whether `build_series_marts` has completed."""
        return (
            self.performance.exists() and self.trends.exists() and self._months.exists()
        )

    def build_series_marts(self, rates: DataFrame) -> None:
        """Overwrite the performance and trend marts using a single pass of window functions."""
        series_measures = measures.add_series_measures(_prepare_measure_inputs(rates))
        series_measures = self.trends.materialize_arranged(series_measures, like=rates)
        run_concurrently(
            self.spark,
            lambda: self.performance.replace(series_measures, arranged=True),
            lambda: self.trends.replace(series_measures, arranged=True),
            lambda: self._months.rebuild(series_measures),
        )

    def refresh(self, rates: Table, changed_keys: DataFrame) -> DataFrame:
        """Incrementally refresh the performance and trend marts for `changed_keys` in `rates`.

        The result is equivalent to a full rebuild. Returns the recomputed rows.
        """
        revision_starts = materialize(measures.get_revision_starts(changed_keys))
        history = rates.read(
            near=self._months.needed(revision_starts).unionByName(
                changed_keys.select(KEY_COLUMNS)
            )
        )
        context = materialize(
            measures.get_revision_context(
                _prepare_measure_inputs(history), revision_starts
            )
        )
        recomputed, _ = run_concurrently(
            self.spark,
            lambda: materialize(measures.recompute_measures(context)),
            lambda: self._months.update(context),
        )
        run_concurrently(
            self.spark,
            lambda: self.performance.upsert(recomputed, KEY_COLUMNS, gapless=True),
            lambda: self.trends.upsert(recomputed, KEY_COLUMNS, gapless=True),
        )
        return recomputed

    def build_quality(
        self, rates: DataFrame, as_of: datetime, unique_keys: bool = False
    ) -> None:
        """Overwrite the quality mart and its underlying monthly aggregates."""
        self._monthly_quality.replace(quality.monthly_quality(rates, unique_keys))
        self.quality.replace(quality.total_quality(self._monthly_quality.read(), as_of))

    def refresh_quality(
        self, rates: Table, changed_keys: DataFrame, as_of: datetime
    ) -> None:
        """Refresh the quality mart, reading only the changed partitions of `rates`."""
        monthly_metrics = quality.monthly_quality(
            rates.read(near=changed_keys), unique_keys=True
        )
        self._monthly_quality.upsert(
            materialize(monthly_metrics), ["data_source", "month"]
        )
        self.quality.replace(quality.total_quality(self._monthly_quality.read(), as_of))

    def overview(self) -> DataFrame:
        """Summarize the stored marts per series: row counts, latest values and quality metrics."""

        def summarize_by_series(
            table: Table, count_alias: str, columns: list[str]
        ) -> DataFrame:
            latest_values = [
                F.max_by(name, "timestamp").alias(name) for name in columns
            ]
            return (
                table.read()
                .groupBy(SERIES_COLUMNS)
                .agg(F.count("*").alias(count_alias), *latest_values)
            )

        performance = summarize_by_series(
            self.performance,
            "performance_rows",
            ["timestamp", "close", *RETURN_COLUMNS],
        )
        trends = summarize_by_series(
            self.trends, "trend_rows", ["source_kind", *ROLLING_COLUMNS]
        )
        return (
            performance.join(trends, SERIES_COLUMNS)
            .transform(lookup_join, self.quality.read(), ["data_source", "source_kind"])
            .select(
                *SERIES_COLUMNS,
                "performance_rows",
                "trend_rows",
                "timestamp",
                "close",
                *RETURN_COLUMNS,
                *ROLLING_COLUMNS,
                "invalid_ohlc_records",
                "freshness_lag_seconds",
            )
        )

    def _test(self, staged: DataFrame) -> dict[str, int]:
        self.staging_tests.replace(quality.staging_tests(staged))
        results = dict(self.staging_tests.read().collect())
        for test_name, failing_rows in results.items():
            if failing_rows:
                _log.warning(
                    "staging test %s fails for %d rows", test_name, failing_rows
                )
        return results


def _prepare_measure_inputs(rates: DataFrame) -> DataFrame:
    spreads = measures.with_intraday_spread(rates)
    return spreads.select(*KEY_COLUMNS, "source_kind", "close", "intraday_spread_pct")
