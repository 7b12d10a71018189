"""Returns, moving averages and volatility for every observation of a series.

Window lengths count observations rather than days, and "previous" means the preceding observation,
regardless of the time gap. Each provider's rates for a pair are treated as a separate series.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratewright.functions.numbers import is_valid_rate, log_change, relative_change
from ratewright.functions.rules import is_ohlc_bar
from ratewright.functions.times import utc_midnight, utc_month, utc_week
from ratewright.model import KEY_COLUMNS, SERIES_COLUMNS
from ratewright.operators.relational import get_last_n_per_key, lookup_join
from ratewright.operators.rolling import with_rolling_means, with_rolling_moments
from ratewright.operators.sequences import OrderedGroups, max_of

MOVING_AVERAGE_WINDOWS = (7, 30, 90)
VOLATILITY_WINDOW = 30

VOLATILITY_COLUMN = f"rolling_{VOLATILITY_WINDOW}_observation_volatility"
MOVING_AVERAGE_COLUMNS = [f"ma_{length}" for length in MOVING_AVERAGE_WINDOWS]
RETURN_COLUMNS = ["daily_return", "weekly_return", "monthly_return"]
ROLLING_COLUMNS = [VOLATILITY_COLUMN, *MOVING_AVERAGE_COLUMNS, "rolling_sample_count"]
PERFORMANCE_COLUMNS = [*KEY_COLUMNS, "close", *RETURN_COLUMNS]
TREND_COLUMNS = [
    *KEY_COLUMNS,
    "source_kind",
    "close",
    "intraday_spread_pct",
    *ROLLING_COLUMNS,
]

_RETURN_PERIODS = {"weekly_return": utc_week, "monthly_return": utc_month}
_MAX_AVERAGE_WINDOW = max(MOVING_AVERAGE_WINDOWS)
# Number of preceding rows needed to compute a row's rolling measures.
_LOOKBACK_ROWS = max(_MAX_AVERAGE_WINDOW - 1, VOLATILITY_WINDOW)


def simple_return(window: WindowSpec) -> Column:
    """Compute the simple return: close / previous close - 1."""
    return relative_change("close", F.lag("close").over(window))


def log_return(window: WindowSpec, offset: int = 1) -> Column:
    """Compute the log return relative to the close `offset` rows earlier."""
    return log_change("close", F.lag("close", offset).over(window))


def with_intraday_spread(rates: DataFrame) -> DataFrame:
    """Add `intraday_spread_pct`: (high - low) / low for OHLC bars, otherwise null."""
    spread = F.try_divide(F.col("high") - F.col("low"), "low")
    return rates.withColumn("intraday_spread_pct", F.when(is_ohlc_bar(), spread))


def with_daily_returns(rates: DataFrame) -> DataFrame:
    """Add `daily_return`, which is null on a series' first row."""
    series = OrderedGroups.of(rates, reach=1)
    return series.nearby(_add_daily_return).to_frame()


def _add_daily_return(rows: DataFrame, window: WindowSpec) -> DataFrame:
    return rows.withColumn("daily_return", simple_return(window))


def with_volatility(
    rows: DataFrame, window: WindowSpec, name: str, length: int = VOLATILITY_WINDOW
) -> DataFrame:
    """Add `daily_return` and, as `name`, its rolling `length`-row sample standard deviation."""
    moments = with_rolling_moments(
        _add_daily_return(rows, window), window, "daily_return", length, name
    )
    return moments.withColumn(name, F.col(name)["deviation"])


def log_returns(rates: DataFrame) -> DataFrame:
    """Filter to rows with a valid close and add their `position` in the series and `log_return`."""
    return (
        OrderedGroups.of(rates.filter(is_valid_rate("close")), reach=1)
        .nearby(lambda rows, window: rows.withColumn("log_return", log_return(window)))
        .numbered()
        .to_frame()
    )


def with_weekly_returns(rates: DataFrame) -> DataFrame:
    """Add `weekly_return` relative to the first close of the UTC week, so each week starts at 0."""
    return _add_period_returns(
        OrderedGroups.of(rates), weekly_return=utc_week
    ).to_frame()


def add_monthly_returns(rates: DataFrame) -> DataFrame:
    """Add `monthly_return` relative to the first close of the UTC month."""
    return _add_period_returns(
        OrderedGroups.of(rates), monthly_return=utc_month
    ).to_frame()


def add_rolling_volatility(
    rates: DataFrame, length: int = VOLATILITY_WINDOW
) -> DataFrame:
    """Add `daily_return` and `rolling_<length>_observation_volatility`, which is not annualised."""
    name = f"rolling_{length}_observation_volatility"
    transform = partial(with_volatility, name=name, length=length)
    return OrderedGroups.of(rates, reach=length).nearby(transform).to_frame()


def add_moving_averages(
    rates: DataFrame, lengths: Sequence[int] = MOVING_AVERAGE_WINDOWS
) -> DataFrame:
    """Add `ma_<n>` for each length: the mean close of the last n rows, allowing partial windows."""
    transform = partial(_add_averages, lengths=lengths)
    return OrderedGroups.of(rates, reach=max(lengths) - 1).nearby(transform).to_frame()


def add_rolling_sample_count(
    rates: DataFrame, length: int = _MAX_AVERAGE_WINDOW
) -> DataFrame:
    """Add `rolling_sample_count`, the actual row count in a trailing window of size `length`."""
    transform = partial(_add_sample_count, length=length)
    return OrderedGroups.of(rates, reach=length - 1).nearby(transform).to_frame()


def build_currency_performance(rates: DataFrame) -> DataFrame:
    """Build the performance mart: daily, week-to-date and month-to-date returns."""
    series = OrderedGroups.of(rates, reach=1).nearby(_add_daily_return)
    return (
        _add_period_returns(series, **_RETURN_PERIODS)
        .to_frame()
        .select(PERFORMANCE_COLUMNS)
    )


def build_volatility_trends(rates: DataFrame) -> DataFrame:
    """Build the volatility and trend mart: spread, rolling volatility and moving averages."""
    return (
        _add_rolling_measures(with_intraday_spread(rates))
        .to_frame()
        .select(TREND_COLUMNS)
    )


def add_series_measures(rates: DataFrame) -> DataFrame:
    """Add the returns and rolling measures of both marts, with one shuffle and one sort."""
    return _add_period_returns(
        _add_rolling_measures(rates), **_RETURN_PERIODS
    ).to_frame()


def _add_averages(
    rows: DataFrame, window: WindowSpec, lengths: Sequence[int]
) -> DataFrame:
    return with_rolling_means(
        rows, window, "close", {f"ma_{length}": length for length in lengths}
    )


def _add_sample_count(rows: DataFrame, window: WindowSpec, length: int) -> DataFrame:
    count = F.least(F.row_number().over(window), F.lit(length))
    return rows.withColumn("rolling_sample_count", count.cast("long"))


def _add_rolling_measures(rates: DataFrame) -> OrderedGroups:
    def add_measures(rows: DataFrame, window: WindowSpec) -> DataFrame:
        with_count = _add_sample_count(rows, window, _MAX_AVERAGE_WINDOW)
        return with_volatility(
            _add_averages(with_count, window, MOVING_AVERAGE_WINDOWS),
            window,
            VOLATILITY_COLUMN,
        )

    return OrderedGroups.of(rates, reach=_LOOKBACK_ROWS).nearby(add_measures)


def _add_period_returns(
    series: OrderedGroups, **periods: Callable[[str], Column]
) -> OrderedGroups:
    """Add period-to-date returns, using a running max to find the latest period's first row."""
    period_opens = {
        name: max_of(
            F.struct(truncate("timestamp"), -F.unix_micros("timestamp"), "close")
        )
        for name, truncate in periods.items()
    }
    returns = {name: relative_change("close", f"{name}.close") for name in periods}
    return series.running(**period_opens).with_columns(**returns)


def get_revision_starts(changes: DataFrame) -> DataFrame:
    """Return `revise_from` per series: the earliest changed timestamp, where recomputing starts."""
    return changes.groupBy(SERIES_COLUMNS).agg(F.min("timestamp").alias("revise_from"))


def _period_start() -> Column:
    return F.least(utc_week("revise_from"), utc_month("revise_from"))


def get_revision_context(history: DataFrame, revision_starts: DataFrame) -> DataFrame:
    """Return the history needed to recompute measures from the materialized `revision_starts`.

    Revised rows depend on the rest of their week and month, plus the longest lookback before that.
    """
    affected = lookup_join(history, revision_starts, SERIES_COLUMNS, "inner")
    is_before_period = F.col("timestamp") < utc_midnight(_period_start())
    lookback = get_last_n_per_key(
        affected.filter(is_before_period), SERIES_COLUMNS, ["timestamp"], _LOOKBACK_ROWS
    )
    return affected.filter(~is_before_period).unionByName(lookback)


def count_rows_by_month(rates: DataFrame) -> DataFrame:
    """Return the row `count` per series and `month`."""
    return rates.groupBy(*SERIES_COLUMNS, utc_month("timestamp").alias("month")).count()


def get_required_months(
    monthly_counts: DataFrame, revision_starts: DataFrame
) -> DataFrame:
    """Return the start of each `count_rows_by_month` month that `get_revision_context` may read."""
    is_before_period = F.col("month") < F.trunc(_period_start(), "month")
    window = Window.partitionBy(SERIES_COLUMNS).orderBy(F.desc("month"))
    lookback_count = F.sum(F.when(is_before_period, F.col("count")))
    lookback_count = lookback_count.over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        monthly_counts.join(revision_starts, SERIES_COLUMNS)
        .withColumn("lead_in", F.coalesce(lookback_count, F.lit(0)))
        .filter(F.col("lead_in") < _LOOKBACK_ROWS)
        .select(*SERIES_COLUMNS, utc_midnight("month").alias("timestamp"))
    )


def recompute_measures(context: DataFrame) -> DataFrame:
    """Apply `add_series_measures` to a materialized context and keep rows from `revise_from` on."""
    with_measures = add_series_measures(context)
    return with_measures.filter(F.col("timestamp") >= F.col("revise_from")).drop(
        "revise_from"
    )
