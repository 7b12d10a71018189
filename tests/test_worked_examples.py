"""Test small cases against hand-calculated results. All rates and providers are synthetic."""

import math
from datetime import date, timedelta

import pytest

from ratewright.model import CircuitBreakerPolicy
from ratewright.operators import (
    breaker,
    cross_rates,
    lineage,
    measures,
    policy_events,
)
from ratewright.sources import schemas
from tests.brute_force import sha256
from tests.support import at


def create_close_prices_df(spark, *series: tuple[str, str, dict[str, float]]):
    rows = [
        (source, pair, at(time), close)
        for source, pair, closes in series
        for time, close in closes.items()
    ]
    return spark.createDataFrame(rows, f"{schemas.KEY}, close double")


def make_daily_series(values) -> dict[str, float]:
    return {
        str(date(2025, 1, 1) + timedelta(n)): float(value)
        for n, value in enumerate(values)
    }


def collect_column(df, name: str, order_by: str = "timestamp") -> list:
    return [row[name] for row in df.sort(order_by).collect()]


def test_weekly_return_spans_year_boundary_and_monthly_return_resets(spark):
    closes = {
        "2024-12-27": 1.0,
        "2024-12-30": 2.0,
        "2025-01-02": 3.0,
        "2025-01-06": 6.0,
    }
    mart_df = measures.build_currency_performance(
        create_close_prices_df(spark, ("s", "CHF/SEK", closes))
    )
    assert collect_column(mart_df, "daily_return") == [None, 1.0, 0.5, 1.0]
    assert collect_column(mart_df, "weekly_return") == [0.0, 0.0, 0.5, 0.0]
    assert collect_column(mart_df, "monthly_return") == [0.0, 1.0, 0.0, 1.0]


def test_leaf_hashes_and_merkle_root_match_known_values(spark):
    rates_df = create_close_prices_df(
        spark, ("s", "CHF/SEK", {"2025-03-07": 12.34, "2025-03-10": 1.00048828125})
    )
    first_hash, second_hash = collect_column(
        lineage.compute_leaf_hashes(rates_df), "leaf_hash"
    )
    assert (
        first_hash == "86c5f27bbc9d72e8a6fedeaa4ba3f79c751bf28fdcff44a1b5d18e73bc70a3e0"
    )
    assert second_hash == sha256("2025-03-10|CHF|SEK|1.0004882813|ECB_REFERENCE_RATE")
    [batch] = lineage.compute_batch_roots(rates_df).collect()
    assert (
        batch.merkle_root
        == "0bcf7c3dbb261b88a71c908e30fb0062d3604f05117495236a502ab2a28ff90e"
    )


def test_full_record_hash_detects_changes_missed_by_close_only_hash(spark):
    record = (
        "ü",
        "NOK/JPY",
        at("1970-01-02"),
        "ohlc",
        1.0,
        math.inf,
        -0.5,
        2.0,
        math.nan,
    )
    modified_record = (*record[:-1], None)
    null_record = (None,) * 9
    roots_df = lineage.compute_full_record_roots(
        spark.createDataFrame([record, null_record], schemas.RECORD)
    )
    replica_df = spark.createDataFrame([modified_record, null_record], schemas.RECORD)
    actual_df = lineage.verify_full_records(replica_df, roots_df)

    leaf_prefix = "v2|1:ü|7:NOK/JPY|86400000000|4:ohlc|1.0000000000|Infinity|-0.5000000000|2.0000000000|"
    leaf_hashes = [sha256("v2" + "|" * 9), sha256(f"{leaf_prefix}NaN")]
    assert collect_column(actual_df, "sealed_root", "month") == leaf_hashes
    assert collect_column(actual_df, "found_root", "month")[1] == sha256(leaf_prefix)
    assert collect_column(actual_df, "status", "month") == ["intact", "changed"]


def test_cross_rate_is_median_of_triangulated_rates(spark):
    quotes = {"AAA/BBB": 7.7, "AAA/CCC": 2, "CCC/BBB": 3}
    quotes |= {"DDD/AAA": 0.25, "DDD/BBB": 2, "EEE/AAA": 1}
    rates_df = create_close_prices_df(
        spark,
        *(("s", pair, make_daily_series([rate])) for pair, rate in quotes.items()),
    )
    checks = {
        row.currency_pair: row[-3:]
        for row in cross_rates.check_cross_rates(rates_df).collect()
    }
    assert checks["AAA/BBB"] == pytest.approx((2, 7.0, 0.1))
    assert checks["EEE/AAA"] == (0, None, None)


def test_policy_response_is_measured_over_announcement_window(spark):
    announcement_times = [at("2025-01-01T12:00"), at("2025-02-01T12:00")]
    decisions = [
        (0, "CHF", announcement_times[0], 9.0, 0.0),
        (1, "CHF", announcement_times[0], 2.0, 1.0),
    ]
    decisions += [
        (2, "CHF", announcement_times[1], 1.0, 2.0),
        (3, "CHF", announcement_times[1], None, 2.0),
    ]
    quotes = [
        (0, pair, announced_at + timedelta(minutes=minutes), math.exp(log_price))
        for announced_at, pair, log_return in zip(
            announcement_times, ["CHF/SEK", "SEK/CHF"], [0.01, 0.04]
        )
        for minutes, log_price in [(-61, 5), (-60, 0), (0, log_return), (60, 5)]
    ]
    tables = (quotes, schemas.EVENT_QUOTES), (decisions, schemas.POLICY_RATES)
    actual_df = policy_events.estimate_policy_response(
        *(spark.createDataFrame(*table) for table in tables)
    )
    expected = pytest.approx((2, 0.025, 0.015, 0))
    assert {row.currency: row[1:] for row in actual_df.collect()} == {
        "CHF": expected,
        None: expected,
    }


def test_circuit_breaker_opens_after_failure_threshold_until_cooldown_ends(spark):
    hours_and_errors = [
        (0, "x"),
        (1, "x"),
        (1, "x"),
        (2, "x"),
        (4, "x"),
        (5, None),
        (6, "x"),
    ]
    calls_df = spark.createDataFrame(
        [
            (n, 0, "s", at(f"2025-01-01T0{hour}:00"), 1, error)
            for n, (hour, error) in enumerate(hours_and_errors)
        ],
        "response_id long, request_id long, data_source string, fetched_at timestamp, "
        "latency_ms long, error_category string",
    )
    providers_df = calls_df.select("data_source").distinct()
    states_df = breaker.compute_breaker_states(
        calls_df, providers_df, CircuitBreakerPolicy(2, timedelta(hours=2))
    )
    assert collect_column(
        breaker.calls_while_down(calls_df, states_df), "response_id", "response_id"
    ) == [3, 5]
