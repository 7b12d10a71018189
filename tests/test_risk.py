"""Test the statistical guarantees of estimators, simulations and regime clustering."""

import math
import statistics
from datetime import timedelta

import numpy as np
import pytest

from ratewright.model import SERIES_COLUMNS
from ratewright.operators import macro, regimes
from ratewright.queries import monitoring, risk
from ratewright.queries.defaults import AS_OF
from ratewright.queries.sql import load_sql_definition
from ratewright.sources import schemas
from tests.brute_force import series_of
from tests.support import assert_rows_equal, at, group_rows, collect_rows

CLOSE_PRICE_SCHEMA = f"{schemas.KEY}, close double"


def assert_within_rank_error(
    estimate: float, values: list[float], probability: float, rank_error: float
) -> None:
    values = sorted(values)
    min_rank = max(math.floor((probability - rank_error) * len(values)), 1)
    max_rank = min(math.ceil((probability + rank_error) * len(values)) + 1, len(values))
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_robust_moments_sigma_clip_until_convergence(spark, data):
    rows = [
        row for row in data.sql(load_sql_definition("log_returns")) if row["position"]
    ]
    expected = []
    for series_rows in group_rows(rows, *SERIES_COLUMNS).values():
        iterations = [[row["log_return"] for row in series_rows]]
        while len(series_rows) >= 4 and iterations[-1] not in iterations[-2:-1]:
            mu, sigma = statistics.fmean(iterations[-1]), statistics.stdev(
                iterations[-1]
            )
            iterations.append(
                [
                    value
                    for value in iterations[-1]
                    if abs(value - mu) <= 4 * sigma + 1e-12
                ]
            )
        if len(series_rows) >= 4:
            counts = {
                "kept": len(iterations[-1]),
                "dropped": len(series_rows) - len(iterations[-1]),
            }
            fit = {"rounds": len(iterations) - 2, "mu": mu, "sigma": sigma}
            expected.append(series_rows[0] | counts | fit)
    assert max(row["rounds"] for row in expected) > 1
    assert_rows_equal(risk.robust_return_moments(spark, data.path), expected)


def test_return_quantiles_are_within_rank_error(spark, data):
    rows = [
        row
        for row in data.sql(load_sql_definition("rates_in_order"))
        if row["position"]
    ]
    groups = group_rows(
        rows + [row | {"month": None} for row in rows], "data_source", "month"
    )
    actual = collect_rows(risk.approx_return_quantiles(spark, data.path))
    assert len(actual) == len(groups)
    for row in actual:
        returns = [
            record["daily_return"]
            for record in groups[row["data_source"], row["month"]]
        ]
        assert row["n"] == len(returns)
        for percentile in (1, 5, 50, 95, 99):
            assert_within_rank_error(
                row[f"p{percentile:02d}"], returns, percentile / 100, 0.001
            )


def test_service_levels_have_exact_counts_and_approximate_percentiles(spark, data):
    expected = data.sql(f"""
        SELECT data_source, fetched_at::DATE AS call_date, count(*) AS calls,
            count(transport_error) AS transport_failures, count(latency_ms) AS timed_calls,
            count(*) FILTER (http_status = 429) AS throttled,
            list(latency_ms) FILTER (latency_ms IS NOT NULL) AS latencies
        FROM ({load_sql_definition("distinct_calls")}) GROUP BY ALL""")
    actual_df = monitoring.approx_latency_percentiles(spark, data.path)
    assert_rows_equal(actual_df.drop("p50_ms", "p95_ms", "p99_ms"), expected)
    expected_by_key = group_rows(expected, "data_source", "call_date")
    for row in collect_rows(actual_df):
        latencies = expected_by_key[row["data_source"], row["call_date"]][0][
            "latencies"
        ]
        for percentile in (50, 95, 99):
            if latencies:
                assert_within_rank_error(
                    row[f"p{percentile}_ms"], latencies, percentile / 100, 0.005
                )
            else:
                assert row[f"p{percentile}_ms"] is None


def test_regime_clusters_converge_and_explain_score_variance(spark, data):
    expected_scores = data.sql(f"""
        SELECT *, level - avg(level) OVER (PARTITION BY data_source, currency_pair) AS score
        FROM (
            SELECT *, ln(rolling_30_observation_volatility) AS level
            FROM ({load_sql_definition("measured_rates")})
            WHERE position >= 30 AND rolling_30_observation_volatility > 1e-6)""")
    actual_df = risk.volatility_regimes(spark, data.path)
    assert_rows_equal(
        actual_df.drop("regime", "regime_centre"), expected_scores, absolute=1e-9
    )

    pdf = actual_df.toPandas()
    centres = pdf.groupby("regime").regime_centre.first().to_numpy()
    assert len(centres) == pdf.regime_centre.nunique() == 3 and list(centres) == sorted(
        centres
    )
    assert (
        np.abs(pdf.score.to_numpy()[:, None] - centres).argmin(axis=1) == pdf.regime
    ).all()
    assert pdf.groupby("regime").score.mean().to_numpy() == pytest.approx(
        centres, abs=0.01
    )
    assert ((pdf.score - pdf.regime_centre) ** 2).mean() <= pdf.score.var(ddof=0) / 2


@pytest.mark.parametrize(
    ("scores", "centres"),
    [
        ([], []),
        ([0.5, 0.5], [0.5]),
        ([1.0, -1.0, 1.0], [-1.0, 1.0]),
        ([0.0, 1.0, 10.0, 11.0, 50.0], [0.5, 10.5, 50.0]),
    ],
)
def test_fit_cluster_centres_on_small_inputs(spark, scores, centres):
    scores_df = spark.createDataFrame([(score,) for score in scores], "score double")
    assert regimes.fit_cluster_centres(scores_df) == centres


def test_macro_scenarios_cover_every_series_and_widen_with_stress(spark, data):
    rows = collect_rows(risk.macro_regime_scenarios(spark, data.path))
    assert {series_of(row) for row in rows} == {
        series_of(row) for row in data.rows("rates")
    }
    assert {
        len(scenarios) for scenarios in group_rows(rows, *SERIES_COLUMNS).values()
    } == {len(macro.SHOCKS)}
    assert all((row["p05"] is None) == bool(row["no_band_reason"]) for row in rows)

    band_widths = {
        (row["scenario"], row["regime"]): math.log(row["p95"] / row["p05"])
        / row["usual_volatility"]
        for row in rows
        if row["regime"]
    }
    observed_regimes = [
        name for name in regimes.REGIMES if ("baseline", name) in band_widths
    ]
    baseline_widths = [band_widths["baseline", name] for name in observed_regimes]
    assert len(observed_regimes) > 1 and baseline_widths == sorted(baseline_widths)
    assert baseline_widths[-1] < band_widths["market stress", observed_regimes[0]]


@pytest.mark.parametrize("days", [10, 31, 32])
def test_stress_band_is_wider_than_baseline_with_fewer_than_three_regimes(spark, days):
    log_prices = np.random.default_rng(0).normal(0, 0.01, days).cumsum()
    rows = [
        ("s", "EUR/USD", AS_OF + timedelta(n), math.exp(x))
        for n, x in enumerate(log_prices)
    ]
    input_dfs = map(
        spark.createDataFrame, (rows, []), (CLOSE_PRICE_SCHEMA, schemas.POLICY_RATES)
    )
    scenarios = {
        row.scenario: row for row in macro.macro_regime_scenarios(*input_dfs).collect()
    }
    stress = scenarios["market stress"]
    baseline = scenarios["baseline"]
    assert baseline.regimes_learned == max(days - 30, 0)
    assert stress.p95 - stress.p05 > 1.5 * (baseline.p95 - baseline.p05)


def run_scenarios_with_response(spark, planted: float) -> dict:
    rng = np.random.default_rng(0)
    start = at("2024-01-01")
    policy_rows = [(0, "USD", start, 1.0, None)]
    price_rows, log_price, policy_rate = [], 0.0, 3.0
    for day in range(600):
        if day % 20 == 0:
            rate_change = float(rng.choice([-0.5, 0.5]))
            policy_rate = policy_rate + rate_change
            log_price = log_price + planted * rate_change
            policy_rows.append(
                (day + 1, "EUR", start + timedelta(days=day), policy_rate, None)
            )
        log_price += rng.normal(0, 0.001)
        price_rows.append(
            ("s", "EUR/USD", start + timedelta(days=day), math.exp(log_price))
        )

    input_dfs = map(
        spark.createDataFrame,
        (price_rows, policy_rows),
        (CLOSE_PRICE_SCHEMA, schemas.POLICY_RATES),
    )
    shocks = [
        *macro.SHOCKS,
        macro.Shock("stated", differential_change=2, response=0.005),
    ]
    return {
        row.scenario: row
        for row in macro.macro_regime_scenarios(*input_dfs, shocks).collect()
    }


def test_zero_policy_response_gives_no_jump_unless_overridden(spark):
    scenarios = run_scenarios_with_response(spark, planted=0)
    assert (
        scenarios["base tightens"].jump == 0 < scenarios["base tightens"].response_error
    )
    assert scenarios["stated"].jump == 0.01


def test_macro_scenarios_recover_simulated_policy_response(spark):
    scenarios = run_scenarios_with_response(spark, planted=0.02)
    differential = scenarios["baseline"].rate_differential
    assert scenarios["base tightens"].jump == pytest.approx(0.02, abs=0.002)
    assert scenarios["baseline"].carry == pytest.approx(
        -differential / 100 * 30 / 365.25
    )
    assert (
        scenarios["quote tightens"].p50
        < scenarios["baseline"].p50
        < scenarios["base tightens"].p50
    )
