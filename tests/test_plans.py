"""Test physical plan properties that affect performance at scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from ratewright.operators import lineage, measures
from ratewright.plans.marts import Marts
from ratewright.queries.catalog import all_queries
from ratewright.sources.inputs import Inputs

QUERIES = all_queries()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_written():
    """Capture the physical plan of every Parquet write in a test, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        df = writer._df
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "formatted"))
        original_write(writer, *args, **kwargs)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def count_operators(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "operator",
    [
        measures.build_currency_performance,
        measures.build_volatility_trends,
        lineage.compute_batch_roots,
    ],
)
def test_series_are_scanned_shuffled_and_sorted_once(spark, small, plan_of, operator):
    plan = plan_of(operator(Inputs(spark, small.path).rates()))
    assert [count_operators(name, plan) for name in ("Scan", "Exchange", "Sort")] == [
        1,
        1,
        1,
    ]
    assert "provider_payload_hash" not in plan and "Python" not in plan


def test_all_formats_are_classified_in_one_pass(spark, small, plan_of):
    plan = plan_of(QUERIES["classify_responses"](spark, small.path))
    assert (plan.count("fx_responses.parquet"), count_operators("Exchange", plan)) == (
        1,
        1,
    )
    assert "Python" not in plan


@pytest.mark.parametrize("name", ["provider_outages", "retry_backoff_audit"])
def test_call_log_audits_prune_body_column(spark, small, plan_of, name):
    assert "body" not in plan_of(QUERIES[name](spark, small.path))


@pytest.mark.parametrize(
    "name", ["recent_series", "scenario_quantiles", "with_fallback"]
)
def test_time_filters_are_pushed_down(spark, small, plan_of, name):
    plan = plan_of(QUERIES[name](spark, small.path))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\((timestamp|rate_date)", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "classify_responses",
        "extract_with_failover",
        "extraction_run_metrics",
        "failover_outcomes",
        "payload_schema_drift",
        "route_requests",
        "sla_alerts",
    ],
)
def test_body_column_is_not_shuffled(spark, small, plan_of, plans_written, name):
    plans = "".join([plan_of(QUERIES[name](spark, small.path)), *plans_written])
    exchange_inputs = re.findall(r"^\(\d+\) Exchange\nInput .*", plans, re.MULTILINE)
    assert (
        "body#" in plans and exchange_inputs and "body#" not in "".join(exchange_inputs)
    )


def test_both_series_marts_share_one_window_shuffle(
    spark, small, plans_written, tmp_path
):
    Marts(spark, tmp_path).build_series_marts(Inputs(spark, small.path).rates())
    plans = "".join(plans_written)
    assert plans.count("fx_rates.parquet") == plans.count("REBALANCE") == 1
    assert sum(count_operators("Window", plan) > 0 for plan in plans_written) == 1
