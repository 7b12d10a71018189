"""Test that final streaming results are unaffected by batching, ordering, replays and failures."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from ratewright.model import RECORD_COLUMNS
from ratewright.queries import streams
from ratewright.queries.defaults import AS_OF
from ratewright.queries.sql import load_sql_definition
from ratewright.sources import schemas
from ratewright.sources.inputs import Inputs
from ratewright.streaming.extraction import DecodeStream, FailoverStream
from ratewright.streaming.loading import LatestRateStream, TrendStream
from ratewright.streaming.monitoring import AlertStream, QualityStream
from ratewright.streaming.runtime import read_landing
from tests import brute_force
from tests.support import assert_rows_equal, at, simulate_write_failure


@pytest.fixture
def inputs(spark, odd) -> Inputs:
    return Inputs(spark, odd.path)


@pytest.fixture
def rough_ride(spark, tmp_path):
    """Return a runner that feeds a job three randomised batches, failing one write in the second."""

    def run_with_write_failure(job, failing_table: str, *input_dfs) -> None:
        landing_paths = [
            f"{tmp_path}/landing-{index}" for index in range(len(input_dfs))
        ]
        arrow_tables = [df.toArrow() for df in input_dfs]
        permutations = [
            random.Random(0).sample(range(len(table)), len(table))
            for table in arrow_tables
        ]

        def process_available_data() -> None:
            sources = (
                read_landing(spark, path, df.schema)
                for path, df in zip(landing_paths, input_dfs)
            )
            job.start(*sources).awaitTermination()

        for batch_index in range(3):
            for path, table, indices in zip(landing_paths, arrow_tables, permutations):
                spark.createDataFrame(
                    table.take(indices[batch_index::3])
                ).write.parquet(f"{path}/{batch_index}")
            if batch_index == 1:
                with simulate_write_failure(failing_table), pytest.raises(
                    StreamingQueryException
                ):
                    process_available_data()
            process_available_data()

    return run_with_write_failure


def get_valid_records(data) -> list[dict]:
    return [row for row in brute_force.records(data) if row["failure_reason"] is None]


def test_call_log_replay_returns_all_valid_records(spark, data):
    assert_rows_equal(
        streams.stream_decode_responses(spark, data.path), get_valid_records(data)
    )


def test_failover_replay_matches_batch_outcomes(spark, data):
    assert_rows_equal(
        streams.stream_failover(spark, data.path), brute_force.outcomes(data)
    )


def test_decode_stream(spark, inputs, odd, rough_ride, tmp_path):
    job = DecodeStream(spark, tmp_path / "job", inputs.providers())
    rough_ride(job, "failed_calls", inputs.responses())
    assert_rows_equal(job.raw_records.read(), get_valid_records(odd))
    expected_failed_calls = [
        call for call in brute_force.calls(odd) if call["error_category"]
    ]
    assert_rows_equal(job.failed_calls.read(), expected_failed_calls)


def test_failover_stream(spark, inputs, odd, rough_ride, tmp_path):
    job = FailoverStream(spark, tmp_path / "job", inputs.providers())
    rough_ride(
        job, "outcomes", inputs.requests().union(inputs.requests()), inputs.responses()
    )
    assert_rows_equal(
        job.outcomes.read().drop("currency_pair"), brute_force.outcomes(odd)
    )


def test_latest_rate_stream(spark, inputs, odd, rough_ride, tmp_path):
    job = LatestRateStream(spark, tmp_path / "job")
    rough_ride(job, "latest_rates", inputs.arrivals())
    assert_rows_equal(
        job.latest.read(), odd.sql(load_sql_definition("stream_latest_rates"))
    )


def test_quality_stream(spark, inputs, odd, rough_ride, tmp_path):
    job = QualityStream(spark, tmp_path / "job")
    rough_ride(job, "seen_ids", inputs.arrivals())
    assert_rows_equal(
        job.windows.read(), odd.sql(load_sql_definition("stream_quality_windows"))
    )


def test_alert_stream(spark, inputs, odd, rough_ride, tmp_path):
    job = AlertStream(spark, tmp_path / "job")
    rough_ride(job, "seen_ids", inputs.responses())
    assert_rows_equal(
        job.alerts(), odd.sql(load_sql_definition("stream_provider_alerts"))
    )


def test_trend_stream(spark, inputs, odd, rough_ride, tmp_path):
    job = TrendStream(spark, tmp_path / "job")
    rough_ride(job, "trends", inputs.rates())
    assert_rows_equal(
        job.mart.read().drop("updated_at"),
        odd.sql(load_sql_definition("stream_volatility_trends")),
    )


def test_trend_stream_propagates_corrections_and_ignores_stale_updates(spark, tmp_path):
    def create_rates_df(closes: dict[str, float], updated_at=AS_OF):
        rows = [
            ("s", "CHF/SEK", at(f"2025-{day}"), close, updated_at)
            for day, close in closes.items()
        ]
        return spark.createDataFrame(
            rows, f"{schemas.KEY}, close double, updated_at timestamp"
        )

    job = TrendStream(spark, tmp_path)
    job.handle(create_rates_df({"01-06": 1.0, "02-03": 2.0, "03-03": 6.0}), 0)
    for _ in range(2):
        job.handle(create_rates_df({"02-03": 5.0}), 1)
    job.handle(create_rates_df({"02-03": 2.0}, updated_at=at("2025-02-04")), 2)
    assert [row.ma_7 for row in job.mart.read().sort("timestamp").collect()] == [
        1.0,
        3.0,
        4.0,
    ]
