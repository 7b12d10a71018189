"""Tests for the command-line interface."""

import pytest

from ratewright.cli import build_parser, main
from ratewright.queries.catalog import all_queries
from ratewright.sources.store import RateStore
from tests.support import at, collect_rows


@pytest.mark.parametrize("command", [[], *([name] for name in all_queries())])
def test_every_query_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([*command, "--help"])
    assert "usage: ratewright" in capsys.readouterr().out


def test_incremental_load_accepts_path_lookback_and_run_options(spark, small, tmp_path):
    path_args = ["--output-dir", f"{tmp_path}/store", "--result", f"{tmp_path}/result"]
    run_args = [
        "--run-id",
        "nightly",
        "--run-time",
        "2025-12-15",
        "--lookback-days",
        "3",
    ]
    main(["incremental_load", small.path, *path_args, *run_args])

    store = RateStore(spark, f"{tmp_path}/store")
    watermarks = collect_rows(
        store.watermarks.read().filter("last_successful_run_id = 'nightly'")
    )
    assert watermarks and all(
        row["watermark"] <= row["updated_at"] == at("2025-12-15") for row in watermarks
    )
    assert (
        spark.read.parquet(f"{tmp_path}/result").count() == store.rates.read().count()
    )


def test_prints_result_when_no_result_path_is_given(spark, small, capsys):
    main(
        [
            "scenario_quantiles",
            small.path,
            "--paths",
            "100",
            "--horizon",
            "5",
            "--seed",
            "1",
        ]
    )
    assert "p95" in capsys.readouterr().out


def test_incremental_load_requires_output_dir(capsys):
    with pytest.raises(SystemExit, match="2"):
        build_parser().parse_args(["incremental_load", "data"])
    assert "--output-dir" in capsys.readouterr().err
