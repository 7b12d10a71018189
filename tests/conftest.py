from __future__ import annotations

import os
from pathlib import Path

import pytest

from ratewright.session import build_session
from ratewright.sizing import BROADCAST_BYTES, SLICE_ROWS
from tests.odd_rows import write_with_edge_cases
from tests.support import Dataset, override_conf

# Force small inputs through the large-data code paths, with a non-UTC session time zone.
STRESS_CONF = {
    SLICE_ROWS: "8",
    BROADCAST_BYTES: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> Dataset:
    return Dataset(data_root / "sf0.001")


@pytest.fixture(scope="session")
def usual(data_root) -> Dataset:
    return Dataset(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(small, tmp_path_factory) -> Dataset:
    return Dataset(write_with_edge_cases(small, tmp_path_factory.mktemp("odd")))


@pytest.fixture
def crowded(spark):
    with override_conf(spark, STRESS_CONF):
        yield


@pytest.fixture(params=["usual", "odd"])
def data(request) -> Dataset:
    """Provide the standard dataset with default config, then the edge cases with `STRESS_CONF`."""
    if request.param == "odd":
        request.getfixturevalue("crowded")
    return request.getfixturevalue(request.param)
