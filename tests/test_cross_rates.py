"""Tests for cross-rate triangulation when many currencies are quoted against each other."""

import random
from itertools import permutations
from string import ascii_uppercase

import pyarrow.parquet as pq
import pytest

from ratewright.operators import cross_rates
from ratewright.queries.sql import load_sql_definition
from ratewright.sources import schemas
from tests.support import at, track_shuffled_rows, override_conf


@pytest.fixture
def rates(spark):
    """Return synthetic rates for a dense day, a sparse day and a day with only USD-based pairs."""
    rng = random.Random(0)
    currencies = [f"X{first}{second}" for first in "AB" for second in ascii_uppercase]
    quotes = [
        (source, f"{base}/{quote}", at(day), rng.uniform(0.5, 2))
        for day, density in (("2025-01-01", 0.4), ("2025-01-02", 0.03))
        for source in ("one", "other")
        for base, quote in permutations(currencies, 2)
        if rng.random() < density
    ]
    quotes += [
        ("one", f"USD/{currency}", at("2025-01-03"), 2.0) for currency in currencies
    ]
    return spark.createDataFrame(quotes, f"{schemas.KEY}, close double")


def test_routes_are_not_shuffled(spark, rates):
    with override_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with track_shuffled_rows(spark) as shuffle_counts:
            checks = cross_rates.check_cross_rates(rates).collect()
    assert sum(row.routes for row in checks) > 20 * len(checks)
    assert 0 < max(shuffle_counts) <= len(checks)
