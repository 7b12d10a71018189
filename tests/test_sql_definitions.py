"""Test that each query with a SQL definition returns the same result as that definition."""

import pytest

from ratewright.queries import sql
from ratewright.queries.catalog import all_queries
from tests.support import assert_rows_equal

# These need a looser tolerance: dividing by a range as small as one pip amplifies rounding error in a mean.
SCALED_QUERIES = {"reference_dashboard", "scale_series"}


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if name in sql.names()]
)
def test_query_matches_sql_definition(spark, data, name):
    expected = data.sql(sql.load_sql_definition(name))
    actual_df = all_queries()[name](spark, data.path)

    assert actual_df.columns == list(expected[0])
    assert_rows_equal(
        actual_df, expected, absolute=1e-9 if name in SCALED_QUERIES else 1e-12
    )
