"""Tests that no query fails on empty tables or data type boundary values."""

import math
from concurrent.futures import ThreadPoolExecutor
from itertools import cycle

import pyarrow as pa
import pyarrow.parquet as pq

from ratewright.queries.catalog import all_queries
from tests.support import at

# Synthetic boundary values to inject into the tables, keyed by column type.
EXTREME_VALUES = {
    pa.float64(): [math.nan, math.inf, 1e308, 0.0, 5e-324, -1.0, -math.inf],
    pa.timestamp("us", "UTC"): [
        at("0001-01-02"),
        at("9999-12-31T23:59:59"),
        at("1582-10-10"),
    ],
    pa.int32(): [2**31 - 1, -(2**31), 0],
    pa.string(): ["", "x" * 5000, "%s\\ '\"\n\0", "\U0001f4b1"],
}


def get_query_row_counts(spark, folder) -> dict[str, int | str]:
    """Return each query's row count after materializing all columns, or its error message."""

    def run_query(query) -> int | str:
        try:
            return query(spark, str(folder)).toArrow().num_rows
        except Exception as error:
            return f"{type(error).__name__}: {error}"[:400]

    queries = all_queries()
    with ThreadPoolExecutor(4) as pool:
        return dict(zip(queries, pool.map(run_query, queries.values())))


def test_all_queries_succeed_on_extreme_values(spark, small, tmp_path):
    for file in small.folder.glob("fx_*.parquet"):
        table = pq.read_table(file)
        rows = table.to_pylist()
        overrides = [
            (f.name, value)
            for f in table.schema
            for value in EXTREME_VALUES.get(f.type, [])
        ]
        target_rows = cycle(rows[:: max(2, len(rows) // len(overrides))])
        for (name, value), row in zip(overrides, target_rows):
            row[name] = value
        pq.write_table(pa.Table.from_pylist(rows, table.schema), tmp_path / file.name)
    counts = get_query_row_counts(spark, tmp_path)
    assert not "\n".join(
        f"{name}: {error}" for name, error in counts.items() if type(error) is str
    )
