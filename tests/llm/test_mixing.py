import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratewright.llm.mixing import cycled_weights, plan_mix
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, split_words

WEIGHTS_SCHEMA = "source string, weight double"


def make_corpus(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return documents(
        spark,
        [(n, random_text(n, 10), "en", source) for n, source in enumerate(sources)],
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, "", "en", s) for s in ["b", None, "😀", "B", "￿", "b"]]
    )
    weights = dict(cycled_weights(docs, [5, 2, 1]).collect())
    assert weights == {"B": 5, "b": 2, "￿": 1, "😀": 5, None: 2}


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark, crowded):
    # Of 2,000 words, a is capped at 30. That pushes b over its cap of 480; c and d split the rest.
    docs = make_corpus(spark, a=1, b=16, c=100, d=83)
    mix = plan_mix(docs, cycled_weights(docs, [5, 2, 1]))
    report = mix.report().collect()
    targets = {row.source_size: row.target for row in report}
    assert targets == pytest.approx(
        {10: 30, 160: 480, 1000: 1490 / 6, 830: 1490 * 5 / 6}
    )
    copies = Counter((row.source_size, row.copies) for row in report)
    assert copies == {
        **{(10, 3): 1, (160, 3): 16},
        **{(1000, 0): 75, (1000, 1): 25, (830, 1): 42, (830, 2): 41},
    }
    sampled_counts = Counter(row.doc_id for row in mix.documents().collect())
    assert sampled_counts == {
        row.doc_id: row.taken // 10 for row in report if row.taken
    }


def test_samples_only_sources_with_positive_finite_weights(spark):
    docs = make_corpus(spark, a=4, b=1, c=1, d=2)
    weights = [
        ("a", 1.0),
        ("a", math.nan),
        ("b", math.nan),
        ("c", math.inf),
        ("d", -1.0),
    ]
    report_df = (
        plan_mix(docs, spark.createDataFrame(weights, WEIGHTS_SCHEMA))
        .report()
        .orderBy("doc_id")
    )
    assert [row.copies for row in report_df.collect()] == [2, 2, 2, 2, 0, 0, 0, 0]


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs = make_corpus(spark, a=4000)
    quality = F.when(F.col("doc_id") % 2 == 0, 4.0).when(F.col("doc_id") > 10, 1.0)

    def sample_doc_ids(df):
        mix = plan_mix(
            df,
            spark.createDataFrame([("a", 1.0)], WEIGHTS_SCHEMA),
            0.1,
            quality=quality,
        )
        return {row.doc_id for row in mix.documents().collect()}

    ids = sample_doc_ids(docs)
    assert len(ids) == 400 and 0.73 < sum(n % 2 == 0 for n in ids) / 400 < 0.85
    assert not ids & {1, 3, 5, 7, 9} and sample_doc_ids(docs.repartition(3)) == ids


def test_plan_has_no_python_execution_or_hash_partitioning(spark, small):
    docs = spark.read.parquet(f"{small.path}/documents.parquet")
    mix = plan_mix(docs, cycled_weights(docs, [1]))
    for result_df in (mix.report(), mix.documents()):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|Pandas|Arrow|RDD|hashpartitioning", plan)


def test_handles_edge_case_rows(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    weights_df = spark.createDataFrame(
        [("a", 1.0), (None, 1.0), ("b", 1.0), ("é", None)], WEIGHTS_SCHEMA
    )
    mix = plan_mix(docs, weights_df)
    copies = {"a": 3, None: 0, "b": 1, "é": 0}
    expected = [
        (row[0], len(split_words(row[1])), copies[row[3]])
        for row in EDGE_CASE_ROWS
        if row[0] != 9006
    ]
    actual = [(row.doc_id, row.size, row.copies) for row in mix.report().collect()]
    assert Counter(row for row in actual if row[0] != 9006) == Counter(expected)
    assert mix.documents().columns == docs.columns


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_with_no_words(spark, rows):
    docs = documents(spark, rows)
    report = plan_mix(docs, cycled_weights(docs, [1])).report().collect()
    assert [(row.target, row.taken) for row in report] == [(0, 0)] * len(rows)
