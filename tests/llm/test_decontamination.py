import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm.decontamination import (
    MatchConfig,
    detect_contamination,
    decontaminate,
    min_substring_edit_distance,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, random_text

ITEMS_SCHEMA = "item_id long, text string"


def reference_edit_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for symbol in text:
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(previous[row] + (symbol != pattern_symbol), previous[row + 1] + 1)
            )
            column[-1] = min(column[-1], column[-2] + 1)
        min_distance = min(min_distance, column[-1])
    return min_distance


def corrupt_words(words, rng, num_edits):
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = ["noise"] * rng.randint(0, 1)
    return words


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=80), st.lists(st.integers(0, 3))
)
@settings(deadline=None)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_substring_edit_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@pytest.mark.parametrize("block_chars", [1 << 20, 200])
def test_finds_all_matches_within_max_edit_distance(spark, block_chars):
    rng = random.Random(1)
    items = [
        random_text(n, length, 12).split()
        for n, length in enumerate([5, 9, 10, 17, 30, 70])
    ]
    texts = [
        random_text(n, n % 7, 12).split()
        + corrupt_words(items[n % 6], rng, rng.randrange(len(items[n % 6]) // 2))
        + random_text(-n, n % 5, 12).split()
        for n in range(150)
    ]
    expected = {
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, words in enumerate(items)
        if (distance := reference_edit_distance(words, text)) <= len(words) // 5
    }
    docs = documents(spark, enumerate(map(" ".join, texts)))
    benchmark_df = spark.createDataFrame(enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    actual = detect_contamination(
        docs, benchmark_df, MatchConfig(block_chars=block_chars)
    ).collect()
    assert {(row.doc_id, *match) for row in actual for match in row.matches} == expected
    assert 30 < sum(row.contaminated for row in actual) < 140


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = " ".join(LONG_TEXT.split()[-12:])
    question = "What is the capital of the old kingdom?"
    items = [(1, suffix), (1, suffix), (None, question), (3, None), (4, ""), (5, "one")]
    benchmark_df = spark.createDataFrame(items, ITEMS_SCHEMA)
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (1, "Q:WHAT is\nthe “capital” of the old kingdom")]
    )

    actual = detect_contamination(docs, benchmark_df).collect()
    flagged = {
        row.doc_id: list(map(tuple, row.matches)) for row in actual if row.contaminated
    }
    assert flagged == {9005: [(1, 0)], 1: [(None, 0)]} and len(actual) == docs.count()
    clean_df = decontaminate(docs, benchmark_df)
    assert clean_df.columns == docs.columns and clean_df.count() == len(actual) - 2


def test_handles_empty_inputs(spark):
    docs = documents(spark, [(1, random_text(1, 9))])
    benchmark_df = spark.createDataFrame([(1, "a b")], ITEMS_SCHEMA)
    assert decontaminate(docs, benchmark_df.limit(0)).count() == 1
    assert detect_contamination(docs.limit(0), benchmark_df).collect() == []
