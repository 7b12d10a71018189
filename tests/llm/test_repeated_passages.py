import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm.recompression import select_anchors
from ratewright.llm.repeated_passages import remove_repeated_passages
from ratewright.llm.words import splitmix64
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    random_text,
    split_words,
)

# Short repeating patterns, which produce runs at every recompression level.
PERIODIC_STRATEGY = st.lists(
    st.tuples(st.lists(st.integers(0, 5), min_size=1, max_size=4), st.integers(1, 6)),
    max_size=8,
).map(lambda parts: [word for pattern, repeats in parts for word in pattern * repeats])


def brute_force(rows, window):
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        result[doc_id] = (
            len(words),
            len(removed_positions),
            remaining_words,
            removed_positions,
        )
    return result


@given(
    PERIODIC_STRATEGY,
    PERIODIC_STRATEGY,
    PERIODIC_STRATEGY,
    st.sampled_from([1, 4, 9, 20]),
    st.integers(0, 1000),
)
@settings(deadline=None, max_examples=400)
def test_identical_windows_share_anchor_key_regardless_of_context(
    shared, left, right, window, salt
):
    words = [*shared, *left, *shared, *right, *[7] * window, *shared]
    starts = np.arange(len(words) - window + 1)
    keys, _, counts = select_anchors(splitmix64(np.array(words) + salt), starts, window)
    entries_by_passage = {}
    for start, entry in zip(
        starts, np.repeat(np.arange(len(keys)), counts), strict=True
    ):
        entries_by_passage.setdefault(tuple(words[start : start + window]), []).append(
            entry
        )
    for entries in entries_by_passage.values():
        assert len(set(keys[entries])) == 1 and len(set(entries)) == len(entries)


def test_anchors_are_sparse_and_rarely_collide():
    word_hashes = splitmix64(np.random.default_rng(0).zipf(1.2, 50_000))
    keys, _, _ = select_anchors(word_hashes, np.arange(len(word_hashes) - 19), 20)
    assert len(keys) < 0.3 * len(word_hashes) and len(set(keys)) > 0.95 * len(keys)


@pytest.mark.parametrize("window", [3, 20])
def test_passage_removal_matches_brute_force(spark, window):
    passage = random_text(1, 70)
    texts = [
        f"{random_text(n, n % 30)}\n{apply_random_edits(passage, n, n % 4)}  {random_text(-n, 9)}"
        for n in range(60)
    ]
    texts += [random_text(n, 300, vocabulary=2) for n in range(20)] + [passage] * 30
    texts += [
        "a " * 90,
        "a b " * 50,
        "a b c " * 7,
        random_text(1, 19),
        random_text(1, 20),
        passage.upper(),
    ]
    rows = list(zip(random.Random(0).sample(range(-50, 1 << 40), len(texts)), texts))
    actual = {
        row.doc_id: (
            row.n_words,
            row.n_removed,
            split_words(row.text),
            {pos for start, end in row.removed for pos in range(start, end)},
        )
        for row in remove_repeated_passages(documents(spark, rows), window).collect()
    }
    assert actual == brute_force(rows, window)


def test_preserves_whitespace_outside_removed_spans(spark):
    docs = documents(spark, [(1, "a b c"), (2, " x\n\na  b c\ny\tz a b c ")])
    actual = remove_repeated_passages(docs, 3).orderBy("doc_id").collect()
    assert [row.text for row in actual] == ["a b c", " x\n\ny\tz "]


def test_handles_edge_case_rows(spark):
    suffix = " ".join(LONG_TEXT.split()[-25:])
    rows = [
        *EDGE_CASE_ROWS,
        (9010, suffix),
        (9011, random_text(97, 40)),
        (9011, random_text(97, 40)),
    ]
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    modified = sorted(
        (row.doc_id, row.n_removed, row.text) for row in actual if row.n_removed
    )
    assert modified == [(9010, 25, ""), (9011, 40, ""), (9011, 40, "")]
    unchanged = Counter((row.doc_id, row.text) for row in actual if not row.n_removed)
    assert unchanged == Counter((row[0], row[1] or "") for row in EDGE_CASE_ROWS)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
