import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm.words import RollingHasher, Words, chunks
from tests.llm.corpus import split_words

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("ab\x00é😀 \t\n\x0b\x1c ", max_size=40), max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.split(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    hashes = words.hashes().tolist()
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


@given(TEXTS_STRATEGY, st.integers(1, 12))
@settings(deadline=None)
def test_prefix_hashes_match_iff_prefixes_are_equal(texts, prefix_bytes):
    expected = [
        word.encode()[:prefix_bytes] for text in texts for word in split_words(text)
    ]
    hashes = Words.split(pa.array(texts, pa.string())).hashes(prefix_bytes).tolist()
    assert len(set(zip(expected, hashes))) == len(set(expected)) == len(set(hashes))


def test_normalized_words_ignore_case_and_punctuation():
    left, right = (
        Words.normalized(pa.array([t])) for t in ("“Ça va,” 東京!", "ça\nVA 東 京")
    )
    assert (
        left.counts.tolist() == [4]
        and left.hashes().tolist() == right.hashes().tolist()
    )


def test_ngram_hashes_depend_on_content_and_order():
    hasher = RollingHasher(Words.split(pa.array(["a b c a b a"])).hashes())
    _, counts = np.unique(hasher.sliding(2), return_counts=True)
    assert sorted(counts) == [1, 1, 1, 2] and len(hasher.sliding(7)) == 0


def test_chunks_cover_all_texts_once():
    texts = pa.array(["aaaa", None, "b" * 30, "", "cc"])
    assert list(chunks(texts, 10)) == [slice(0, 3), slice(3, 5)]
    assert list(chunks(texts[:0])) == []
