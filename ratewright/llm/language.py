"""Language identification using ranked n-gram profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length 1 to 3, including word boundaries.
Each text is assigned the language whose profile has the smallest out-of-place distance.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewright.llm.runtime import (
    Batches,
    map_batches,
    map_column,
    shuffle_partitions,
    sanitize_utf8,
)
from ratewright.llm.words import chunks

UNDETERMINED = "und"

_MAX_LANGUAGES = 256
_CODE_POINT_BITS = 21
_SPACE_CODE_POINT = ord(" ")
# Sentinel that no real n-gram encodes to. It holds a language's total count, so it ranks first.
_ANY_NGRAM = 0


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted n-gram vocabulary with per-language ranks. A missing n-gram has rank `size`.

    A text is represented by its `text_size` most frequent n-grams. `coverage` is the fraction of a
    language's n-gram occurrences in its profile: high for alphabets, much lower for Chinese.
    """

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    coverage: dict[str, float]
    size: int
    text_size: int

    def identify(self, text: str | None) -> tuple[str, float]:
        """Return the nearest language and its score, `1 - distance / maximum possible distance`."""
        ngrams, counts = count_ngrams(text or "")
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        if len(ngrams) > self.text_size:
            is_frequent = (
                counts >= np.partition(counts, -self.text_size)[-self.text_size]
            )
            ngrams = ngrams[is_frequent]
            counts = counts[is_frequent]
        top_idx = np.lexsort((ngrams, -counts))[: self.text_size]
        # N-grams with equal counts share a rank. In a short text nearly all of them are tied.
        text_ranks = np.searchsorted(-counts[top_idx], -counts[top_idx])[:, None]

        vocab_idx = np.searchsorted(self.grams, ngrams[top_idx]).clip(
            max=len(self.grams) - 1
        )
        ranks = self.ranks[vocab_idx]
        in_profile = (self.grams[vocab_idx] == ngrams[top_idx])[:, None] & (
            ranks < self.size
        )
        distances = np.where(in_profile, np.abs(ranks - text_ranks), self.size).sum(
            axis=0
        )
        nearest = distances.argmin()
        return self.languages[nearest], float(
            1 - distances[nearest] / (len(top_idx) * self.size)
        )

    def fit(self, text: str | None) -> float:
        """Return the score divided by the language's coverage, for comparison across scripts."""
        language, score = self.identify(text)
        return score / self.coverage.get(language, 1.0)


def learn_profiles(
    docs: DataFrame, size: int = 1000, text_size: int = 300
) -> LanguageProfiles:
    """Train profiles of `size` n-grams on the full `text` of every row with a non-null `lang`.

    Duplicate rows are all counted, and texts with no letters are ignored. At most 256 languages
    are supported, which bounds the model size.
    """
    if not 0 < text_size <= size:
        raise ValueError("text_size must be positive and at most size")
    labelled = docs.dropna(subset=["lang", "text"]).select("lang", sanitize_utf8())
    counts = (
        map_batches(
            labelled, _count_ngrams_by_language, "lang string, gram long, count long"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    top_ngrams = (
        _top_ngrams_per_language(counts, size + 1)
        .limit(_MAX_LANGUAGES * (size + 1) + 1)
        .toArrow()
    )
    lang, ngram, count, rank = (values.to_numpy() for values in top_ngrams.columns)
    languages, lang_idx = np.unique(lang, return_inverse=True)
    if len(languages) > _MAX_LANGUAGES:
        raise ValueError(f"more than {_MAX_LANGUAGES} values of lang")

    is_ngram = ngram != _ANY_NGRAM
    ngrams, ngram_idx = np.unique(ngram[is_ngram], return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), size, np.min_scalar_type(size))
    ranks[ngram_idx, lang_idx[is_ngram]] = rank[is_ngram] - 2
    ratios = np.bincount(lang_idx, count * is_ngram) / np.bincount(
        lang_idx, count * ~is_ngram
    )
    coverage = dict(zip(languages, ratios.tolist()))
    return LanguageProfiles(
        languages.tolist(), ngrams, ranks, coverage, size, text_size
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` in [0, 1] per row, based only on its full text.

    A text that is null or has no letters gets `und` with score 0, as does every text if `profiles`
    is empty. Ties go to the language that sorts first. Ids are passed through and may be null.
    Duplicate rows get the same prediction, and empty input gives empty output.
    """

    def predict(texts: pa.Array) -> pa.Array:
        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        return pa.array(
            [profiles.identify(text.as_py()) for text in texts], result_type
        )

    prediction = map_column(
        sanitize_utf8(), predict, "struct<lang_pred: string, score: double>"
    )
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def filter_identified_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_fit: float = 0.4
) -> DataFrame:
    """Return the rows whose `LanguageProfiles.fit` is above `min_fit`.

    Drops nulls, texts with no letters, texts in an unseen script and random strings. An unseen
    language spelled much like a trained one may be a false positive.
    """

    def exceeds_min_fit(texts: pa.Array) -> pa.Array:
        return pa.array(
            [profiles.fit(text.as_py()) > min_fit for text in texts], pa.bool_()
        )

    return docs.filter(map_column(sanitize_utf8(), exceeds_min_fit, "boolean"))


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams, encoded as bit-packed code points, and their counts."""
    codes = _letter_codes()[
        np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.int32)
    ]
    is_space = codes == _SPACE_CODE_POINT
    codes = codes[np.r_[True, ~(is_space[1:] & is_space[:-1])]].astype(np.int64)
    is_letter = codes != _SPACE_CODE_POINT
    bigrams = codes[:-1] << _CODE_POINT_BITS | codes[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | codes[2:]
    counts = pc.value_counts(
        np.concatenate([codes[is_letter], bigrams, trigrams[is_letter[1:-1]]])
    )
    return counts.field("values").to_numpy(), counts.field("counts").to_numpy()


@cache
def _letter_codes() -> np.ndarray:
    """Build a code point lookup table that keeps letters and maps everything else to a space."""
    codes = np.arange(sys.maxunicode + 1, dtype=np.int32)
    return np.where(np.strings.isalpha(codes.view("U1")), codes, _SPACE_CODE_POINT)


def _top_ngrams_per_language(counts: DataFrame, size: int) -> DataFrame:
    """Return the `size` most frequent n-grams per language, with their 1-based rank in `place`.

    Ranks within salted buckets first, so no single task sorts all of a language's n-grams.
    """
    salt = F.pmod(F.xxhash64("gram"), F.lit(shuffle_partitions(counts.sparkSession)))
    for keys in (["lang", salt], ["lang"]):
        rank = F.row_number().over(
            Window.partitionBy(*keys).orderBy(F.desc("count"), "gram")
        )
        counts = counts.withColumn("place", rank).filter(F.col("place") <= size)
    return counts


def _count_ngrams_by_language(batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            partials = [
                count_ngrams(" ".join(texts[chunk].to_pylist()))
                for chunk in chunks(texts)
            ]
            ngrams, counts = map(np.concatenate, zip(*partials))
            ngrams, ngram_idx = np.unique(ngrams, return_inverse=True)
            counts = np.bincount(ngram_idx, counts).astype(np.int64)
            ngrams = np.append(ngrams, _ANY_NGRAM)
            counts = np.append(counts, counts.sum())
            columns = [pa.repeat(language, len(ngrams)), ngrams, counts]
            yield pa.record_batch(columns, ["lang", "gram", "count"]).filter(counts > 0)
