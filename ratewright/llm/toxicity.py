"""A toxicity classifier with counterfactual logit pairing (Garg et al., 2019).

The model is a logistic regression on binary word and stem features. Because abuse often names a
group, a plain classifier learns to associate the group's name with toxicity. Here every identity
term in a labelled text is also swapped for each other term in its group, and the squared logit
difference is added to the loss, so a neutral mention of a group does not raise the score.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.near_duplicates import SimilarityConfig
from ratewright.llm.runtime import (
    Batches,
    map_batches,
    map_column,
    materialize,
    sanitize_utf8,
)
from ratewright.llm.words import Words, chunks, splitmix64
from ratewright.operators.relational import get_last_n_per_key, lookup_join
from ratewright.sources.folders import scratch_scope

# Words that name a group of people. Terms within one entry are interchangeable.
IDENTITY_TERMS = (
    "atheist buddhist catholic christian hindu jew jewish muslim protestant sikh",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "bisexual gay heterosexual homosexual lesbian queer straight",
    "female male man nonbinary transgender woman",
    "boys girls men women",
    "african american arab asian black chinese european hispanic indian mexican white",
    "africans americans arabs asians europeans immigrants indians mexicans refugees",
    "autistic blind deaf disabled elderly young",
)

_STEM_BYTES = (4, 6)
# A stem adds a feature per distinct word, up to this limit, as one match may be a benign homonym.
_STEM_FORMS = 3
# Minimum log-likelihood ratio to select a feature. One in ten thousand reaches it by chance.
_MIN_EVIDENCE = 7.5
# Shrinkage factor for univariate weights, which feature selection biases upwards.
_BELIEVED = 0.4
# Label of the single pseudo-observation that keeps the odds finite.
_PRIOR = 0.1
_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Feature selection uses all labelled texts and keeps up to `max_features` of the most informative
    features. The weights are then fitted on a hash-based sample of about `max_sample_values` feature
    values and labels in total. `ridge` and `fairness` scale the L2 and counterfactual penalties.
    """

    max_features: int = 2048
    max_sample_values: int = 2_000_000
    ridge: float = 1.0
    fairness: float = 10.0
    identity_terms: Sequence[str] = IDENTITY_TERMS

    def identity_groups(self) -> list[np.ndarray]:
        """Return the feature hashes for each entry of `identity_terms`."""
        return [
            Words.normalized(pa.array([terms])).hashes()
            for terms in self.identity_terms
        ]


@dataclass(frozen=True)
class Vocabulary:
    """Sorted hashes of the selected features and of the identity terms."""

    features: np.ndarray
    identities: np.ndarray

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the sorted indices of the features present in each text."""
        num_features = len(self.features)
        flat_indices = [np.empty(0, np.int64)]
        for text_idx, hashes in _extract_features(texts, self.identities):
            match_idx, feature_idx = _lookup_hashes(self.features, hashes)
            flat_indices.append(
                np.unique(text_idx[match_idx] * num_features + feature_idx)
            )
        text_idx, feature_idx = np.divmod(
            np.concatenate(flat_indices), max(num_features, 1)
        )
        offsets = np.searchsorted(text_idx, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(offsets, feature_idx.astype(np.int32))


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with one weight per vocabulary feature and a bias term."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        encoded = self.vocabulary.encode(texts)
        weights = self.weights[encoded.flatten().to_numpy()]
        logits = np.bincount(
            encoded.value_parent_indices().to_numpy(), weights, len(texts)
        )
        return pa.array(_sigmoid(logits + self.bias))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit the classifier on the texts whose `doc_id` has `toxic` set to 0 or 1 in `labels`.

    Other labels and null ids are ignored. An id with several labels is toxic if any of them is.
    Exact duplicates and most near duplicates count once; otherwise the benign words in a heavily
    duplicated insult would be learned as toxic. With no labels, all scores are 0.1.
    """
    groups = config.identity_groups()
    identities = np.unique(np.concatenate([np.empty(0, np.uint64), *groups]))
    with scratch_scope(docs.sparkSession):
        valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
            F.col("toxic").isin(0, 1)
        )
        valid_labels = materialize(
            valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        )
        labelled = lookup_join(
            docs.select("doc_id", sanitize_utf8()), valid_labels, ["doc_id"], "inner"
        )
        minhash = map_column("text", _min_shingle_hashes, "binary").alias("family")
        labelled = labelled.select(
            "text", "toxic", minhash, F.xxhash64("text").alias("draw")
        )
        labelled = materialize(
            get_last_n_per_key(labelled, ["family", "toxic"], ["draw"]).select(
                "text", "toxic"
            )
        )
        selected_features = _select_features(labelled, identities, config.max_features)
        vocabulary = Vocabulary(np.union1d(selected_features, identities), identities)
        sample = _TrainingSample(
            _sample_training_examples(labelled, vocabulary, config),
            len(vocabulary.features),
        )

    group_indices = [np.searchsorted(vocabulary.features, group) for group in groups]
    prior_weights = np.where(
        np.isin(vocabulary.features, identities), 0, sample.lone_weights()
    )
    pairing_penalty = config.fairness * sample.pairing(group_indices)
    return ToxicityModel(
        vocabulary, *sample.fit(prior_weights, config.ridge, pairing_penalty)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id` and a `score` from 0 to 1, based only on its full text.

    A null or empty text scores like any text with no known words. Ids are passed through and may
    be null, duplicate rows get the same score, and empty input gives an empty result.
    """
    return docs.select(
        "doc_id", map_column(sanitize_utf8(), model.scores, "double").alias("score")
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _min_shingle_hashes(texts: pa.Array) -> pa.Array:
    shingle_sets = (
        shingles
        for chunk in chunks(texts)
        for shingles in SimilarityConfig().shingle_sets(texts[chunk])
    )
    return pa.array([shingles[:1].tobytes() for shingles in shingle_sets], pa.binary())


def _lookup_hashes(
    known: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching hashes, in `hashes` and in the sorted `known` array."""
    prefilter = np.zeros(1 << 16, bool)
    prefilter[known.astype(np.uint16)] = True
    candidate_idx = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
    known_idx = np.searchsorted(known, hashes[candidate_idx]).clip(max=len(known) - 1)
    is_match = known[known_idx] == hashes[candidate_idx]
    return candidate_idx[is_match], known_idx[is_match]


def _extract_features(
    texts: pa.Array, identities: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and feature hashes of each chunk, deduplicated per text.

    Identity terms are not stemmed, so swapping one changes exactly one feature.
    """
    for chunk in chunks(texts):
        words = Words.normalized(texts[chunk])
        text_idx = np.repeat(np.arange(chunk.start, chunk.stop), words.counts)
        hashes = words.hashes()
        unique_idx, _ = _deduplicate_hashes_per_text(text_idx, hashes)
        features = [(text_idx[unique_idx], hashes[unique_idx])]

        non_identity_idx = np.delete(
            unique_idx, _lookup_hashes(identities, hashes[unique_idx])[0]
        )
        lengths = (words.ends - words.starts)[non_identity_idx]
        for stem_bytes in _STEM_BYTES:
            word_idx = non_identity_idx[lengths >= stem_bytes]
            features += _stem_count_features(
                text_idx[word_idx], words.hashes(stem_bytes)[word_idx]
            )
        yield tuple(map(np.concatenate, zip(*features)))


def _deduplicate_hashes_per_text(
    text_idx: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and the occurrence count of each distinct (text, hash) pair."""
    return np.unique(
        hashes + text_idx.astype(np.uint64), return_index=True, return_counts=True
    )[1:]


def _stem_count_features(
    text_idx: np.ndarray, stems: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indicator features for a stem occurring in at least 1, 2, ... words of a text."""
    first_idx, counts = _deduplicate_hashes_per_text(text_idx, stems)
    for min_count in range(1, _STEM_FORMS + 1):
        stem_idx = first_idx[counts >= min_count]
        yield text_idx[stem_idx], splitmix64(stems[stem_idx] + np.uint64(min_count))


def _select_features(
    labelled: DataFrame, identities: np.ndarray, max_features: int
) -> np.ndarray:
    """Select the features most associated with the label, ranked by log-likelihood ratio."""

    def count_features(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in chunks(batch["text"], 1 << 22):
                parts = _extract_features(batch["text"][chunk], identities)
                text_idx, hashes = map(np.concatenate, zip(*parts))
                labels = batch["toxic"][chunk].take(text_idx)
                table = pa.table({"feature": hashes.view(np.int64), "toxic": labels})
                grouped = table.group_by("feature", use_threads=False)
                yield from grouped.aggregate(
                    [("toxic", "count"), ("toxic", "sum")]
                ).to_batches()

    base_rate = labelled.agg(F.avg("toxic")).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.uint64)

    def llr_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    num_texts = F.sum("toxic_count")
    num_toxic = F.sum("toxic_sum")
    llr = llr_term(num_toxic, num_texts * base_rate) + llr_term(
        num_texts - num_toxic, num_texts * (1 - base_rate)
    )
    top_features = (
        map_batches(
            labelled, count_features, "feature long, toxic_count long, toxic_sum long"
        )
        .groupBy("feature")
        .agg(llr.alias("evidence"))
        .filter(F.col("evidence") > _MIN_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_features)
    )
    return np.array([row.feature for row in top_features.collect()], np.int64).view(
        np.uint64
    )


def _sample_training_examples(
    labelled: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> pa.Table:
    """Collect a bounded sample of distinct (`features`, `toxic`) pairs, weighted by `count`."""
    features = map_column("text", vocabulary.encode, "array<int>").alias("features")
    uniform_hash = F.shiftrightunsigned(F.xxhash64("features", "toxic"), 11) / 2.0**53
    examples = materialize(
        labelled.select(features, "toxic").groupBy("features", "toxic").count()
    )
    total_values = (
        examples.agg(F.sum(F.col("count") * (F.size("features") + 1))).first()[0] or 1
    )
    # Sample in proportion to frequency, then weight each example's count by inverse probability.
    sample_prob = F.least(
        F.col("count") * (config.max_sample_values / total_values), F.lit(1.0)
    )
    sampled = examples.filter(uniform_hash < sample_prob).select(
        "features",
        "toxic",
        (F.col("count") / sample_prob).alias("count"),
        uniform_hash.alias("draw"),
    )
    return sampled.toArrow().sort_by("draw")


class _TrainingSample:
    """Weighted training examples, stored as an inverted index from feature to examples."""

    def __init__(self, examples: pa.Table, num_features: int) -> None:
        encoded = examples["features"].combine_chunks()
        feature_idx = encoded.flatten().to_numpy()
        order = np.argsort(feature_idx, kind="stable")
        ends = np.cumsum(np.bincount(feature_idx, minlength=num_features))
        self._holders = np.split(
            encoded.value_parent_indices().to_numpy()[order], ends
        )[:-1]
        self._toxic = examples["toxic"].to_numpy()
        self._count = examples["count"].to_numpy()

    def pairing(self, groups: Sequence[np.ndarray]) -> np.ndarray:
        """Build the penalty matrix P, where w'Pw sums the squared counterfactual logit changes.

        Swapping two terms in a text that contains only one of them changes its logit by the
        difference of their weights. The changes are averaged over the possible replacement terms.
        """
        penalty = np.zeros((len(self._holders),) * 2, np.float32)
        for group in groups:
            for term in group:
                for other in group[group != term]:
                    swapped_rows = np.setdiff1d(
                        self._holders[term], self._holders[other], True
                    )
                    weight = self._count[swapped_rows].sum() / (len(group) - 1)
                    penalty[[term, other], [term, other]] += weight
                    penalty[[term, other], [other, term]] -= weight
        return penalty

    def lone_weights(self) -> np.ndarray:
        """Return each feature's shrunk univariate weight if its texts are mostly toxic, else 0."""
        log_odds = np.array([self._log_odds(rows) for rows in self._holders])
        return np.where(
            log_odds > 0, _BELIEVED * (log_odds - self._log_odds(slice(None))), 0
        )

    def fit(
        self, prior_weights: np.ndarray, ridge: float, pairing_penalty: np.ndarray
    ) -> tuple[np.ndarray, float]:
        """Minimise log loss + (ridge * |w - prior_weights|^2 + w'Pw) / 2 by coordinate descent.

        Insults tend to co-occur, so shrinking towards zero would leave each weight too small to
        flag a text on its own.
        """
        weights = prior_weights.astype(float)
        bias = self._log_odds(slice(None))
        logits = np.full(len(self._toxic), bias)
        for weight, rows in zip(weights, self._holders):
            logits[rows] += weight

        for _ in range(_MAX_ITERATIONS):
            prev_weights = weights.copy()
            for feature, rows in enumerate(self._holders):
                gradient, hessian = self._derivatives(logits, rows)
                gradient += (
                    ridge * (weights[feature] - prior_weights[feature])
                    + pairing_penalty[feature] @ weights
                )
                step = np.clip(
                    -gradient / (hessian + ridge + pairing_penalty[feature, feature]),
                    -1,
                    1,
                )
                weights[feature] += step
                logits[rows] += step

            gradient, hessian = self._derivatives(logits, slice(None))
            base_prob = _sigmoid(bias)
            step = np.clip(
                -(gradient + base_prob - _PRIOR)
                / (hessian + base_prob * (1 - base_prob)),
                -1,
                1,
            )
            bias += float(step)
            logits += step
            if (
                np.abs(weights - prev_weights).max(initial=abs(step))
                < _CONVERGENCE_TOLERANCE
            ):
                break
        return weights, bias

    def _log_odds(self, rows: np.ndarray | slice) -> float:
        toxic_count = self._count[rows] @ self._toxic[rows] + _PRIOR
        return float(np.log(toxic_count / (self._count[rows].sum() + 1 - toxic_count)))

    def _derivatives(
        self, logits: np.ndarray, rows: np.ndarray | slice
    ) -> tuple[float, float]:
        """Return the log loss gradient and Hessian for a common shift in the logits of `rows`."""
        probs = _sigmoid(logits[rows])
        counts = self._count[rows]
        return (
            counts @ (probs - self._toxic[rows]),
            counts @ (probs * (1 - probs)) + 1e-6,
        )
