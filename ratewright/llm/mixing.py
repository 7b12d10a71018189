"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only the DataFrame API.

Each source's target is filled with full epochs followed by a partial one. For the partial epoch,
each document draws an exponential key scaled by its quality, and documents are selected in key
order until their cumulative size reaches the remaining target. The selection is stored as one
cutoff key per source, so building the mix does not shuffle the texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.llm.ordering import with_global_rank, with_running_total
from ratewright.llm.runtime import with_row_struct, materialize, materialize_and_cleanup
from ratewright.llm.words import WORD_PATTERN
from ratewright.operators.relational import lookup_join

_MIN_QUALITY = 1e-9


def word_count() -> Column:
    """Return the number of words in `text`, or 0 if it is null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def prose_quality() -> Column:
    """Return a weight of at most 1 that falls as `text` has a higher digit and symbol ratio."""
    symbol_ratio = F.try_divide(
        F.regexp_count("text", F.lit(r"[!-@\[-`{-~]")), F.length("text")
    )
    return F.pow(1 - symbol_ratio, 4)


def cycled_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each `source` a `weight` from `cycle`, round-robin in code point order, nulls last."""
    sources = materialize(
        docs.select("source", F.col("source").isNull().alias("last")).distinct()
    )
    weight = F.lit([float(weight) for weight in cycle])[
        (F.col("rank") % len(cycle)).cast("int")
    ]
    return with_global_rank(sources, ["last", "source"]).select(
        "source", weight.alias("weight")
    )


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan that sets how many copies of each document to emit. Built by `plan_mix`."""

    docs: DataFrame
    key: Column
    measured: DataFrame
    quotas: DataFrame

    def report(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target`, words `taken` and `copies` per row."""
        return lookup_join(self.measured, self.quotas, ["origin"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("size") * _num_copies()).alias("taken"),
            _num_copies().alias("copies"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset, with each row repeated as many times as it is sampled."""
        keyed = with_row_struct(self.docs, origin=_source_join_key(), key=self.key)
        repeats = F.explode(F.array_repeat(F.lit(0), _num_copies().cast("int")))
        return (
            lookup_join(keyed, self.quotas, ["origin"])
            .select("row", repeats)
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Allocate `budget_fraction` of the corpus word count to sources by `weights (source, weight)`.

    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed
    by weight. Documents are never split, so a source misses its target by at most half a document.
    The partial epoch favours documents with higher `quality` (default: `prose_quality`).

    A null source is treated like any other. Sources without a positive, finite weight get no
    budget. Null or empty texts have size 0, long texts are not truncated, and ids may be null. Rows
    with null or non-positive quality are sampled last. Duplicate rows all count and are sampled
    together, as if they were one long document. Empty input gives empty output.
    """
    key = _sampling_key(prose_quality() if quality is None else quality, seed)
    stat_cols = (
        _source_join_key().alias("origin"),
        word_count().alias("size"),
        key.alias("key"),
    )
    doc_stats = materialize(docs.select("doc_id", *stat_cols))

    def compute_quotas() -> DataFrame:
        sources = materialize(_join_source_weights(doc_stats, weights))
        return _with_cutoffs(
            materialize(_with_targets(sources, budget_fraction, max_epochs)), doc_stats
        )

    return MixPlan(
        docs, key, doc_stats, materialize_and_cleanup(docs.sparkSession, compute_quotas)
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return F.struct("source")


def _num_copies() -> Column:
    return F.col("epochs") + F.when(F.col("key") <= F.col("cutoff"), 1).otherwise(0)


def _sampling_key(quality: Column, seed: int) -> Column:
    hash_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12)
    weight = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_MIN_QUALITY)
    )
    return -F.log((hash_bits + 0.5) / 2.0**52) / weight


def _join_source_weights(doc_stats: DataFrame, weights: DataFrame) -> DataFrame:
    valid_weights = weights.filter(F.col("weight") < math.inf)
    source_weights = valid_weights.groupBy(_source_join_key().alias("origin")).agg(
        F.max("weight").alias("weight")
    )
    source_sizes = doc_stats.groupBy("origin").agg(F.sum("size").alias("source_size"))
    joined = source_sizes.join(source_weights, "origin", "left")
    return joined.withColumn("weight", F.greatest("weight", F.lit(0.0)))


def _with_targets(
    sources: DataFrame, budget_fraction: float, max_epochs: int
) -> DataFrame:
    """Water-fill targets: raise words per unit weight until uncapped sources use up the budget."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap = (size * max_epochs).cast("double")
    level = 0.0
    while True:
        is_capped = weight * level > cap
        remaining = F.sum(size) * budget_fraction - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            break
        level = next_level
    target = F.least(weight * level, cap)
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return sources.select(
        "origin", size, target.alias("target"), epochs.alias("epochs")
    )


def _with_cutoffs(targets: DataFrame, doc_stats: DataFrame) -> DataFrame:
    key_sizes = doc_stats.groupBy("origin", "key").agg(F.sum("size").alias("size"))
    remaining = F.col("target") - F.col("epochs") * F.col("source_size")
    cutoffs = (
        lookup_join(
            with_running_total(key_sizes, "size", ["key"], by=["origin"]),
            targets,
            ["origin"],
        )
        .filter(F.col("before") + F.col("size") / 2 < remaining)
        .groupBy("origin")
        .agg(F.max("key").alias("cutoff"))
    )
    return targets.join(cutoffs, "origin", "left")
