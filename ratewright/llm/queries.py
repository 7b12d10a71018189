"""Predefined corpus jobs over a directory of Parquet tables.

The tables are `documents (doc_id, text, lang, source)`, `benchmark (item_id, text)`,
`labels (doc_id, toxic)` and `embeddings (vec_id, embedding)`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewright.llm import mixing, vector_search
from ratewright.llm.decontamination import detect_contamination
from ratewright.llm.language import identify_languages, learn_profiles
from ratewright.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from ratewright.llm.repeated_passages import remove_repeated_passages
from ratewright.llm.secret_scan import PATTERN_KINDS, SecretScanner, find_secrets
from ratewright.llm.sharding import HashRing, assign_shards
from ratewright.llm.tokenizer import Tokenizer
from ratewright.llm.toxicity import score_toxicity, train_toxicity
from ratewright.llm.training_shards import write_training_shards
from ratewright.sources.folders import scratch_folder

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether a row is in the 25% holdout split. Rows with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find benchmark items in each document, allowing edits to up to 20% of an item's words."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return detect_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("matches").alias("n_items"),
        F.col("matches.item_id").alias("item_ids"),
        F.array_min("matches.edits").alias("least_edits"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantized inner product."""
    vectors = vector_search.quantize(
        read_table(spark, data_dir, "embeddings"), scale=64
    )
    return vector_search.top_k(vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a word-bigram Jaccard similarity of at least 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs, SimilarityConfig(shingle_words=2))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards whose row counts differ by at most one."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8).alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    return assign_shards(records, HashRing(shards=24), tie_break="text_crc32").select(
        *records.columns,
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 20-word spans and return each document's word counts and checksum."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=20
    )
    normalized = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2(normalized, 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled per document, with source weights cycling through 5, 2 and 1."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.cycled_weights(docs, SOURCE_WEIGHTS)).report()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(docs, learn_profiles(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model fitted on the training split's labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scores = score_toxicity(docs, train_toxicity(docs, labels.filter(~held_out())))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out().alias("held_out"), "score", predicted)


def training_order(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as shuffled token shards, and list the sequences in them."""
    docs = read_table(spark, data_dir, "documents")
    shard_dir = output_dir or scratch_folder(spark, "shards")
    return write_training_shards(docs, shard_dir, Tokenizer.load(tokenizer_file))


def secret_findings(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(texts, ",")

    scanner = SecretScanner(Tokenizer.load(tokenizer_file))
    return find_secrets(read_table(spark, data_dir, "documents"), scanner).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )
