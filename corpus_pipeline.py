"""Pipeline that converts raw documents into token shards in training order.

Each stage consumes the previous stage's output, processes texts without truncation, and returns an
empty result for empty input. Every stage but the last preserves all input columns, regardless of
their names. Run with `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratewright.llm.decontamination import decontaminate
from ratewright.llm.language import filter_identified_languages, learn_profiles
from ratewright.llm.mixing import cycled_weights, plan_mix
from ratewright.llm.near_duplicates import drop_near_duplicates
from ratewright.llm.queries import SOURCE_WEIGHTS, read_table
from ratewright.llm.runtime import materialize_and_cleanup
from ratewright.llm.tokenizer import Tokenizer
from ratewright.llm.training_shards import write_training_shards
from ratewright.session import build_session
from ratewright.sources.folders import scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages.

    Null and empty texts are dropped. Rows with a null `lang` are excluded from training but still
    classified, so an unlabelled corpus yields no rows. Duplicate rows are all kept or all dropped.
    """
    return filter_identified_languages(docs, learn_profiles(docs))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles.

    Each cluster keeps one row with the smallest id, even if that row is duplicated. Rows with a
    null id or no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, allowing a word edit rate of up to 20%.

    Null and empty texts are kept and ids may be null. Duplicate rows are all kept or all dropped.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to reach each source's target share of the word count.

    Null counts as a separate source, null and empty texts have zero words, and ids may be null.
    Each row is sampled at most three times, and duplicate rows are sampled equally often.
    """
    return plan_mix(docs, cycled_weights(docs, SOURCE_WEIGHTS)).documents()


def write_token_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the token shards, by default to a scratch directory, and return the shard index.

    Null and empty texts add no tokens, ids may be null, and duplicate rows are all written.
    """
    shard_dir = output_dir or scratch_folder(spark, "shards")
    return write_training_shards(docs, shard_dir, Tokenizer.load())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", drop_contaminated_documents),
    ("source_mix", mix_sources),
    ("token_shards", write_token_shards),
]


def run(
    spark: SparkSession, sf_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on `documents`, with intermediates in Parquet, and return the shard index."""
    shard_dir = output_dir or scratch_folder(spark, "shards")
    *transform_stages, (_, write_stage) = STAGES
    with scratch_scope(spark):
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in transform_stages:
            docs = materialize_and_cleanup(spark, partial(stage, spark, docs, sf_dir))
        return write_stage(spark, docs, sf_dir, output_dir=shard_dir)


def main() -> None:
    """Run the pipeline on the directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new or empty folder for the shards")
    args = parser.parse_args()
    index_df = run(build_session(), args.data_dir, output_dir=args.output_dir)
    print(f"wrote {index_df.count()} sequences to {args.output_dir}")


if __name__ == "__main__":
    main()
