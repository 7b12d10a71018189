"""Tests for the built-in corpus queries against the provided datasets."""

import hashlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

from ratewright.llm import definitions, queries
from ratewright.llm.tokenizer import Tokenizer
from tests.llm.corpus import split_words
from tests.llm.test_secret_scan import reference_spans
from tests.support import assert_rows_equal, group_rows, collect_rows


def read_table(dataset, name):
    return pq.read_table(dataset.folder / f"{name}.parquet").to_pylist()


def join_with_table(result_df, dataset, name="documents"):
    results_by_id = {row["doc_id"]: row for row in collect_rows(result_df)}
    return [row | results_by_id[row["doc_id"]] for row in read_table(dataset, name)]


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.nearest_vectors, definitions.NEAREST_VECTORS_SQL),
        (queries.near_duplicates, definitions.NEAR_DUPLICATES_SQL),
        (queries.deduplicated_passages, definitions.DEDUPLICATED_PASSAGES_SQL),
    ],
    ids=["vectors", "near", "passages"],
)
def test_query_matches_reference_sql(spark, usual, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{usual.path}/{name}.parquet").create_view(name)
        expected = collect_rows(connection.sql(sql).to_arrow_table())
    assert_rows_equal(query(spark, usual.path), expected)


def test_contamination_flags_all_exact_matches_and_few_other_documents(spark, usual):
    items = [
        " ".join(split_words(item["text"])) for item in read_table(usual, "benchmark")
    ]
    confusion_matrix = Counter(
        (
            any(item in " ".join(split_words(row["text"])) for item in items),
            row["contaminated"],
        )
        for row in join_with_table(
            queries.benchmark_contamination(spark, usual.path), usual
        )
    )
    assert (
        not confusion_matrix[True, False]
        and confusion_matrix[False, True] < confusion_matrix[True, True] / 4
    )


def test_shard_row_counts_differ_by_at_most_one(spark, small):
    rows = join_with_table(queries.balanced_shards(spark, small.path), small)
    counts = Counter(row["shard"] for row in rows)
    assert (
        set(counts) == set(range(24))
        and max(counts.values()) - min(counts.values()) <= 1
    )
    assert all(row["size"] == len((row["text"] or "").encode()) + 8 for row in rows)


def test_sampled_source_size_is_within_half_a_document_of_target(spark, usual):
    rows = join_with_table(queries.source_mix(spark, usual.path), usual)
    source_groups = group_rows(rows, "source").values()
    assert sum(group[0]["target"] for group in source_groups) == pytest.approx(
        sum(r["size"] for r in rows)
    )
    for group in source_groups:
        deviation = abs(sum(row["taken"] for row in group) - group[0]["target"])
        assert deviation <= max(row["size"] for row in group) / 2
        assert all(
            row["taken"] <= 3 * row["size"] == 3 * len(split_words(row["text"]))
            for row in group
        )


def test_language_accuracy_on_held_out_documents(spark, usual):
    rows = join_with_table(queries.document_languages(spark, usual.path), usual)
    is_correct = [row["lang"] == row["lang_pred"] for row in rows if row["held_out"]]
    assert (
        0.2 < len(is_correct) / len(rows) < 0.3
        and sum(is_correct) / len(is_correct) > 0.97
    )


def test_toxicity_error_rate_on_held_out_documents(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores_df = queries.toxicity_scores(spark, str(data_dir)).filter("held_out")
    labeled_rows = scores_df.join(
        queries.read_table(spark, str(data_dir), "labels"), "doc_id"
    ).collect()
    confusion_matrix = Counter((row.toxic, row.predicted) for row in labeled_rows)
    assert (
        confusion_matrix[1, 0] + confusion_matrix[0, 1] < 0.1 * confusion_matrix[1, 1]
    )


def test_training_order_preserves_total_token_count(spark, small):
    tokenizer = Tokenizer.load()
    texts = [row["text"] for row in read_table(small, "documents") if row["text"]]
    index = queries.training_order(spark, small.path).collect()
    assert sum(row.n_tokens for row in index) == sum(
        len(tokenizer.encode(t)) + 1 for t in texts
    )


def test_secret_counts_and_digests_match_reference(spark, usual):
    for row in join_with_table(queries.secret_findings(spark, usual.path), usual):
        spans = reference_spans(row["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
