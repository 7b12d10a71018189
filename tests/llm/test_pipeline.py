from collections import Counter

import pytest

import corpus_pipeline
from ratewright.llm.tokenizer import Tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, apply_random_edits, random_text
from tests.llm.test_training_shards import decode_shard_texts

BENCHMARK_TEXT = random_text(500, 30)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_each_stage_produces_expected_output_with_edge_case_rows(spark, folder):
    rows_to_drop = [
        (100, "1234 5678 !!!"),
        (101, apply_random_edits(random_text(0, 200), 1, 1)),
        (102, random_text(1, 200)),
        (103, f"{random_text(103, 90)} {apply_random_edits(BENCHMARK_TEXT, 2, 3)}"),
    ]
    clean_rows = [(n, random_text(n, 200), "en", "abc"[n % 3]) for n in range(30)]
    docs = documents(spark, clean_rows + rows_to_drop + EDGE_CASE_ROWS)
    *transform_stages, (_, write_stage) = corpus_pipeline.STAGES
    id_counts = [Counter(row.doc_id for row in docs.collect())]
    for name, stage in transform_stages:
        output_df = stage(spark, docs, str(folder))
        assert output_df.dtypes == docs.dtypes
        output_df.write.parquet(str(folder / name))
        docs = spark.read.parquet(str(folder / name))
        id_counts.append(Counter(row.doc_id for row in docs.collect()))

    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:])
    ]
    assert dropped_ids[:3] == [
        {100, 9001, 9002, 9003, 9004, None},
        {101, 102, 9007},
        {103},
    ]
    assert id_counts[4][0] == 3 and set(id_counts[4]) <= set(id_counts[3])
    write_stage(spark, docs, str(folder), output_dir=str(folder / "shards"))
    written_texts = Counter(decode_shard_texts(folder / "shards", Tokenizer.load()))
    assert written_texts == Counter(row.text for row in docs.collect() if row.text)


@pytest.mark.parametrize(
    "rows, kept", [([], set()), ([(2, "a text"), (1, "A text")], {1})]
)
def test_pipeline_runs_end_to_end(spark, folder, rows, kept):
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    index = corpus_pipeline.run(spark, str(folder)).collect()
    assert {doc_id for row in index for doc_id in row.doc_ids} == kept
