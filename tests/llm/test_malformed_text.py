"""Tests for text containing invalid UTF-8. The corrupt bytes and the password are synthetic."""

import pytest
from pyspark.sql import functions as F

from ratewright.llm.decontamination import decontaminate
from ratewright.llm.language import (
    identify_languages,
    filter_identified_languages,
    learn_profiles,
)
from ratewright.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from ratewright.llm.tokenizer import Tokenizer
from ratewright.llm.toxicity import score_toxicity, train_toxicity

MALFORMED_TEXTS = [
    b"the cat\xffsleeps on the warm stove \xe2\x82",
    b"der Hund \xfe wartet passwd=abcdefgh",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(0, MALFORMED_TEXTS[0], "en"), (1, MALFORMED_TEXTS[1], "de")]
    raw_df = spark.createDataFrame(
        rows, "doc_id long, text binary, lang string"
    ).coalesce(1)
    return raw_df.withColumn("text", F.col("text").cast("string"))


def test_language_identification_handles_invalid_utf8(docs):
    profiles = learn_profiles(docs)
    assert [row.lang_pred for row in identify_languages(docs, profiles).collect()] == [
        "en",
        "de",
    ]
    assert filter_identified_languages(docs, profiles).count() == 2


def test_decontaminate_drops_match_and_preserves_clean_text_bytes(spark, docs):
    benchmark_df = spark.createDataFrame(
        [(1, "cat sleeps on the warm stove")], ["item_id", "text"]
    )
    clean_df = decontaminate(docs, benchmark_df).select(F.col("text").cast("binary"))
    assert [row.text for row in clean_df.collect()] == [MALFORMED_TEXTS[1]]


def test_secret_offsets_count_invalid_byte_as_one_code_point(docs):
    scanner = SecretScanner(Tokenizer.load())
    actual = find_secrets(docs, scanner).collect()
    assert [list(map(tuple, row.secrets)) for row in actual] == [
        [],
        [("assign", 18, 33)],
    ]
    assert (
        redact_secrets(docs, scanner, "#").collect()[1].text
        == "der Hund \ufffd wartet passwd=#"
    )


def test_toxicity_training_and_scoring_handle_invalid_utf8(spark, docs):
    model = train_toxicity(
        docs, spark.createDataFrame([(0, 0), (1, 1)], ["doc_id", "toxic"])
    )
    assert [0 < row.score < 1 for row in score_toxicity(docs, model).collect()] == [
        True,
        True,
    ]
