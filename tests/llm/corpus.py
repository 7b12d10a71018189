"""Synthetic corpus builders and edge-case rows shared by the LLM tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = """row rank key size score digest group node matches variant origin before tokens content
    point shard slot target found secrets toxic _id _part""".split()


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_edits):
        words[pos] = f"x{seed}y{pos}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


LONG_TEXT = random_text(99, 200_000)

EDGE_CASE_ROWS = [
    (9001, None, None, None),
    (9002, "", "en", "a"),
    (9003, " \t\r\n\v\f", "en", None),
    (9004, "Ünï cödé 😀 \x00 字", None, "é"),
    (9005, LONG_TEXT, "en", "b"),
    (9006, "z" * 100_000, "en", "b"),
    (9007, random_text(97, 40), "en", "a"),
    (9007, random_text(97, 40), "en", "a"),
    (9007, random_text(96, 40), "en", "a"),
    (None, random_text(97, 40), "en", "a"),
    (None, None, None, None),
    (-5, "one", "en", "a"),
]


def documents(spark, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang, source]) rows and add CONFLICTING_COLUMNS."""
    full_rows = [(*row, "en", "a")[:4] if len(row) == 2 else row for row in rows]
    return spark.createDataFrame(full_rows, SCHEMA).withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS}
    )
