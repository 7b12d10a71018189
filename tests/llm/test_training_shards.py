import json
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm.feistel import Permutation
from ratewright.llm.tokenizer import Tokenizer
from ratewright.llm.training_shards import (
    MANIFEST_FILE,
    read_sequences,
    write_training_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


def decode_shard_texts(folder, tokenizer):
    """Invert the sequence permutation and decode the shards into document texts."""
    manifest = json.loads((folder / MANIFEST_FILE).read_text())
    sequences = np.array(list(read_sequences(str(folder))))
    slots = Permutation(len(sequences), manifest["seed"])(np.arange(len(sequences)))
    stream, padding = np.split(sequences[slots].ravel(), [manifest["tokens"]])
    assert (padding == tokenizer.end_of_text).all()
    *encoded_docs, remainder = np.split(
        stream, np.flatnonzero(stream == tokenizer.end_of_text) + 1
    )
    assert not len(remainder)
    return [tokenizer.decode(tokens[:-1].tolist()) for tokens in encoded_docs]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective(size):
    assert sorted(Permutation(size, seed=-3)(np.arange(size))) == list(range(size))


def test_permutation_is_uncorrelated_with_input_and_depends_on_seed():
    indexes = np.arange(5000)
    permuted_a, permuted_b = (Permutation(5000, seed)(indexes) for seed in (1, 2))
    assert (
        abs(np.corrcoef(indexes, permuted_a)[0, 1]) < 0.05
        and (permuted_a == permuted_b).sum() < 10
    )


@given(st.lists(st.none() | st.text("as'1é字~. \n\t\v  ", max_size=30), max_size=5))
@settings(deadline=None, max_examples=300)
def test_chunked_encoding_matches_full_text_encoding(tokenizer, texts):
    encoded = tokenizer.encode_documents(pa.array(texts, pa.string())).to_pylist()
    expected = [
        [*tokenizer.encode(text or ""), tokenizer.end_of_text] for text in texts
    ]
    assert [
        np.frombuffer(tokens, tokenizer.dtype).tolist() for tokens in encoded
    ] == expected


def test_shards_round_trip_and_reads_resume_from_offset(spark, tmp_path, tokenizer):
    rows = [(n, random_text(n, n % 50 + 1)) for n in range(120)] + [
        (7, "again <|endoftext|>")
    ] * 5
    output_dir = tmp_path / "one"
    rerun_dir = tmp_path / "other"
    docs = documents(spark, rows)
    index_df = write_training_shards(docs, str(output_dir), tokenizer, 32, 50, seed=5)
    index = index_df.orderBy("slot").collect()

    texts = decode_shard_texts(output_dir, tokenizer)
    assert Counter(texts) == Counter(text for _, text in rows)
    assert (
        np.ptp([pos for pos, text in enumerate(texts) if text.startswith("again")]) > 10
    )
    sequences = list(read_sequences(str(output_dir)))
    assert [row.slot for row in index] == list(range(len(sequences)))
    for row in index:
        shard_bytes = (output_dir / f"shard-{row.shard:07d}.bin").read_bytes()
        assert (
            zlib.crc32(shard_bytes[row.byte_offset : row.byte_offset + 64])
            == row.tokens_crc32
        )
        doc_ends = np.flatnonzero(
            sequences[row.slot][: row.n_tokens - 1] == tokenizer.end_of_text
        )
        assert row.doc_offsets == [0, *(doc_ends + 1)]
    assert {doc_id for row in index for doc_id in row.doc_ids} == set(range(120))
    assert np.array_equal(list(read_sequences(str(output_dir), 73)), sequences[73:])

    write_training_shards(
        docs.repartition(3), rerun_dir.as_uri(), tokenizer, 32, 50, seed=5, waves=1
    )
    assert all(
        f.read_bytes() == (rerun_dir / f.name).read_bytes()
        for f in output_dir.glob("*.bin")
    )
    with pytest.raises(FileExistsError):
        write_training_shards(docs, str(output_dir), tokenizer)


def test_handles_edge_case_rows(spark, tmp_path, tokenizer):
    rows = [*EDGE_CASE_ROWS, (1, " " * 1_200_000), (2, "字" * 50_000)]
    write_training_shards(documents(spark, rows), str(tmp_path), tokenizer)
    assert Counter(decode_shard_texts(tmp_path, tokenizer)) == Counter(
        row[1] for row in rows if row[1]
    )


def test_handles_empty_input(spark, tmp_path, tokenizer):
    assert (
        write_training_shards(documents(spark, []), str(tmp_path), tokenizer).collect()
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
