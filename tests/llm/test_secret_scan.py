"""Tests for secret detection and redaction. All keys and passwords here are fake."""

import hashlib
import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm.queries import secret_findings
from ratewright.llm.secret_scan import SecretScanner, find_secrets, redact_secrets
from ratewright.llm.tokenizer import Tokenizer
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents

FAKE_SECRET = "q7Xv2LpR9zKw4TnB8mYc3HdF"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
FRAGMENTS = ["Token", "api_KEY", "ſecret", "=", ":", " ", '"', "\n", "😀"]
FRAGMENTS += ["AKIA", "Z9" * 4, "a0" * 6, "passwd=", "abc"]


def reference_spans(text):
    """Return pattern-based secret spans using unbounded regex matches filtered by length."""
    rules = [
        ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scanner():
    return SecretScanner(Tokenizer.load())


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
@settings(deadline=None, max_examples=300)
def test_pattern_based_spans_match_reference(scanner, text):
    [spans] = scanner.spans(pa.array([text]))
    assert [span for span in spans if span.kind != "random"] == reference_spans(text)


@pytest.mark.parametrize(
    "letters", [string.ascii_letters + "+/", string.ascii_lowercase]
)
def test_detects_random_keys_by_poor_tokenization(scanner, letters):
    rng = random.Random(0)
    alphabet = letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 60))) for _ in range(500)]
    assert sum(map(scanner.is_random, keys)) >= 490


@pytest.mark.parametrize(
    "text",
    [
        "internationalization_and_localization",
        "AbstractSingletonProxyFactoryBean",
        "DEFAULT_MAX_CONNECTION_POOL_SIZE",
        "Donaudampfschifffahrtsgesellschaft",
        "/usr/local/lib/python3/site-packages",
        "3f2b8c1e-9a4d-4e7b-8c21-5d6f7a8b9c0e",
        "01J9ZQ4X7KM3N5P8R2T6V0WYAB",
        "INV-2024-0001937-5586",
        f"sha512-{FAKE_SECRET}{FAKE_SECRET}",
        hashlib.sha256(b"").hexdigest().upper(),
    ],
)
def test_ignores_words_identifiers_and_digests(scanner, text):
    assert scanner.spans(pa.array([f"see {text} here"])) == [[]]


def test_finds_and_redacts_secrets_with_edge_case_rows(spark, scanner):
    digest = hashlib.md5(b"").hexdigest()
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"😀 token: '{digest}' and {FAKE_SECRET}==."),
        (2, f"{LONG_TEXT} secret={FAKE_SECRET}"),
    ]
    docs = documents(spark, rows)
    actual = find_secrets(docs, scanner).collect()
    assert len(actual) == len(rows)
    assert {
        row.doc_id: list(map(tuple, row.secrets)) for row in actual if row.secrets
    } == {
        1: [("assign", 2, 42), ("hex", 10, 42), ("random", 48, 74)],
        2: [("assign", len(LONG_TEXT) + 1, len(LONG_TEXT) + 32)],
    }
    redacted_rows = (
        redact_secrets(docs, scanner, "#").exceptAll(docs).orderBy("doc_id").collect()
    )
    assert [row.text for row in redacted_rows] == [
        "😀 token: '#' and #.",
        f"{LONG_TEXT} secret=#",
    ]
    assert find_secrets(docs.limit(0), scanner).collect() == []


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    text = f'😀 API_Key": "{"a0" * 12}" token=short passwd = AKIA{"Z9" * 8}'
    documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    [row] = secret_findings(spark, str(tmp_path)).collect()
    expected_spans = "assign:2:37,hex:13:37,assign:51:80,access:60:80"
    assert (row.n_assign, row.n_access, row.n_hex, row.spans) == (
        2,
        1,
        1,
        expected_spans,
    )
    assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()
