"""Secret detection based on regex patterns and token efficiency.

A BPE vocabulary has long tokens for human-written text, while random strings split into tokens of
one or two characters. This makes it possible to detect keys in formats that no pattern covers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratewright.llm.runtime import map_column, sanitize_utf8
from ratewright.llm.tokenizer import Tokenizer

# Patterns reported regardless of randomness. The last capture group is the secret value.
_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
    "access": r"(AKIA[A-Z0-9]{16,})",
    "hex": r"([0-9a-f]{24,})",
}
_MIN_VALUE_LENGTH = 6

PATTERN_KINDS = tuple(_PATTERNS)
SECRET_KINDS = (*PATTERN_KINDS, "random")

_KEY_CHARACTER = r"[A-Za-z0-9+/_-]"
# Allowlist of formats that look random but are not secrets.
_KNOWN_FORMATS_PATTERN = re.compile(
    r"""
    (?i: (0x)? ( [0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | [0-9a-f]{64}  # digests, addresses
               | [0-9a-f]{96} | [0-9a-f]{128} ) )
    | (?i: md5 | sha1 | sha256 | sha384 | sha512 ) - .+                     # labelled digests
    | (?i: ([a-z]+ [/_-])* [0-9a-f]{8} (-[0-9a-f]{4}){3} - [0-9a-f]{12} )   # UUIDs
    | [0-7] [0-9A-HJKMNP-TV-Z]{25}                                          # ULIDs
    | Qm [1-9A-HJ-NP-Za-km-z]{44}                                           # content ids
    | [A-Za-z]{0,8} [0-9TZ+/_-]+                                            # serials, dates
    """,
    re.VERBOSE,
)
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """The kind and code point range [`start`, `end`) of a detected secret."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Detects secret assignments, access keys, long hex strings and random strings.

    A random string is a run of at least `min_length` key characters, with at least `min_distinct`
    distinct characters and fewer than `max_chars_per_token` characters per token. Known digests and
    identifiers are not reported as random, nor are strings contained in a pattern match.
    """

    tokenizer: Tokenizer
    min_length: int = 20
    min_distinct: int = 10
    max_chars_per_token: float = 1.8

    def spans(self, texts: pa.Array, *, values_only: bool = False) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start and then by `SECRET_KINDS` order.

        An assignment span covers both name and value, or just the value if `values_only` is set.
        """
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for kind, pattern in _PATTERNS.items():
            for row, match in _iter_matches(texts, pattern):
                if len(match[match.lastindex]) >= _MIN_VALUE_LENGTH:
                    spans_by_row[row].append(
                        Span(kind, *match.span(match.lastindex if values_only else 0))
                    )
        for row, match in _iter_matches(
            texts, f"({_KEY_CHARACTER}{{{self.min_length},}})={{0,2}}"
        ):
            if self.is_random(match[1]):
                spans_by_row[row].append(Span("random", *match.span()))
        return [list(_sort_and_filter_spans(spans)) for spans in spans_by_row]

    def is_random(self, candidate: str) -> bool:
        """Return whether a string tokenizes like random data and is not a known digest or id."""
        if len(set(candidate)) < self.min_distinct or _KNOWN_FORMATS_PATTERN.fullmatch(
            candidate
        ):
            return False
        # Normalize uppercase and delimiter-separated words so they are not flagged as random.
        normalized = re.sub(
            "[/_-]+", " ", candidate.lower() if candidate.isupper() else candidate
        )
        return len(normalized) < self.max_chars_per_token * len(
            self.tokenizer.encode(normalized)
        )


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Return `doc_id` and `secrets`, a list of (`kind`, `start`, `end`) spans, for each row.

    Offsets are in code points. Only spans of different kinds can overlap. Null or empty text has no
    spans, and long texts are scanned in full. Ids are passed through and may be null. Duplicate rows
    get the same result, and empty input gives empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(scanner.spans(texts), _SPANS_ARROW_TYPE)

    return docs.select(
        "doc_id", map_column(sanitize_utf8(), scan_batch, _SPANS_TYPE).alias("secrets")
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in `text` with `placeholder`, merging overlapping spans.

    Only the value of an assignment is redacted, and null text stays null.
    """

    def redact_text(text: str | None, spans: list[Span]) -> str | None:
        parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return text and "".join(parts) + text[cursor:]

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans = scanner.spans(texts, values_only=True)
        return pa.array(map(redact_text, texts.to_pylist(), spans), pa.string())

    return docs.withColumn("text", map_column(sanitize_utf8(), redact_batch, "string"))


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) pairs, prefiltering with Arrow because few texts match."""
    has_match = pc.match_substring_regex(texts, pattern).fill_null(False)
    for row in np.flatnonzero(has_match.to_numpy(zero_copy_only=False)).tolist():
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _sort_and_filter_spans(spans: list[Span]) -> Iterator[Span]:
    max_end = 0
    for span in sorted(
        spans, key=lambda span: (span.start, SECRET_KINDS.index(span.kind))
    ):
        if span.kind != "random" or span.end > max_end:
            yield span
        max_end = max(max_end, span.end)
