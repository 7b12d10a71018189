"""Tests for column expressions, using explicit cases and Python references on generated input."""

import json
import random
from datetime import date, datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratewright.functions import json_values, numbers, pairs, times
from ratewright.model import OHLC, JobRun
from ratewright.operators.validation import to_canonical, validate_records
from ratewright.sources import schemas
from tests import brute_force
from tests.brute_force import format_ten_decimals
from tests.support import at, collect_rows


@pytest.fixture(scope="module")
def apply(spark):
    def evaluate(function, inputs, data_type: str = "string") -> list:
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return [
            row["out"]
            for row in collect_rows(df.select(function(F.col("value")).alias("out")))
        ]

    return evaluate


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            pairs.normalize_pair,
            dict.fromkeys(["chfsek", "chf-sek", "CHF_SEK"], "CHF/SEK"),
        ),
        (
            pairs.normalize_pair,
            {" chfsek": " CHFSEK", "ch-sek": "CH/SEK", "aßsek": "ASS/SEK"},
        ),
        (
            pairs.is_currency_pair,
            {"CHF/CHF": True, "CHF/SEK\n": False, "ÇHF/SEK": False, None: False},
        ),
        (
            times.parse_date,
            {"2024-02-29": date(2024, 2, 29), "2025-02-29": None, "2025": None},
        ),
        (
            times.parse_zoned_timestamp,
            {"2025-03-30 02:30:00+01:00": at("2025-03-30T01:30")},
        ),
        (
            times.parse_zoned_timestamp,
            dict.fromkeys(["2025-03-30T02:30:00", "2025-03-30T24:00:00Z"]),
        ),
        (
            times.parse_iso_timestamp,
            {"2025-03-09 02:30": at("2025-03-09T02:30"), "today": None},
        ),
        (
            times.parse_date_as_utc_midnight,
            {"2025-03-09T23:00:00-05:00": at("2025-03-09")},
        ),
        (numbers.parse_decimal, {" -1.5e1 ": -15.0, ".5": 0.5, "5.": 5.0}),
        (
            numbers.parse_decimal,
            dict.fromkeys(["", "NaN", "inf", "1,5", "1.5d", "0x1p3", "1_0"]),
        ),
    ],
)
def test_string_parsing(apply, crowded, function, cases):
    assert apply(function, cases) == list(cases.values())


def test_format_fixed_decimals_rounds_exact_binary_value(apply):
    rng = random.Random(0)
    values = [
        1.15620000005,
        1.00048828125,
        0.99999999996,
        12345678.9,
        -1e-12,
        0.0,
        2.0**62,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 17) for _ in range(3000)]
    values += [float(f"1.{rng.randrange(10**10):010d}5") for _ in range(3000)]
    actual = apply(
        lambda value: numbers.format_fixed_decimals(value, 10), values, "double"
    )
    assert actual == list(map(format_ten_decimals, values))


def test_weekdays_between(apply):
    days = [date(1969, 12, 20) + timedelta(days=n) for n in range(25)]
    date_ranges = [[start, end] for start in days for end in days if start < end]
    actual = apply(
        lambda bounds: times.weekdays_between(bounds[0], bounds[1]),
        date_ranges,
        "array<date>",
    )
    assert actual == [
        sum(a < day < b and day.weekday() < 5 for day in days) for a, b in date_ranges
    ]


SPECIAL_CHAR_TEXT = st.text('ab "\\{}[],:1é\n', max_size=6)
JSON_VALUES = st.recursive(
    st.none() | st.booleans() | st.floats(-1e9, 1e9) | SPECIAL_CHAR_TEXT,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(SPECIAL_CHAR_TEXT, inner, max_size=3),
    max_leaves=5,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(SPECIAL_CHAR_TEXT, JSON_VALUES, min_size=8), SPECIAL_CHAR_TEXT)
def test_json_parses_iff_well_formed(apply, document, trailing_text):
    def parse_members(text):
        def parse_member(member):
            typed_values = json_values.as_string(
                member["value"]
            ), json_values.as_number(member["value"])
            return F.struct(json_values.as_string(member["key"]), *typed_values)

        return F.transform(
            json_values.object_members(json_values.parse_document(text)), parse_member
        )

    serialized = json.dumps(document, ensure_ascii=False)
    texts = [
        serialized[:end] + suffix
        for end in range(len(serialized) + 1)
        for suffix in ("", trailing_text)
    ]
    for text, actual in zip(texts, apply(parse_members, texts)):
        parsed = brute_force.parse_json(text)
        if not isinstance(parsed, dict):
            assert actual is None
            continue
        assert [tuple(member.values()) for member in actual] == [
            (
                key,
                item if type(item) is str else None,
                item if type(item) in (int, float) else None,
            )
            for key, item in parsed.items()
        ]


def test_validation_reports_first_failed_rule(spark):
    bar = {
        "currency_pair": "chf-sek",
        "timestamp": at("2025-03-07"),
        "source_kind": OHLC,
    }
    bar |= {"open": 2.0, "high": 4.0, "low": 1.0, "close": 3.0, "volume": 0.0}
    cases = [
        ({}, None),
        ({"currency_pair": "123456", "close": 0.0}, "Invalid currency pair: 123/456"),
        ({"timestamp": None}, "timestamp must be timezone-aware"),
        ({"close": 0.0}, "close/reference rate must be positive"),
        ({"open": None}, "OHLC source requires open/high/low"),
        ({"low": 0.0}, "OHLC values must be positive"),
        ({"low": 5.0}, "high is inconsistent with OHLC values"),
        ({"low": 2.5}, "low is inconsistent with OHLC values"),
        ({"volume": -1.0}, "volume cannot be negative"),
        ({"low": float("nan")}, "non-finite value"),
        ({"source_kind": "tick"}, "unknown source_kind"),
        ({"source_kind": "reference_rate", "low": -5.0}, None),
    ]
    records_df = spark.createDataFrame(
        [bar | overrides for overrides, _ in cases], schemas.RECORD
    )
    reasons = [row.failure_reason for row in validate_records(records_df).collect()]
    assert reasons == [reason for _, reason in cases]


def test_mapped_timestamp_requires_time_zone(spark):
    df = spark.sql(
        """
        SELECT 'chfsek' AS symbol, '1.5' AS mid, DATE'2025-03-07' AS day,
            '2025-03-07T01:00:00+01:00' AS text, TIMESTAMP_NTZ'2025-03-07 00:00' AS local"""
    )
    for column, expected_timestamp in {
        "day": at("2025-03-07"),
        "text": at("2025-03-07"),
        "local": None,
    }.items():
        column_mapping = {
            "currency_pair": "symbol",
            "timestamp": column,
            "close": "mid",
        }
        [row] = collect_rows(to_canonical(df, "desk", "reference_rate", column_mapping))
        assert (row["currency_pair"], row["timestamp"], row["close"]) == (
            "CHF/SEK",
            expected_timestamp,
            1.5,
        )
    with pytest.raises(ValueError):
        to_canonical(df, "desk", "reference_rate", {"close": "mid"})
    with pytest.raises(ValueError):
        JobRun("naive", datetime(2026, 1, 1))
