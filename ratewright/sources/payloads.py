"""JSON payload formats of provider responses.

A provider that uses one of these formats needs only a registry row. A new format also needs a
`PayloadFormat`, passed to the decoding operators under its registry name.

Every format callable takes and returns Columns. JSON values are fragments as described in
`ratewright.functions.json_values`. Expressions can reference the call's `quote` (upper-cased),
`since` and `fetched_at` columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratewright.functions import json_values as json
from ratewright.functions.times import (
    utc_midnight,
    parse_iso_timestamp,
    parse_date_as_utc_midnight,
    utc_date,
)
from ratewright.model import NUMERIC_COLUMNS, OHLC, REFERENCE_RATE

Expression = Callable[[Column], Column]

_RECORD_FIELDS = ["time", "quote", *NUMERIC_COLUMNS]
_EPOCH_SECONDS_RANGE = (-62_135_596_800, 253_402_300_799)


@dataclass(frozen=True)
class PayloadFormat:
    """Rules for decoding one payload format into canonical records.

    Attributes:
        source_kind: The kind of record the payload contains.
        entries: Maps the response body to an array of (key, value), or null if its structure is
            unexpected. The key, if present, is the record's time.
        fields: Extracts the record's fields from an entry's value; see `object_fields`.
        timestamp: Parses the raw time into a timestamp, or null if it is invalid.
        wanted: Predicate on the record's fields that tests whether the call requested it. It can
            reference the decoded `timestamp` column.
        lower_bound: Maps a request's `since` to the provider's effective lower bound.
        without_records: The error category for a well-formed response with no requested records.
        has_record_objects: Whether entries are objects whose keys are monitored for schema drift.
        version: Stored with every record. Increment it when the same response would decode
            differently.
    """

    source_kind: str
    entries: Expression
    fields: Expression
    timestamp: Expression
    wanted: Expression = lambda fields: F.lit(True)
    lower_bound: Expression = lambda since: F.lit(None).cast("timestamp")
    without_records: str = "empty response"
    has_record_objects: bool = True
    version: int = 1


def object_fields(**json_keys: str) -> Expression:
    """Build a field extractor from the JSON keys for time, quote, open, high, low, close and volume.

    Unmapped fields stay null and are never imputed.
    """
    unknown_fields = set(json_keys) - set(_RECORD_FIELDS)
    if unknown_fields:
        raise ValueError(f"not fields of a record: {sorted(unknown_fields)}")
    return lambda value: json.fields(
        value, {name: json_keys.get(name) for name in _RECORD_FIELDS}
    )


def get_member(answer: Column, key: str) -> Column:
    """Return the value for `key` in a JSON object."""
    return json.fields(answer, {"member": key})["member"]


def array_entries(array: Column) -> Column:
    """Convert the elements of a JSON array to entries with null keys."""
    return F.transform(
        json.array_elements(array), lambda value: _make_entry(F.lit(None), value)
    )


def _make_entry(key: Column, value: Column) -> Column:
    return F.struct(key.cast("string").alias("key"), value.alias("value"))


def _is_requested_quote(currency_code: Column) -> Column:
    return json.as_string(currency_code) == F.col("quote")


def _snapshot_entries(answer: Column) -> Column:
    def extract_requested_rate(snapshot: Column) -> Column:
        rates = F.filter(
            json.object_members(snapshot["rates"]),
            lambda rate: _is_requested_quote(rate["key"]),
        )
        return F.transform(
            rates, lambda rate: _make_entry(snapshot["time"], rate["value"])
        )

    json_keys = {"time": "time_last_update_unix", "rates": "conversion_rates"}
    return json.bind_once(json.fields(answer, json_keys), extract_requested_rate)


def _scalar_rate_fields(value: Column) -> Column:
    null_string = F.lit(None).cast("string")
    fields = [
        (value if name == "close" else null_string).alias(name)
        for name in _RECORD_FIELDS
    ]
    return F.struct(*fields)


def _parse_snapshot_time(time: Column) -> Column:
    """Parse epoch seconds. Undated snapshots use `fetched_at` so their keys are stable on replay."""
    text = json.as_string(time)
    number = json.as_number(time)
    is_undated = time.isNull() | (text == "") | (number == 0)
    seconds = F.when(text.rlike(r"\A\d+\z"), text.try_cast("long")).when(
        number == F.rint(number), number.try_cast("long")
    )
    return F.when(is_undated, F.col("fetched_at")).when(
        seconds.between(*_EPOCH_SECONDS_RANGE), F.timestamp_seconds(seconds)
    )


def _parse_day(time: Column) -> Column:
    return parse_date_as_utc_midnight(json.as_string(time))


def _start_of_day(since: Column) -> Column:
    return utc_midnight(utc_date(since))


# Payload formats keyed by provider registry name. The JSON keys are defined by the providers.
FORMATS: Mapping[str, PayloadFormat] = {
    "daily_bars": PayloadFormat(
        source_kind=OHLC,
        entries=lambda answer: json.object_members(
            get_member(answer, "Time Series FX (Daily)")
        ),
        fields=object_fields(
            open="1. open", high="2. high", low="3. low", close="4. close"
        ),
        timestamp=_parse_day,
        wanted=lambda fields: F.coalesce(
            F.col("timestamp") >= F.col("since"), F.lit(True)
        ),
        lower_bound=lambda since: since,
    ),
    "bar_list": PayloadFormat(
        source_kind=OHLC,
        entries=lambda answer: array_entries(get_member(answer, "values")),
        fields=object_fields(
            time="datetime",
            open="open",
            high="high",
            low="low",
            close="close",
            volume="volume",
        ),
        timestamp=lambda time: parse_iso_timestamp(json.as_string(time)),
        lower_bound=_start_of_day,
    ),
    "rate_snapshot": PayloadFormat(
        source_kind=REFERENCE_RATE,
        entries=_snapshot_entries,
        fields=_scalar_rate_fields,
        timestamp=_parse_snapshot_time,
        without_records="missing quote",
        has_record_objects=False,
    ),
    "rate_list": PayloadFormat(
        source_kind=REFERENCE_RATE,
        entries=array_entries,
        fields=object_fields(time="date", quote="quote", close="rate"),
        timestamp=_parse_day,
        wanted=lambda fields: _is_requested_quote(fields["quote"]),
        lower_bound=_start_of_day,
        without_records="missing quote",
    ),
}


def dispatch_by_format(
    formats: Mapping[str, PayloadFormat], build_expr: Callable[[PayloadFormat], object]
) -> Column:
    """Select the expression for each row's `payload_format`, or null if the format is unknown."""
    format_col = F.col("payload_format")
    return F.coalesce(
        *(F.when(format_col == name, build_expr(fmt)) for name, fmt in formats.items())
    )
