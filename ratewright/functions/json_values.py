"""Strict, type-aware parsing of untrusted JSON with `from_json`.

Spark's parser ignores trailing content after the first value, and returns the same text for the
string "1.5" and the number 1.5. Its variant type distinguishes them, but sorts object keys and
rejects duplicates. Payload parsing needs all of this information, so it works on *fragments*.

A fragment is the text of one JSON value. `parse_document` inserts a space after every double quote
before parsing. After a closing quote it is insignificant whitespace; after an opening quote it
marks the value as a string. A fragment is therefore a string if and only if it starts with a space,
and its first character always identifies its type. JSON null maps to SQL null.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ratewright.functions.numbers import parse_decimal

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MARKER = " "


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def parse_document(text: Column) -> Column:
    """Parse exactly one JSON value into a fragment, else null. A top-level null returns 'null'.

    The text is wrapped in a two-element array, followed by a sentinel hash that it cannot contain.
    The sentinel is only parsed as the second element if the text is complete with no trailing data.
    """
    marked = F.replace(text, F.lit('"'), F.lit(f'"{_MARKER}'))
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), marked, F.lit(","), sentinel, F.lit("]"))

    def extract_fragment(items: Column) -> Column:
        is_complete = (F.size(items) == 2) & (F.get(items, 1) == sentinel)
        return F.when(is_complete, F.coalesce(items[0], F.lit("null")))

    return bind_once(
        F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), extract_fragment
    )


def is_object(fragment: Column) -> Column:
    """Return whether a fragment is a JSON object."""
    return fragment.startswith("{")


def is_empty_string(fragment: Column) -> Column:
    """Return whether a fragment is the empty JSON string."""
    return fragment == _MARKER


def fields(fragment: Column, key_map: Mapping[str, str | None]) -> Column:
    """Extract an object's fields as a struct of fragments, or null if it is not an object.

    `key_map` maps each struct field to its JSON key; a field mapped to None is always null.
    """
    json_keys = [
        name if key is None else _MARKER + key for name, key in key_map.items()
    ]
    parsed = F.from_json(
        F.when(is_object(fragment), fragment),
        _string_struct_type(json_keys),
        _STRICT_JSON_OPTIONS,
    )
    return parsed.cast(_string_struct_type(list(key_map)))


def _string_struct_type(names: list[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def array_elements(fragment: Column) -> Column:
    """Return an array's elements as fragments, or null if the value is not an array."""
    return F.from_json(
        F.when(fragment.startswith("["), fragment),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )


def object_members(fragment: Column) -> Column:
    """Return an object's (key, value) fragments in source order, or null if it is not an object.

    A duplicate key keeps its first position and its last value.
    """

    def deduplicate_keys(members: Column) -> Column:
        keys = F.array_distinct(F.map_keys(members))
        entries = F.map_entries(members)
        deduplicated = bind_once(
            F.reverse(entries),
            lambda rev_entries: F.transform(
                keys,
                lambda key: rev_entries[F.array_position(rev_entries["key"], key) - 1],
            ),
        )
        return F.when(F.size(keys) < F.size(members), deduplicated).otherwise(entries)

    parsed = F.from_json(
        F.when(is_object(fragment), fragment),
        "map<string,string>",
        _STRICT_JSON_OPTIONS,
    )
    return bind_once(parsed, deduplicate_keys)


def as_string(fragment: Column) -> Column:
    """Return the content of a JSON string, or null for other types."""
    content = F.replace(F.substr(fragment, F.lit(2)), F.lit(f'"{_MARKER}'), F.lit('"'))
    return F.when(fragment.startswith(_MARKER), content)


def as_number(fragment: Column) -> Column:
    """Return a JSON number as a double, or null for other types."""
    return F.when(~fragment.startswith(_MARKER), fragment.try_cast("double"))


def as_decimal(fragment: Column) -> Column:
    """Return a JSON number or decimal string as a double, or null for other values."""
    is_string = fragment.startswith(_MARKER)
    return F.when(is_string, parse_decimal(fragment)).otherwise(
        fragment.try_cast("double")
    )


def type_of(fragment: Column) -> Column:
    """Return the JSON type name of an object member or array element."""
    return (
        F.when(fragment.isNull(), "null")
        .when(fragment.startswith(_MARKER), "string")
        .when(is_object(fragment), "object")
        .when(fragment.startswith("["), "array")
        .when(fragment.isin("true", "false"), "boolean")
        .otherwise("number")
    )
