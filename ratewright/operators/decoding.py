"""Decode logged provider responses into canonical records and classify each call.

All formats are decoded in a single map-side pass over the log. Duplicate deliveries are removed
afterwards, from the classified calls and records, to avoid shuffling the response bodies.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewright.functions import json_values as json
from ratewright.functions.pairs import normalize_pair, build_pair
from ratewright.functions.rules import failure_reason, is_incomplete_bar
from ratewright.model import CONTENT_COLUMNS, NUMERIC_COLUMNS, RECORD_COLUMNS
from ratewright.operators.relational import (
    get_last_n_per_key,
    lookup_join,
    block_filter_pushdown,
)
from ratewright.operators.validation import is_valid
from ratewright.sources.folders import materialize
from ratewright.sources.payloads import FORMATS, PayloadFormat, dispatch_by_format

Formats = Mapping[str, PayloadFormat]
# Ordered `withColumns` mappings; each step may reference columns added by earlier steps.
Steps = list[dict[str, Column]]

CALL_COLUMNS = [
    "response_id",
    "request_id",
    "run_id",
    "attempt",
    "fetched_at",
    "latency_ms",
    "transport_error",
    "data_source",
    "currency_pair",
]
RAW_RECORD_COLUMNS = [
    "response_id",
    "request_id",
    "run_id",
    "attempt",
    "fetched_at",
    "position",
    *RECORD_COLUMNS,
]

_CALLS_PER_SHARE = 1000
# For larger logs, Spark splits the input files automatically.
_SMALL_CALL_COUNT = 100_000


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Keep one row per `response_id`. Duplicates are dropped both before and after the shuffle."""
    return responses.dropDuplicates(["response_id"])


def decode_responses(
    responses: DataFrame, providers: DataFrame, formats: Formats = FORMATS
) -> DataFrame:
    """Decode each delivered response into one row per entry, or a single row if it has none.

    Pass the result to `extract_records` and `classify_calls`. Malformed payloads never raise.
    """
    return _decode(
        _with_formats(
            responses, _filter_providers_by_format(providers, formats), "left"
        ),
        formats,
    )


def decode_records(
    responses: DataFrame, providers: DataFrame, formats: Formats = FORMATS
) -> DataFrame:
    """Decode records from responses in the given formats, without parsing any other responses."""
    return extract_records(
        _decode(
            _answered_calls(responses, _filter_providers_by_format(providers, formats)),
            formats,
        )
    )


def extract_records(decoded: DataFrame) -> DataFrame:
    """Return deduplicated records, valid or not, with `readable`, `failure_reason` and call columns."""
    records = decoded.filter("is_record").drop("is_record", "error_without_records")
    return get_last_n_per_key(records, ["response_id", "position"], ["attempt"])


def classify_calls(decoded: DataFrame, *, tolerate_invalid: bool = False) -> DataFrame:
    """Return one row per call with its record counts and an `error_category` (null on success).

    One invalid record fails the whole call. With `tolerate_invalid`, intended for callers that
    quarantine such records, a call succeeds if it has at least one valid record.
    """
    is_record = F.col("is_record")
    # Duplicate deliveries of a call are identical, and each has exactly one first row.
    delivery_count = F.count_if(F.zeroifnull("position") == 0)
    calls = decoded.groupBy(*CALL_COLUMNS, "error_without_records").agg(
        (F.count_if(is_record) / delivery_count).cast("long").alias("row_count"),
        (F.count_if(is_record & ~is_valid()) / delivery_count)
        .cast("long")
        .alias("invalid_count"),
        F.max(F.when(is_record & is_valid(), F.col("timestamp"))).alias(
            "newest_timestamp"
        ),
    )
    too_many_invalid = F.col("invalid_count") >= (
        F.col("row_count") if tolerate_invalid else 1
    )
    category = F.when(F.col("row_count") == 0, F.col("error_without_records")).when(
        too_many_invalid, "invalid record"
    )
    return calls.withColumn("error_category", category).drop("error_without_records")


def payload_schema_drift(
    responses: DataFrame, providers: DataFrame, formats: Formats = FORMATS
) -> DataFrame:
    """Report each provider's fields and JSON types, with their frequency and first/last seen times."""
    parsed_responses = _answered_calls(responses, providers).withColumn(
        "answer", _parse_response_body()
    )
    parsed_responses = block_filter_pushdown(parsed_responses, "answer").filter(
        F.isnotnull("answer")
    )
    document = F.col("answer")
    records = dispatch_by_format(
        formats,
        lambda fmt: fmt.entries(document)["value"] if fmt.has_record_objects else None,
    )
    record_field_types = F.flatten(
        F.transform(records, lambda record: _field_shapes(record, "record"))
    )
    # A null sentinel represents the response itself, so the same aggregation also counts responses.
    field_types = F.concat(
        F.array(F.lit(None)),
        _field_shapes(document, "top"),
        F.coalesce(record_field_types, F.array()),
    )
    field_stats = materialize(
        parsed_responses.withColumn("shapes", F.array_distinct(field_types))
        .select("response_id", "data_source", "fetched_at", "shapes")
        .distinct()
        .withColumn("shape", F.explode("shapes"))
        .groupBy("data_source", "shape")
        .agg(
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    totals = field_stats.filter(F.isnull("shape")).select(
        "data_source", F.col("responses").alias("total")
    )
    return lookup_join(
        field_stats.filter(F.isnotnull("shape")), totals, ["data_source"]
    ).select(
        "data_source",
        "shape.*",
        "responses",
        (F.col("responses") / F.col("total")).alias("share"),
        "first_seen",
        "last_seen",
    )


def _field_shapes(fragment: Column, level: str) -> Column:
    def describe_field(member: Column) -> Column:
        return F.struct(
            F.lit(level).alias("level"),
            json.as_string(member["key"]).alias("field"),
            json.type_of(member["value"]).alias("json_type"),
        )

    return F.coalesce(
        F.transform(json.object_members(fragment), describe_field), F.array()
    )


def _filter_providers_by_format(providers: DataFrame, formats: Formats) -> DataFrame:
    return providers.filter(F.col("payload_format").isin(*formats))


def _with_formats(responses: DataFrame, providers: DataFrame, how: str) -> DataFrame:
    registry = providers.select("data_source", "payload_format")
    return lookup_join(_spread_across_cores(responses), registry, ["data_source"], how)


def _spread_across_cores(responses: DataFrame) -> DataFrame:
    """Split the decoding of each file across several tasks if the log has fewer files than cores."""
    cores = responses.sparkSession.sparkContext.defaultParallelism
    num_splits = cores // (len(responses._jdf.inputFiles()) or cores)
    if num_splits > 1:
        call_count = responses.count()
        num_splits = (
            min(num_splits, call_count // _CALLS_PER_SHARE)
            if call_count <= _SMALL_CALL_COUNT
            else 1
        )
    if num_splits <= 1:
        return responses
    split_id = F.pmod(F.xxhash64("response_id"), F.lit(num_splits))
    return reduce(
        DataFrame.union, (responses.filter(split_id == n) for n in range(num_splits))
    )


def _answered_calls(responses: DataFrame, providers: DataFrame) -> DataFrame:
    return _with_formats(
        responses.filter(F.isnull("transport_error")), providers, "inner"
    )


def _parse_response_body() -> Column:
    should_parse = F.isnull("transport_error") & F.isnotnull("payload_format")
    return F.when(should_parse, json.parse_document(F.col("body")))


def _decode(calls: DataFrame, formats: Formats) -> DataFrame:
    call_steps, entry_steps = _build_decode_steps(tuple(formats.items()))
    for columns in call_steps:
        calls = calls.withColumns(columns)
    entries = calls.select(
        "*", F.posexplode_outer("entries").alias("position", "entry")
    )
    for columns in entry_steps:
        entries = entries.withColumns(columns)
    record_columns = [
        "position",
        "timestamp",
        *CONTENT_COLUMNS,
        "readable",
        "failure_reason",
        "payload",
    ]
    entries = block_filter_pushdown(entries, "is_record", "failure_reason")
    lineage_columns = ["decoder_version", "payload_sha256"]
    return entries.select(
        *CALL_COLUMNS,
        *lineage_columns,
        "error_without_records",
        "is_record",
        *record_columns,
    )


@cache
def _build_decode_steps(
    formats: tuple[tuple[str, PayloadFormat], ...],
) -> tuple[Steps, Steps]:
    """Build the steps once per set of formats, since a stream reuses them in every micro-batch."""
    return _build_call_steps(dict(formats)), _build_entry_steps(dict(formats))


def _build_call_steps(formats: Formats) -> Steps:
    error = (
        F.when(F.isnotnull("transport_error"), "transport")
        .when(F.isnull("payload_format"), "unknown provider")
        .when(F.isnull("answer"), "bad json")
        .when(F.isnull("entries"), "wrong shape")
        .otherwise(dispatch_by_format(formats, lambda fmt: fmt.without_records))
    )
    version = dispatch_by_format(formats, lambda fmt: fmt.version)
    return [
        {
            "answer": _parse_response_body(),
            "currency_pair": build_pair(),
            "quote": F.upper("quote"),
        },
        {
            "entries": dispatch_by_format(
                formats, lambda fmt: fmt.entries(F.col("answer"))
            )
        },
        {
            "error_without_records": error,
            "normal_pair": normalize_pair(F.col("currency_pair")),
            "source_kind": dispatch_by_format(formats, lambda fmt: fmt.source_kind),
            "decoder_version": F.concat_ws("/", "payload_format", version),
            "payload_sha256": F.sha2("body", 256),
        },
    ]


def _build_entry_steps(formats: Formats) -> Steps:
    fields = F.col("fields")
    raw_time = F.coalesce("entry.key", fields["time"])
    # One loop over the five numeric fields keeps generated code small enough for the JIT compiler.
    numeric_values = F.transform(
        F.array(*(fields[name] for name in NUMERIC_COLUMNS)), json.as_decimal
    )
    has_volume = fields["volume"].isNotNull() & ~json.is_empty_string(fields["volume"])
    is_unparseable = (
        F.isnull("timestamp")
        | F.isnull("close")
        | is_incomplete_bar()
        | (has_volume & F.isnull("volume"))
    )
    reason = F.when(is_unparseable, "unparseable field").otherwise(
        failure_reason("normal_pair")
    )
    is_requested = F.coalesce(
        dispatch_by_format(formats, lambda fmt: fmt.wanted(fields)), F.lit(False)
    )
    raw_fields = {"time": raw_time, **{name: fields[name] for name in NUMERIC_COLUMNS}}
    raw_strings = [
        F.coalesce(json.as_string(value), value).alias(name)
        for name, value in raw_fields.items()
    ]
    return [
        {
            "fields": dispatch_by_format(
                formats, lambda fmt: fmt.fields(F.col("entry.value"))
            )
        },
        {
            "timestamp": dispatch_by_format(
                formats, lambda fmt: fmt.timestamp(raw_time)
            ),
            "numbers": numeric_values,
        },
        {name: F.col("numbers")[index] for index, name in enumerate(NUMERIC_COLUMNS)},
        {
            "readable": ~is_unparseable,
            "failure_reason": reason,
            "is_record": F.isnotnull("position") & is_requested,
        },
        {"payload": F.when(~is_valid(), F.to_json(F.struct(*raw_strings)))},
    ]
