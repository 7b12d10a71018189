"""Row-by-row reference implementations for testing Spark jobs that cannot be expressed in SQL."""

from __future__ import annotations

import hashlib
import json
import math
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from functools import cache
from operator import itemgetter

from ratewright.model import (
    CONTENT_COLUMNS,
    KEY_COLUMNS,
    NUMERIC_COLUMNS,
    PRICE_COLUMNS,
    SERIES_COLUMNS,
)
from ratewright.queries.sql import load_sql_definition
from tests.support import Dataset, group_rows

key_of = itemgetter(*KEY_COLUMNS)
series_of = itemgetter(*SERIES_COLUMNS)
INVALID_JSON = object()

# Maps each payload format to the JSON key and type of its record container.
CONTAINERS = {
    "daily_bars": ("Time Series FX (Daily)", dict),
    "bar_list": ("values", list),
    "rate_snapshot": ("conversion_rates", dict),
    "rate_list": (None, list),
}


def parse_json(text: str | None):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def get_container(payload, layout: str):
    key, expected_type = CONTAINERS[layout]
    container = (
        payload if key is None else isinstance(payload, dict) and payload.get(key)
    )
    return container if isinstance(container, expected_type) else None


def parse_number(value) -> float | None:
    is_decimal = isinstance(value, str) and not set(value) - set("0123456789+-.eE ")
    try:
        return float(value) if is_decimal or type(value) in (int, float) else None
    except ValueError:
        return None


def parse_timestamp(value, day_only: bool = False) -> datetime | None:
    try:
        timestamp = datetime.fromisoformat(value[:10] if day_only else value)
    except (TypeError, ValueError):
        return None
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _parse_epoch(value, fallback: datetime) -> datetime | None:
    if value in (None, "", 0):
        return fallback
    seconds = (
        None if isinstance(value, str) and not value.isdigit() else parse_number(value)
    )
    is_valid = seconds is not None and seconds.is_integer() and seconds < 2.5e11
    return datetime.fromtimestamp(seconds, UTC) if is_valid else None


def normalize_pair(text: str | None) -> str | None:
    if text is None:
        return None
    codes = re.fullmatch("([^-_/]{3})([^-_/]{3})", text.upper())
    return "/".join(codes.groups() if codes else re.split("[-_/]", text.upper()))


def first_failure_reason(row: dict) -> str | None:
    o, h, lo, c, volume = (
        math.nan if row[name] is None else row[name] for name in NUMERIC_COLUMNS
    )
    pair = row["currency_pair"] or ""
    is_ohlc = row["source_kind"] == "ohlc"
    violations = {
        f"Invalid currency pair: {pair}": not re.fullmatch("[A-Z]{3}/[A-Z]{3}", pair),
        "timestamp must be timezone-aware": row["timestamp"] is None,
        "close/reference rate must be positive": row["close"] is None or c <= 0,
        "OHLC source requires open/high/low": is_ohlc
        and any(row[name] is None for name in PRICE_COLUMNS),
        "OHLC values must be positive": is_ohlc
        and any(price <= 0 for price in (o, h, lo)),
        "high is inconsistent with OHLC values": is_ohlc
        and any(price > h for price in (o, lo, c)),
        "low is inconsistent with OHLC values": is_ohlc
        and any(price < lo for price in (o, h, c)),
        "volume cannot be negative": volume < 0,
        "non-finite value": not all(
            math.isfinite(row[name] or 0) for name in NUMERIC_COLUMNS
        ),
        "unknown source_kind": not is_ohlc and row["source_kind"] != "reference_rate",
    }
    return next((reason for reason, violated in violations.items() if violated), None)


def _entries(call: dict, layout: str, payload, container):
    """Yield the position, timestamp and raw OHLCV values of each payload entry."""
    quote = call["quote"].upper()
    if layout == "rate_snapshot":
        if quote in container:
            timestamp = _parse_epoch(
                payload.get("time_last_update_unix"), call["fetched_at"]
            )
            yield 0, timestamp, [None, None, None, container[quote], None]
        return
    for position, entry in enumerate(container):
        item = container[entry] if layout == "daily_bars" else entry
        get = (item if isinstance(item, dict) else {}).get
        if layout == "bar_list":
            yield position, parse_timestamp(get("datetime")), [
                get(name) for name in NUMERIC_COLUMNS
            ]
        elif layout == "daily_bars":
            timestamp = parse_timestamp(entry, day_only=True)
            if not (timestamp and call["since"] and timestamp < call["since"]):
                yield position, timestamp, [
                    *(get(f"{n}. {p}") for n, p in enumerate(PRICE_COLUMNS, 1)),
                    None,
                ]
        elif get("quote") == quote:
            timestamp = parse_timestamp(get("date"), day_only=True)
            yield position, timestamp, [None, None, None, get("rate"), None]


def _build_record(
    call: dict, layout: str, position: int, timestamp, raw_values: list
) -> dict:
    is_ohlc = layout in ("daily_bars", "bar_list")
    row = call | dict(zip(NUMERIC_COLUMNS, map(parse_number, raw_values)))
    row |= {"position": position, "timestamp": timestamp}
    row["source_kind"] = "ohlc" if is_ohlc else "reference_rate"
    required_cols = ["timestamp", *(PRICE_COLUMNS if is_ohlc else ["close"])]
    required_cols += [] if raw_values[-1] in (None, "") else ["volume"]
    row["readable"] = all(row[name] is not None for name in required_cols)
    row["failure_reason"] = (
        first_failure_reason(row) if row["readable"] else "unparseable field"
    )
    return row


@cache
def calls(data: Dataset) -> list[dict]:
    """Return deduplicated calls in time order, with parsed payload, records and error category."""
    layouts = {
        row["data_source"]: row["payload_format"] for row in data.rows("providers")
    }
    classified_calls = []
    for call in {row["response_id"]: row for row in data.rows("responses")}.values():
        layout, payload = layouts.get(call["data_source"]), parse_json(call.pop("body"))
        call["currency_pair"] = "/".join([call["base"], call["quote"]]).upper()
        has_response = call["transport_error"] is None
        container = get_container(payload, layout) if layout and has_response else None
        entries = (
            [] if container is None else _entries(call, layout, payload, container)
        )
        records = [_build_record(call, layout, *entry) for entry in entries]
        invalid_count = sum(row["failure_reason"] is not None for row in records)
        errors = {
            "transport": not has_response,
            "unknown provider": layout is None,
            "bad json": payload is INVALID_JSON,
            "wrong shape": container is None,
            "missing quote": not records and layout in ("rate_snapshot", "rate_list"),
            "empty response": not records,
            "invalid record": invalid_count > 0,
        }
        classified_calls.append(
            call
            | {"layout": layout, "answer": payload, "records": records}
            | {"row_count": len(records), "invalid_count": invalid_count}
            | {"error_category": next((name for name in errors if errors[name]), None)}
        )
    return sorted(classified_calls, key=itemgetter("fetched_at", "response_id"))


def records(data: Dataset) -> list[dict]:
    return [
        row | {"layout": call["layout"]}
        for call in calls(data)
        for row in call["records"]
    ]


def outcomes(
    data: Dataset, max_attempts: int = 3, allow_partial: bool = False
) -> list[dict]:
    """Return each request with its eligible providers, successful call's records and failures."""
    supports_ohlc = {
        row["data_source"]: row["supports_ohlc"] for row in data.rows("providers")
    }
    sorted_calls = sorted(calls(data), key=itemgetter("attempt", "response_id"))
    call_log = group_rows(sorted_calls, "request_id", "data_source")

    def is_successful(call: dict) -> bool:
        return (
            call["row_count"] > call["invalid_count"]
            if allow_partial
            else not call["error_category"]
        )

    def format_failure(call: dict) -> str:
        cause = call[
            "error_category" if call["transport_error"] is None else "transport_error"
        ]
        return "{data_source}: attempt {attempt}: ".format(**call) + cause

    results = []
    for request in data.rows("requests"):
        providers = dict.fromkeys(request["providers"])
        eligible = [
            name
            for name in providers
            if supports_ohlc.get(name, -1) >= request["require_ohlc"]
        ]
        attempts = [
            call for name in eligible for call in call_log[request["request_id"], name]
        ]
        attempts = [call for call in attempts if 1 <= call["attempt"] <= max_attempts]
        failure_count = next(
            (i for i, call in enumerate(attempts) if is_successful(call)), len(attempts)
        )
        selected_call = attempts[failure_count] if failure_count < len(attempts) else {}
        failures = [format_failure(call) for call in attempts[:failure_count]]
        status = (
            "served" if selected_call else "unserved" if eligible else "none eligible"
        )
        errors = {
            "unserved": "All eligible providers failed: " + " | ".join(failures),
            "none eligible": "No provider satisfies the requested capabilities",
        }
        results.append(
            request
            | {"eligible": eligible, "status": status, "error": errors.get(status)}
            | {
                "provider": selected_call.get("data_source"),
                "response_id": selected_call.get("response_id"),
            }
            | {
                "records": selected_call.get("records", []),
                "record_count": selected_call.get("row_count", 0),
            }
            | {"failures": failures, "failure_count": failure_count}
        )
    return results


def simulate_daily_loads(data: Dataset) -> tuple[dict, dict]:
    """Run one load per day in order and return the final rates by key and watermarks by series."""
    table = {key_of(row): row | {"write_count": 0} for row in data.rows("rates")}
    watermarks = {series_of(row): row["watermark"] for row in data.rows("watermarks")}
    arrivals = sorted(
        data.sql(load_sql_definition("valid_arrivals")), key=itemgetter("arrival_seq")
    )
    arrivals_by_day = group_rows(
        (row | {"day": row["received_at"].date()} for row in arrivals), "day"
    )
    for (day,), rows in sorted(arrivals_by_day.items()):
        now = datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(days=1)
        batch = {
            key_of(row): row for row in rows if is_within_bounds(row, watermarks, now)
        }
        for key, row in batch.items():
            watermarks[key[:2]] = max(watermarks.get(key[:2], key[2]), key[2])
            old = table.get(key, {"ingested_at": now, "write_count": 0})
            if (
                old.get("provider_payload_hash", INVALID_JSON)
                != row["provider_payload_hash"]
            ):
                new = {
                    name: row[name]
                    for name in [
                        *KEY_COLUMNS,
                        *CONTENT_COLUMNS,
                        "provider_payload_hash",
                    ]
                }
                table[key] = (
                    old
                    | new
                    | {"updated_at": now, "write_count": old["write_count"] + 1}
                )
    return table, watermarks


def is_within_bounds(row: dict, watermarks: dict, now: datetime) -> bool:
    watermark = watermarks.get(series_of(row), row["timestamp"])
    return watermark - timedelta(days=30) <= row["timestamp"] <= now


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def merkle_node(leaves: list[str], height: int, index: int) -> str:
    """Return the hash at `height` and `index`. A missing right node duplicates its left sibling."""
    if index << height >= len(leaves):
        index -= 1
    if height == 0:
        return leaves[index]
    return sha256(
        ":".join(merkle_node(leaves, height - 1, 2 * index + side) for side in (0, 1))
    )


def merkle_root(leaves: list[str]) -> str:
    return merkle_node(leaves, (len(leaves) - 1).bit_length(), 0)


def merkle_siblings(leaves: list[str], position: int) -> list[str]:
    heights = range((len(leaves) - 1).bit_length())
    return [merkle_node(leaves, height, (position >> height) ^ 1) for height in heights]


def format_ten_decimals(number: float) -> str:
    """Format the exact binary value to ten decimal places, rounding half away from zero."""
    with localcontext(rounding=ROUND_HALF_UP):
        return f"{Decimal(number + 0.0):.10f}"
