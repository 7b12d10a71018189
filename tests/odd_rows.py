"""Synthetic edge-case rows to add to the test input tables."""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import Dataset, at

_FIRST_ID = 9 * 10**14
_BAR = {"source_kind": "ohlc", "open": 1.1, "high": 1.2, "low": 1.0, "close": 1.15}
_DAILY_BAR_JSON = (
    '{"1. open": 1.1, "2. high": "1.2", "3. low": " 1e0 ", "4. close": "1.15"}'
)
_PRICES_JSON = '"open": 1.1, "high": 1.2, "low": 1, "close": 1.15'

# Deliberately malformed or unusual provider response bodies.
_COMMON_BODIES = [
    None,
    "",
    "  ",
    "null",
    "7",
    '"text"',
    "{}",
    "[]",
    "{} trailing",
    "{}{}",
    "[], []",
    "{}]",
    "{'single': 1}",
    '{"cut": [1, 2',
    '{"a": NaN}',
    '{"say \\"hi\\"": true, "": null, "n": 1e999, "n2": 123456789012345678901234567890}',
    "<html>busy</html>",
]
_BODIES_BY_FORMAT = {
    "daily_bars": [
        '{"Time Series FX (Daily)": {"2025-12-02": 5, "2025-12-03": %s, "2025-12-02": %s}}'
        % (_DAILY_BAR_JSON, _DAILY_BAR_JSON),
        ' {"Time Series FX (Daily)": {"2025-12-02T23:30:00-05:00": %s, "2025-12-01": %s}}\n'
        % (_DAILY_BAR_JSON, _DAILY_BAR_JSON),
        '{"Time Series FX (Daily)": {"2025-02-30": %s, "2025": null, "2025-12-04": []}}'
        % _DAILY_BAR_JSON,
        '{"Time Series FX (Daily)": {"2025-12-02": %s}, "Time Series FX (Daily)": 5}'
        % _DAILY_BAR_JSON,
        '{"Time Series FX (Daily)": "{}"}',
        '{"Time Series FX (Daily)": []}',
        '[{"Time Series FX (Daily)": {"2025-12-02": %s}}]' % _DAILY_BAR_JSON,
    ],
    "bar_list": [
        '{"values": [{"datetime": "2025-12-02 10:30", %s, "volume": ""}]}'
        % _PRICES_JSON,
        '{"values": [{"datetime": "2025-12-02T10:30:00.5+0530", %s, "volume": 0}]}'
        % _PRICES_JSON,
        '{"values": [{"datetime": "2025-12-02T10:30Z", %s, "close": "1.19"}]}'
        % _PRICES_JSON,
        '{"values": [{"datetime": "2025-12-02", %s, "volume": " "}, 3, null, []]}'
        % _PRICES_JSON,
        '{"values": [{"datetime": "2025-12-02", %s, "volume": true}]}' % _PRICES_JSON,
        '{"values": [{"datetime": "2025-12-02 25:00:00", %s}]}' % _PRICES_JSON,
        '{"values": ["{\\"datetime\\": \\"2025-12-02\\", \\"close\\": 1}"]}',
        '{"values": "[]"}',
        '{"values": {}}',
    ],
    "rate_snapshot": [
        '{"time_last_update_unix": %s, "conversion_rates": {"USD": 1.5}}' % timestamp
        for timestamp in (
            "0",
            '"0"',
            '""',
            "null",
            "1764633600.0",
            "1.5",
            '"17646e5"',
            "1e18",
            "[]",
        )
    ]
    + [
        '{"conversion_rates": {"USD": "n/a", "usd": 2, "USD": "+.5"}}',
        '{"conversion_rates": {"USD": null}}',
        '{"conversion_rates": {"USD": "1e999"}}',
        '{"conversion_rates": [{"USD": 1}]}',
    ],
    "rate_list": [
        '[1, {"quote": "usd", "date": "2025-12-02", "rate": 1}, '
        '{"quote": "\\u0055SD", "date": "2025-12-02 23:00:00Z", "rate": "2."}]',
        '[{"quote": "USD", "date": 20251202, "rate": "1.5d"}, {"quote": "USD"}]',
        '{"quote": "USD", "date": "2025-12-02", "rate": 1}',
    ],
}

_ARRIVAL_OVERRIDES = [
    *(
        {"currency_pair": pair}
        for pair in ("eurusd", "eur_usd", "EUR/USD\n", "12345\n", "", None)
    ),
    {"currency_pair": "éur€sd"},
    {"timestamp_text": "2025-02-30T00:00:00Z"},
    {"timestamp_text": "2026-01-01T00:00:00Z"},
    {"timestamp_text": "2026-01-01T00:00:00.000001Z"},
    {"timestamp_text": "1969-12-31 23:59:59.5-03:30", "currency_pair": "OLD/OLD"},
    *(
        {name: value}
        for name in ("open", "high", "low", "close", "volume")
        for value in (None, 0.0, -1.0, math.nan, math.inf, -math.inf, 1.12)
    ),
    {"source_kind": "reference_rate", "low": -5.0},
    {"source_kind": "OHLC"},
    {"source_kind": None},
]


def _make_requests_and_responses(
    providers: list[dict],
) -> tuple[list[dict], list[dict]]:
    requests, responses = [], []
    sources = [provider["data_source"] for provider in providers]
    request_defaults = {
        "run_id": "odd",
        "base": "eur",
        "quote": "usd",
        "since": at("2025-12-01T12:00"),
    }

    def add_request(provider_names: list) -> dict:
        row = request_defaults | {
            "request_id": _FIRST_ID + len(requests),
            "providers": provider_names,
        }
        requests.append(row | {"requested_at": at("2025-12-20"), "require_ohlc": False})
        return row

    def add_response(request: dict, source: str, body: str | None, **overrides) -> None:
        call = {
            "response_id": _FIRST_ID + len(responses),
            "data_source": source,
            "attempt": 1,
        }
        response = {"fetched_at": at("2025-12-31T23:00"), "body": body}
        responses.append(request | call | response | overrides)

    for payload_format, bodies in _BODIES_BY_FORMAT.items():
        source = next(
            row["data_source"]
            for row in providers
            if row["payload_format"] == payload_format
        )
        for body in bodies + _COMMON_BODIES:
            add_response(add_request([None, source, "nobody", source]), source, body)
    retried_request = add_request(sources)
    for i in range(90):
        add_response(
            retried_request,
            sources[i % 2],
            None,
            attempt=i % 5,
            transport_error="timed out",
        )
    add_response(
        retried_request, sources[1], _BODIES_BY_FORMAT["bar_list"][0], attempt=2
    )
    return requests, responses + responses[:1] * 60


def _make_arrivals() -> list[dict]:
    base_arrival = _BAR | {
        "run_id": "odd",
        "data_source": "odd_source",
        "currency_pair": "EUR/USD",
        "timestamp_text": "2025-12-01T00:00:00Z",
    }
    revision_overrides = [
        {"close": 1.1 + i % 7 // 3 / 100}
        | {"provider_payload_hash": [None, "a", "b"][i % 3]}
        for i in range(150)
    ]
    rows = [
        base_arrival
        | {
            "arrival_seq": _FIRST_ID + n,
            "received_at": at("2025-12-02") + timedelta(hours=3 * n),
        }
        | overrides
        for n, overrides in enumerate(_ARRIVAL_OVERRIDES + revision_overrides)
    ]
    return rows + rows[:1] * 100 + rows[2:3] * 5


def _make_rates() -> list[dict]:
    rng = random.Random(1)
    random_walk = [1.0]
    for step in range(700):
        log_return = (
            0.0
            if 300 < step < 450
            else rng.gauss(0, 0.002) * (1 + 40 * (step % 97 == 0))
        )
        random_walk.append(round(random_walk[-1] * math.exp(log_return), 6))
    series_by_pair = {
        "EUR/USD": (random_walk, timedelta(seconds=1)),
        "GBP/USD": (random_walk[200:500], timedelta(days=2)),
        "PEG/USD": ([0.1] * 120, timedelta(days=1)),
        "ONE/ONE": ([12345678.9], timedelta(days=1)),
        "é/x/": ([1.15620000005, 0.99999999999, 1e-12], timedelta(days=400)),
    }
    rows = []
    for pair, (closes, step) in series_by_pair.items():
        for i, close in enumerate(closes):
            timestamp = at("2025-10-01T00:05") - step * (len(closes) - i)
            rows.append(
                {
                    "data_source": "odd_source",
                    "currency_pair": pair,
                    "timestamp": timestamp,
                }
                | {"source_kind": "reference_rate", "close": close}
                | {"ingested_at": timestamp + timedelta(days=300 * (i % 50 == 0))}
                | {"updated_at": timestamp + timedelta(days=300 * (i % 10 == 0))}
            )
    return rows


def _make_dated_rates() -> list[dict]:
    valid_row = {"rate_date": "2025-12-01", "base": "ODD", "quote": "USD", "rate": 1.5}
    return [
        *[valid_row] * 80,
        *(
            valid_row | {"rate_date": f"2025-11-{day:02d}", "rate": day / 10}
            for day in range(1, 33)
        ),
        *(valid_row | {"rate": rate} for rate in (None, 0.0, math.nan, math.inf, 1.25)),
        *(valid_row | {"base": base} for base in (None, "odd", "ODD\n", "A/B", "A-B")),
        *(
            valid_row | {"quote": "OLD", "rate_date": day}
            for day in (None, "2025", "2025-09-02")
        ),
        valid_row | {"quote": "NIL", "rate": 0.0},
    ]


def _make_quarantine_entries() -> list[dict]:
    template = (
        '"currency_pair": "eurusd", "source_kind": "reference_rate", "timestamp": "%s"'
    )
    new_record = template % "2025-11-30T10:00:00"
    existing_record = template % "2025-10-01 00:04:59"
    payloads = [
        *_COMMON_BODIES,
        *['{%s, "close": 1.5}' % new_record] * 20,
        '{%s, "close": "1.5"}' % new_record,
        '{%s, "close": 1.5, "currency_pair": 123456}' % new_record,
        '{%s, "close": 1.5, "volume": "lots"}' % existing_record,
    ]
    base_entry = {"data_source": "odd_source", "failure_reason": ": a: b"}
    return [
        base_entry
        | {
            "quarantine_id": _FIRST_ID + n,
            "payload": payload,
            "quarantined_at": at("2025-11-01"),
        }
        for n, payload in enumerate(payloads)
    ]


def write_with_edge_cases(dataset: Dataset, folder: Path) -> Path:
    """Write the tables of `dataset` to `folder` with edge-case rows added, in random row order."""
    requests, responses = _make_requests_and_responses(dataset.rows("providers"))
    rates = _make_rates()
    overrides = [{name: None} for name in rates[0]] + [
        {"close": -2.5},
        {"close": math.inf},
    ]
    decision = {"currency": "EUR", "announced_at": rates[600]["timestamp"]}
    edge_cases_by_table = {
        "fx_requests": requests,
        "fx_responses": responses,
        "fx_arrivals": _make_arrivals(),
        "fx_rates": rates,
        "fx_rate_replica": rates[1:]
        + rates[5:6] * 300
        + [rates[10] | override for override in overrides] * 2,
        "fx_reference_feed": _make_dated_rates(),
        "fx_offline_samples": _make_dated_rates(),
        "fx_quarantine": _make_quarantine_entries(),
        "fx_policy_rates": [
            decision | {"decision_id": _FIRST_ID + n, "rate_pct": rate}
            for n, rate in enumerate([9.0, -0.5, None])
        ],
    }
    for file in dataset.folder.glob("fx_*.parquet"):
        table = pq.read_table(file)
        rows = table.to_pylist() + edge_cases_by_table.get(file.stem, [])
        random.Random(0).shuffle(rows)
        pq.write_table(pa.Table.from_pylist(rows, table.schema), folder / file.name)
    return folder
