"""The data model shared by all jobs: observation key and value columns, job runs and policies."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

SERIES_COLUMNS = ["data_source", "currency_pair"]
KEY_COLUMNS = [*SERIES_COLUMNS, "timestamp"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
NUMERIC_COLUMNS = [*PRICE_COLUMNS, "volume"]
CONTENT_COLUMNS = ["source_kind", *NUMERIC_COLUMNS]
RECORD_COLUMNS = [*KEY_COLUMNS, *CONTENT_COLUMNS]
STORED_COLUMNS = [*RECORD_COLUMNS, "provider_payload_hash", "ingested_at", "updated_at"]

# Records of this version carry lineage columns. Records without lineage are version 1.
RECORD_VERSION = 2
LINEAGE_COLUMNS = [
    "decoder_version",
    "response_id",
    "position",
    "run_id",
    "fetched_at",
    "payload_sha256",
]

# The two kinds of record: a full OHLC bar, or a single published rate stored in `close`.
OHLC = "ohlc"
REFERENCE_RATE = "reference_rate"
SOURCE_KINDS = [OHLC, REFERENCE_RATE]

DEFAULT_LOOKBACK = timedelta(days=30)
RECENT_DAYS = 120


@dataclass(frozen=True)
class JobRun:
    """One execution of a job. Jobs never read the system clock, so every run is reproducible."""

    id: str
    time: datetime

    def __post_init__(self) -> None:
        if self.time.utcoffset() is None:
            raise ValueError(f"the time of run {self.id!r} needs a time zone")


@dataclass(frozen=True)
class BackoffPolicy:
    """The attempt limit and retry delays for one request to one provider."""

    max_attempts: int = 3
    first_wait_ms: int = 250
    longest_wait_ms: int = 2000
    jitter_percent: int = 15


@dataclass(frozen=True)
class CircuitBreakerPolicy:
    """A provider is down after `threshold` consecutive failures, until `cooldown` after the last."""

    threshold: int = 3
    cooldown: timedelta = timedelta(hours=24)

    def __post_init__(self) -> None:
        if self.threshold < 1:
            raise ValueError("the failure threshold must be at least 1")
