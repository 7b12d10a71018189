"""Streaming jobs over the call log: response decoding and provider failover resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratewright.model import BackoffPolicy
from ratewright.operators import decoding, failover
from ratewright.operators.relational import lookup_join
from ratewright.operators.validation import is_valid
from ratewright.session import run_concurrently
from ratewright.sources import schemas
from ratewright.sources.folders import materialize
from ratewright.sources.tables import Table, partition_by_day, partition_by_month
from ratewright.streaming.runtime import start_stream, filter_to_batch_range

_CALL_SCHEMA = "response_id bigint, request_id bigint, run_id string, attempt int, fetched_at timestamp"
_RAW_RECORDS_SCHEMA = f"{_CALL_SCHEMA}, position int, {schemas.RECORD}"
_CALL_RESULTS_SCHEMA = f"""
    {_CALL_SCHEMA}, {schemas.SERIES}, transport_error string, row_count bigint, invalid_count bigint,
    error_category string"""
_REQUEST_SCHEMA = "request_id bigint, requested_at timestamp, currency_pair string"
_SHORTLISTS_SCHEMA = f"{_REQUEST_SCHEMA}, eligible array<string>"
_OUTCOMES_SCHEMA = f"""
    {_REQUEST_SCHEMA}, provider string, response_id bigint, record_count bigint, failure_count bigint,
    status string"""


class DecodeStream:
    """Idempotently appends valid records to `raw_records` and failed calls to `failed_calls`."""

    def __init__(self, spark: SparkSession, folder: str, providers: DataFrame) -> None:
        self._folder, self._providers = folder, providers
        partitions = partition_by_day("fetched_at")
        self.raw_records = Table(
            spark, f"{folder}/raw_records", _RAW_RECORDS_SCHEMA, partitions
        )
        self.failed_calls = Table(
            spark, f"{folder}/failed_calls", _CALL_RESULTS_SCHEMA, partitions
        )

    def start(
        self, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if one exists."""
        return start_stream(responses, self.handle, self._folder, interval)

    def handle(self, responses: DataFrame, batch_id: int) -> None:
        """Decode a micro-batch of responses and write those that are not already stored."""
        decoded = materialize(decoding.decode_responses(responses, self._providers))
        failed_calls = decoding.classify_calls(decoded).filter(
            F.isnotnull("error_category")
        )
        valid_records = decoding.extract_records(decoded.filter(is_valid()))
        run_concurrently(
            responses.sparkSession,
            lambda: self.raw_records.add_missing(valid_records, ["response_id"]),
            lambda: self.failed_calls.add_missing(failed_calls, ["response_id"]),
        )


class FailoverStream:
    """Incrementally updates `outcomes` as requests and their calls arrive in any order.

    Either side can be arbitrarily late, so both are persisted, excluding response bodies.
    Each micro-batch recomputes the outcomes of the requests it affects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        providers: DataFrame,
        max_attempts: int = BackoffPolicy.max_attempts,
    ) -> None:
        self._folder = folder
        self._providers = providers
        self._max_attempts = max_attempts
        self._shortlists = Table(
            spark, f"{folder}/shortlists", _SHORTLISTS_SCHEMA, order=["request_id"]
        )
        self._calls = Table(
            spark, f"{folder}/calls", _CALL_RESULTS_SCHEMA, order=["request_id"]
        )
        self.outcomes = Table(
            spark,
            f"{folder}/outcomes",
            _OUTCOMES_SCHEMA,
            partition_by_month("requested_at"),
        )

    def start(
        self, requests: DataFrame, responses: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start both streams as one query so they share a checkpoint and a single writer."""
        events = requests.select(
            "request_id", F.struct("*").alias("request")
        ).unionByName(
            responses.select("request_id", F.struct("*").alias("response")),
            allowMissingColumns=True,
        )
        return start_stream(events, self.handle, self._folder, interval)

    def handle(self, events: DataFrame, batch_id: int) -> None:
        """Persist a micro-batch of requests and calls, then upsert the affected outcomes."""
        spark = events.sparkSession
        requests, responses = (
            events.filter(F.isnotnull(side)).select(f"{side}.*")
            for side in ("request", "response")
        )

        def persist_calls() -> None:
            decoded = decoding.decode_responses(responses, self._providers)
            self._calls.add_missing(
                materialize(decoding.classify_calls(decoded)), ["response_id"]
            )

        def persist_requests() -> None:
            deduplicated = requests.dropDuplicates(["request_id"])
            shortlists = failover.shortlist_providers(deduplicated, self._providers)
            self._shortlists.add_missing(materialize(shortlists), ["request_id"])

        *_, affected_ids = run_concurrently(
            spark,
            persist_calls,
            persist_requests,
            lambda: materialize(events.select("request_id").distinct()),
        )

        def read_affected(table: Table) -> DataFrame:
            candidates = filter_to_batch_range(table.read(), affected_ids, "request_id")
            return materialize(
                lookup_join(candidates, affected_ids, ["request_id"], "semi")
            )

        shortlists, calls = run_concurrently(
            spark,
            lambda: read_affected(self._shortlists),
            lambda: read_affected(self._calls),
        )
        attempted_calls = failover.get_attempted_calls(
            shortlists, calls, self._max_attempts
        )
        outcomes = materialize(failover.resolve_requests(shortlists, attempted_calls))
        self.outcomes.upsert(outcomes, ["request_id"])
