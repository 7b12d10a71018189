"""From logged provider calls to canonical records."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from ratewright.model import RECORD_COLUMNS, BackoffPolicy, CircuitBreakerPolicy
from ratewright.operators import decoding, failover
from ratewright.operators.breaker import (
    compute_breaker_states,
    calls_while_down,
    replay_requests,
)
from ratewright.operators.quarantine import rejected_records
from ratewright.operators.validation import is_valid
from ratewright.session import run_concurrently
from ratewright.sources.folders import materialize
from ratewright.sources.payloads import FORMATS
from ratewright.sources.tables import overwrite_table


@dataclass(frozen=True)
class ExtractionResult:
    """The calls' verdicts, every request's outcome and failures, and the winners' records."""

    calls: DataFrame
    outcomes: DataFrame
    failures: DataFrame
    records: DataFrame


def materialize_classified_calls(
    responses: DataFrame, providers: DataFrame
) -> DataFrame:
    """The verdict on every call, worked out once for operators that read it repeatedly."""
    return materialize(
        decoding.classify_calls(decoding.decode_responses(responses, providers))
    )


def _materialize_calls_and_shortlists(
    requests: DataFrame, responses: DataFrame, providers: DataFrame
) -> list[DataFrame]:
    return run_concurrently(
        requests.sparkSession,
        lambda: materialize_classified_calls(responses, providers),
        lambda: materialize(failover.shortlist_providers(requests, providers)),
    )


def replay_breaker(
    requests: DataFrame,
    responses: DataFrame,
    providers: DataFrame,
    breaker: CircuitBreakerPolicy,
    folder: str,
) -> DataFrame:
    """Write `calls_while_down`, and return each request's route with its share of those calls."""
    calls, shortlists = _materialize_calls_and_shortlists(
        requests, responses, providers
    )
    states = materialize(compute_breaker_states(calls, providers, breaker))
    while_down = overwrite_table(
        calls_while_down(calls, states), f"{folder}/calls_while_down"
    )
    return replay_requests(shortlists, calls, states, while_down)


def compute_request_outcomes(
    requests: DataFrame,
    responses: DataFrame,
    providers: DataFrame,
    max_attempts: int = BackoffPolicy.max_attempts,
) -> DataFrame:
    """Every request's outcome with its list of failures, without keeping the decoded records."""
    calls, shortlists = _materialize_calls_and_shortlists(
        requests, responses, providers
    )
    tried = materialize(failover.get_attempted_calls(shortlists, calls, max_attempts))
    return failover.with_failure_lists(
        failover.resolve_requests(shortlists, tried), tried
    )


def extract(
    requests: DataFrame,
    responses: DataFrame,
    providers: DataFrame,
    max_attempts: int = BackoffPolicy.max_attempts,
    *,
    tolerate_invalid: bool = False,
    every_call: bool = True,
    formats: decoding.Formats = FORMATS,
) -> ExtractionResult:
    """Decode and validate the answers in one pass, then pick each request's winner.

    Without `every_call`, calls that cannot win may be skipped and then have no verdict.
    """
    shortlists = materialize(failover.shortlist_providers(requests, providers))
    if not every_call:
        responses = failover.filter_candidate_responses(
            responses, shortlists, max_attempts
        )
    decoded = materialize(decoding.decode_responses(responses, providers, formats))
    calls = materialize(
        decoding.classify_calls(decoded, tolerate_invalid=tolerate_invalid)
    )
    tried = materialize(failover.get_attempted_calls(shortlists, calls, max_attempts))
    return ExtractionResult(
        calls=calls,
        outcomes=failover.resolve_requests(shortlists, tried),
        failures=tried.dropna(subset="failure"),
        records=decoding.extract_records(
            failover.filter_to_winning_calls(decoded, tried)
        ),
    )


def write_extraction(extraction: ExtractionResult, folder: str) -> DataFrame:
    """Write `winning_records`, `request_outcomes` and `request_failures`; return the first."""
    records = extraction.records.select(
        "request_id", "response_id", "position", *RECORD_COLUMNS
    )
    written, *_ = run_concurrently(
        records.sparkSession,
        lambda: overwrite_table(records, f"{folder}/winning_records"),
        lambda: overwrite_table(extraction.outcomes, f"{folder}/request_outcomes"),
        lambda: overwrite_table(extraction.failures, f"{folder}/request_failures"),
    )
    return written


def land_records(
    responses: DataFrame,
    providers: DataFrame,
    folder: str,
    run_time: datetime,
    formats: decoding.Formats = FORMATS,
) -> DataFrame:
    """Write every call's valid records to `raw_records` and the others to `raw_quarantine`.

    Returns all records with their `failure_reason`.
    """
    records = materialize(decoding.decode_records(responses, providers, formats))
    valid = records.filter(is_valid()).select(decoding.RAW_RECORD_COLUMNS)
    run_concurrently(
        responses.sparkSession,
        lambda: overwrite_table(valid, f"{folder}/raw_records"),
        lambda: overwrite_table(
            rejected_records(records, run_time), f"{folder}/raw_quarantine"
        ),
    )
    return records.select(*decoding.RAW_RECORD_COLUMNS, "failure_reason")
