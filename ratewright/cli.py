"""Run a built-in query from the command line.

Every query is a subcommand, and its keyword arguments are the subcommand's options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any

from ratewright.model import CircuitBreakerPolicy, JobRun
from ratewright.operators.scenarios import Simulation
from ratewright.queries.catalog import LOAD_QUERIES, all_queries
from ratewright.session import build_session


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _parse_days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


# Maps each keyword argument, or field of a composite argument, to (flag, parser, help text).
_OPTIONS: dict[str, tuple[str, Callable[[str], Any], str]] = {
    "output_dir": ("--output-dir", str, "folder of the tables that the job writes"),
    "as_of": (
        "--as-of",
        _parse_timestamp,
        "the time taken as now; UTC unless it has an offset",
    ),
    "cutoff": (
        "--cutoff",
        _parse_timestamp,
        "train only on outcomes known before this time",
    ),
    "lookback": (
        "--lookback-days",
        _parse_days,
        "how far behind its mark a series is re-read",
    ),
    "through": ("--through", date.fromisoformat, "the last day to load"),
    "max_attempts": ("--max-attempts", int, "attempts per provider and request"),
    "breaker.threshold": (
        "--threshold",
        int,
        "failures in a row that mark a provider down",
    ),
    "breaker.cooldown": (
        "--cooldown-hours",
        _parse_hours,
        "how long a provider then stays down",
    ),
    "run.id": ("--run-id", str, "the id recorded for this run"),
    "run.time": (
        "--run-time",
        _parse_timestamp,
        "the time of this run; UTC unless it has an offset",
    ),
    "simulation.paths": ("--paths", int, "simulated paths per series"),
    "simulation.horizon": ("--horizon", int, "periods to look ahead"),
    "simulation.seed": ("--seed", int, "seed of the random draws"),
}
_COMPOSITE_OPTIONS = {
    "breaker": CircuitBreakerPolicy,
    "run": JobRun,
    "simulation": Simulation,
}


def _get_query_defaults(query: Callable[..., Any]) -> dict[str, Any]:
    defaults = {}
    for name, value in (query.__kwdefaults__ or {}).items():
        if name in _COMPOSITE_OPTIONS:
            defaults |= {
                f"{name}.{field}": default for field, default in vars(value).items()
            }
        else:
            defaults[name] = value
    return defaults


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per query."""
    parser = argparse.ArgumentParser(prog="ratewright", description=__doc__)
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for name, query in all_queries().items():
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir", help="folder of the input tables")
        subparser.add_argument(
            "--result", help="new Parquet folder for the result; else a preview"
        )
        for option, default in _get_query_defaults(query).items():
            flag, converter, help_text = _OPTIONS[option]
            help_text += "" if default is None else " (default: %(default)s)"
            argument = subparser.add_argument(
                flag,
                dest=option,
                metavar="VALUE",
                type=converter,
                default=default,
                help=help_text,
            )
            # The default output is a scratch directory, which is deleted when the command exits.
            argument.required = option == "output_dir" and query in LOAD_QUERIES
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in the arguments and write or show its result."""
    options = vars(build_parser().parse_args(argv))
    query, data_dir, result_path = (
        options.pop(name) for name in ("query", "data_dir", "result")
    )
    for name, option_cls in _COMPOSITE_OPTIONS.items():
        keys = [option for option in options if option.startswith(f"{name}.")]
        if keys:
            options[name] = option_cls(
                **{key.split(".")[1]: options.pop(key) for key in keys}
            )

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("ratewright").setLevel(logging.INFO)
    result_df = query(build_session(), data_dir, **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=False)
