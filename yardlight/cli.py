"""Command-line interface: ``python -m yardlight <job> --data <folder> [options]``.

A job's options are the keyword-only parameters of its function. The exit code is 1 if a data quality gate fails
or the result contains failed checks, so that a scheduler can detect the failure.
"""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame

from yardlight.errors import JobError
from yardlight.jobs import JOBS
from yardlight.session import build_session, materialize
from yardlight.sinks.table import Table

log = logging.getLogger("yardlight")

# SQL predicates that select the failing rows in each check's result.
FAILURE_CONDITIONS = {
    "carrier_feed_silence": "alert",
    "facility_zero_inbound": "alert",
    "network_dwell_sanity": "investigate",
    "shipment_poll_outages": "recovered_at IS NULL",
    "snapshot_daily_totals": "jump",
    "snapshot_grain_violations": "true",
    "table_health_check": "status <> 'ok'",
}


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime. Input without an offset is assumed to be UTC."""
    value = datetime.fromisoformat(text)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def _get_argparse_kwargs(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, types.UnionType):
        return _get_argparse_kwargs(typing.get_args(annotation)[0])
    if typing.get_origin(annotation) is tuple:
        return {**_get_argparse_kwargs(typing.get_args(annotation)[0]), "nargs": "+"}
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    return {
        "type": {datetime: utc_time, date: date.fromisoformat}.get(
            annotation, annotation
        )
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job.

    Unlike the library, the CLI enables ``strict`` and ``lint`` and sets ``as_of`` to the current time by default.
    """
    cli_defaults = {
        "strict": True,
        "lint": True,
        "as_of": datetime.now(UTC).replace(tzinfo=None, microsecond=0),
    }
    parser = argparse.ArgumentParser(
        prog="yardlight", description="Freight and yard analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data",
            default=".",
            help="folder of the source tables, or catalog:<database>",
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="also publish the result as a table here"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default 20)",
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if parameter.kind is parameter.KEYWORD_ONLY:
                default = cli_defaults.get(name, parameter.default)
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    default=default,
                    **_get_argparse_kwargs(parameter.annotation),
                )
    return parser


def run(
    job: Callable[..., DataFrame],
    data: str,
    save: str | None,
    show: int,
    **options: Any,
) -> int:
    """Run a job, print the first ``show`` rows of its result, and return the exit code."""
    spark = build_session()
    try:
        result = job(spark, data, **options)
        failure_condition = FAILURE_CONDITIONS.get(job.__name__)
        if save:
            result = Table(spark, save).replace(result)
        elif failure_condition:
            result = materialize(result)
    except JobError as error:
        log.error("%s", error)
        return 1
    result.show(show, truncate=False)
    if failure_condition and not result.filter(failure_condition).isEmpty():
        log.error("%s found problems", job.__name__)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the command-line arguments and run the selected job."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    return run(**vars(build_parser().parse_args(argv)))
