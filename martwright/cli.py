"""Command-line interface: ``python -m martwright JOB --option value``. Options come from each job's signature."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import get_type_hints

from pyspark.sql import DataFrame

from martwright.jobs import JOBS
from martwright.session import build_session
from martwright.sources.scratch import discarding_scratch

_OPTION_TYPES = {
    int: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[datetime]: {"type": datetime.fromisoformat, "nargs": "+"},
}

_OPTION_HELP = {
    "input_dir": "the folder with the delivered tables",
    "output_dir": "the folder to publish to",
    "warehouse_dir": "the folder with the warehouse",
    "mart_dir": "the folder with the mart, if not that of the warehouse",
    "load_time": "the load_dttm of the rows written, as in 2025-01-01T03:00",
    "run_time": "the time of this refresh, as in 2025-01-01T03:00",
    "bundle": "the one table that holds all source tables, if they are delivered that way",
    "batch_bytes": "the most input that one batch takes from one table",
}

# Scheduled runs must specify their output directory and timestamp; the defaults are only for experimentation.
_ALWAYS_REQUIRED = ("output_dir", "load_time", "run_time")


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    job, result_dir, show_rows = (
        args.pop(name) for name in ("job", "result_dir", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("martwright").setLevel(logging.INFO)

    with discarding_scratch():
        result_df = job(build_session(f"martwright {job.__name__}"), **args)
        if result_dir:
            result_df.write.parquet(result_dir, mode="errorifexists")
        # Publishing jobs have already written their output, so evaluate their result only on request.
        if show_rows or not (result_dir or "output_dir" in args):
            result_df.show(show_rows or 20, truncate=60)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="martwright", description="Warehouse loads, marts, audits and reports."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for job in JOBS:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        _add_options(subparser, job)
        subparser.add_argument(
            "--result-dir", help="write the job's result to this new folder, as Parquet"
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print this many rows of the job's result",
        )
    return parser


def _add_options(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        required = (
            parameter.default is parameter.empty or parameter.name in _ALWAYS_REQUIRED
        )
        default = None if required else parameter.default
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            required=required,
            default=default,
            help=_OPTION_HELP.get(parameter.name, "")
            + ("" if default is None else " (default: %(default)s)"),
            **_OPTION_TYPES.get(hints[parameter.name], {}),
        )
