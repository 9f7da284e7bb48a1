"""Command-line interface: ``python -m starsieve <job> --data-dir <tables> [--output-dir <dir>]``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from starsieve.plans.index import JOBS
from starsieve.session import build_session
from starsieve.sources.sinks import write_table

# Parameter types exposed as CLI options. Parameters of other types keep their defaults.
_OPTION_TYPES = {
    "str": str,
    "str | None": str,
    "int": int,
    "int | None": int,
    "float": float,
}


def _add_job(
    subparsers: argparse._SubParsersAction, job: Callable[..., DataFrame]
) -> None:
    description = inspect.getdoc(job)
    job_parser = subparsers.add_parser(
        job.__name__, help=description.splitlines()[0], description=description
    )
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation in _OPTION_TYPES:
            job_parser.add_argument(
                f"--{name.replace('_', '-')}",
                type=_OPTION_TYPES[parameter.annotation],
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )
    job_parser.add_argument(
        "--save-result", metavar="PATH", help="store the result as Parquet"
    )
    job_parser.set_defaults(job=job)


def main(
    arguments: Sequence[str] | None = None,
    jobs: Sequence[Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run one job and show the first rows of its result."""
    parser = argparse.ArgumentParser(prog="starsieve", description=main.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs:
        _add_job(subparsers, job)
    options = vars(parser.parse_args(arguments))
    job = options.pop("job")
    result_path = options.pop("save_result")
    result_df = job(build_session(), **options)
    (write_table(result_df, result_path) if result_path else result_df).show()
