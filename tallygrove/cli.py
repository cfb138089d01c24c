"""Run one batch job or stream from the command line."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallygrove.plans import (
    analysis,
    evaluation,
    ingest,
    scoring,
    synthetic,
    training,
    warehouse,
)
from tallygrove.plans.ingest.deliveries import load_delivery
from tallygrove.plans.warehouse.refresh import merge_delivery
from tallygrove.session import start_session
from tallygrove.streaming.catalog import run_stream

PACKAGES = (ingest, warehouse, training, scoring, evaluation, analysis, synthetic)
JOBS: list[Callable[..., DataFrame]] = [
    *(getattr(package, name) for package in PACKAGES for name in package.__all__),
    load_delivery,
    merge_delivery,
    run_stream,
]
OPTION_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "bool": {"action": "store_true"},
}


def build_parser(jobs: Sequence[Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each str, int or bool parameter."""
    parser = argparse.ArgumentParser(prog="tallygrove", description=__doc__)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in jobs:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--result-dir", help="a new folder for the result; without one it is shown"
        )
        for name, parameter in inspect.signature(job).parameters.items():
            if (
                type_name := parameter.annotation.removesuffix(" | None")
            ) in OPTION_KWARGS_BY_TYPE:
                subparser.add_argument(
                    "--" + name.replace("_", "-"),
                    required=parameter.default is parameter.empty,
                    default=argparse.SUPPRESS,
                    **OPTION_KWARGS_BY_TYPE[type_name],
                )
    return parser


def main(
    argv: Sequence[str] | None = None, jobs: Sequence[Callable[..., DataFrame]] = JOBS
) -> None:
    options = vars(build_parser(jobs).parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result_dir")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallygrove").setLevel(logging.INFO)

    result_df = job(start_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(60, truncate=40)
