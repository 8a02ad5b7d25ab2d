"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from demandgrid import jobs
from demandgrid.queries import get_all_queries
from demandgrid.session import get_or_create_session

JOBS = [
    jobs.preprocess,
    jobs.build_features,
    jobs.train,
    jobs.batch_chain,
    jobs.retrain,
    jobs.evaluate,
    jobs.seed_store,
    jobs.expire_store,
    jobs.publish,
    jobs.check_drift,
    jobs.serve,
    jobs.consume,
    jobs.monitor,
    jobs.serve_stream,
    jobs.service,
    jobs.query,
]

# Keyword arguments for ``add_argument``, keyed by job parameter name.
_OPTIONS = {
    "raw": {"help": "folder of monthly trip files"},
    "zones": {"help": "table of the declared zones"},
    "months": {
        "type": int,
        "nargs": "+",
        "help": "months to read, all twelve by default",
    },
    "file_pattern": {"help": "name of a month's file, with {year} and {month}"},
    "demand": {"help": "table of hourly demand"},
    "features": {"help": "feature table"},
    "registry": {"help": "folder of the run log, the model versions and the snapshots"},
    "store": {"help": "folder of the count store"},
    "messages": {
        "help": "topic of count messages: a folder, or kafka://host:port/topic"
    },
    "requests": {"help": "topic of forecast requests: a folder"},
    "folder": {"help": "folder for all that the job keeps"},
    "progress": {"help": "folder in which the stream saves how far it has got"},
    "output": {"help": "where to write the result"},
    "model_name": {"help": "name of the registered model"},
    "exported": {
        "help": "table of exported tree ensembles to serve, with the registry's profile"
    },
    "version": {"type": int, "help": "model version, the newest by default"},
    "cyclic": {
        "action": "store_true",
        "help": "use sines and cosines of hour and weekday in place of the flags",
    },
    "max_trees": {"type": int, "help": "the most trees to grow"},
    "trigger": {
        "type": datetime.fromisoformat,
        "help": "last hour to train and validate on, now by default",
    },
    "again": {
        "action": "store_true",
        "help": "fit anew even if this trigger has been retrained for",
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "first hour that the model was not fitted on",
    },
    "batch_bytes": {
        "type": int,
        "help": "the most that a micro-batch takes of a backlog, 256 MB per core by default",
    },
    "now": {
        "type": datetime.fromisoformat,
        "help": "the time to measure age from, now by default",
    },
    "retention": {
        "type": lambda days: timedelta(days=float(days)),
        "metavar": "DAYS",
        "help": "how long a store entry counts after its last write",
    },
    "every": {
        "type": lambda seconds: timedelta(seconds=float(seconds)),
        "metavar": "SECONDS",
        "help": "keep running and poll at this interval; by default take what is there and stop",
    },
    "name": {
        "choices": sorted(get_all_queries()),
        "metavar": "QUERY",
        "help": "one of the queries below",
    },
    "data": {"help": "folder of the input tables"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show the first rows of its report, if it returns one."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("demandgrid").setLevel(logging.INFO)
    report = options.pop("job")(get_or_create_session(), **options)
    if isinstance(report, DataFrame):
        report.show(60, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "demandgrid", description="Forecast hourly demand per zone."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    query_list = "\n".join(
        f"{name}\n    {_get_docstring_summary(query)}"
        for name, query in get_all_queries().items()
    )
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=_get_docstring_summary(job),
            description=inspect.getdoc(job),
            epilog=query_list if job is jobs.query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_options(subparser, job)
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _add_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    for name, parameter in inspect.signature(job).parameters.items():
        if name != "spark":
            is_required = parameter.default is parameter.empty
            flag = f"--{name.replace('_', '-')}"
            subparser.add_argument(
                flag, required=is_required, default=argparse.SUPPRESS, **_OPTIONS[name]
            )
