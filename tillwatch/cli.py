"""Run a job: tillwatch JOB DATA_DIR [options]. `tillwatch JOB --help` explains the job and its options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime, timedelta
from importlib import import_module
from types import ModuleType, NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame

from tillwatch.policy import Costs
from tillwatch.session import build_session

# Modules in `tillwatch.plans` whose public functions are jobs, in the order they appear in the help output.
_JOB_MODULES = (
    "ingestion",
    "features",
    "datasets",
    "fitting",
    "training",
    "cross_validation",
    "selection",
    "explanation",
    "evaluation",
    "releases",
    "drift",
    "serving",
    "streams",
)

# Maps each supported parameter type to its (parser, metavar) pair.
_OPTION_PARSERS = {
    str: (str, "TEXT"),
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DD[THH:MM]"),
    timedelta: (lambda hours: timedelta(hours=float(hours)), "HOURS"),
    Costs: (
        lambda pair: Costs(*map(float, pair.split(","))),
        "MISSED_FRAUD,FALSE_BLOCK",
    ),
}

JobRegistry = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_fraud_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all fraud jobs, keyed by name."""
    return discover_jobs(
        *(import_module(f"tillwatch.plans.{name}") for name in _JOB_MODULES)
    )


def build_parser(offered: JobRegistry | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and an option for each parameter of a supported type."""
    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (offered or get_fraud_jobs()).items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=job.__doc__)
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, offered: JobRegistry | None = None) -> None:
    """Run the selected job, then write its result to Parquet if `--save` is set, or show its first rows otherwise."""
    options = vars(build_parser(offered).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    job = (offered or get_fraud_jobs())[options.pop("job")]
    output_path = options.pop("save")
    result_df = job(build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(50, truncate=False)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    flag = f"--{parameter.name.replace('_', '-')}"
    is_list = get_origin(param_type) is Sequence
    if param_type is bool:
        subparser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif option_spec := _OPTION_PARSERS.get(
        get_args(param_type)[0] if is_list else param_type
    ):
        subparser.add_argument(
            flag,
            type=option_spec[0],
            metavar=option_spec[1],
            nargs="+" if is_list else None,
            default=parameter.default,
            help="default: %(default)s",
        )
