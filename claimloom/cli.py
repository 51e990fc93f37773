"""Command-line interface: ``python -m claimloom JOB DATA_DIR [options]``.

Options are generated from each job's function signature.
"""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import get_args, get_origin

from claimloom.modes import Mode
from claimloom.plans.catalog import (
    JOB_MODULES,
    LOCATION_ARGS,
    STEP_MODULES,
    discover_jobs,
)
from claimloom.rosters.rules import RosterRules
from claimloom.session import build_session
from claimloom.sources.extracts import write_extract

_OPTION_TYPES = {str: str, int: int, float: float, date: date.fromisoformat, Mode: Mode}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = (
        get_args(parameter.annotation)[0]
        if parameter.default is None
        else parameter.annotation
    )
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name, help=LOCATION_ARGS.get(parameter.name))
    elif param_type is bool:
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif get_origin(param_type) is dict:
        parser.add_argument(flag, type=json.loads, metavar="JSON")
    elif param_type is RosterRules:
        parser.set_defaults(rules=parameter.default)
        parser.add_argument(
            "--intended",
            action="store_true",
            help="apply the rules as intended, not as written",
        )
        parser.add_argument(
            "--email-domain",
            default=parameter.default.email_domain,
            help="of stand-in addresses",
        )
    elif param_type in _OPTION_TYPES:
        parser.add_argument(
            flag,
            type=_OPTION_TYPES[param_type],
            default=parameter.default,
            help="default: %(default)s",
        )


def add_job_parser(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    _, source, *parameters = inspect.signature(job).parameters.values()
    parser.add_argument(source.name, help=LOCATION_ARGS[source.name])
    for parameter in parameters:
        _add_option(parser, parameter)
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result to a new folder instead of showing it",
    )
    parser.add_argument(
        "--format",
        choices=["parquet", "csv"],
        default="parquet",
        help="format for --save",
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimloom", description="Run one job over a folder of input tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs(JOB_MODULES).items():
        add_job_parser(subparsers, name, job)
    step_parser = subparsers.add_parser("step", help="Run a single step of a job.")
    step_subparsers = step_parser.add_subparsers(required=True, metavar="STEP")
    for name, step in discover_jobs(STEP_MODULES).items():
        add_job_parser(step_subparsers, name, step)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    file_format = options.pop("format")
    if "rules" in options:
        rules = replace(options["rules"], email_domain=options.pop("email_domain"))
        options["rules"] = rules.as_intended() if options.pop("intended") else rules
    result = job(build_session(), **options)
    if output_path:
        write_extract(result, output_path, file_format)
    else:
        result.show(truncate=False)
