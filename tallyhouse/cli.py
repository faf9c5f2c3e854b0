"""Command-line interface with one subcommand per job, exposing the job's keyword arguments as options."""

import argparse
import inspect
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType

from tallyhouse.registry import get_all_jobs
from tallyhouse.session import build_session

_ARG_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] | None = None
) -> None:
    jobs = jobs or get_all_jobs()
    args = vars(build_parser(jobs).parse_args(argv))
    job_name, output_path, num_rows = (
        args.pop(name) for name in ("job", "save", "show")
    )
    result = jobs[job_name](build_session(), **args)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(num_rows, truncate=60)


def build_parser(jobs: Mapping[str, Callable] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Run a report or job."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result as Parquet to this new folder",
        )
        subparser.add_argument(
            "--show",
            metavar="ROWS",
            type=int,
            default=20,
            help="otherwise print this many rows",
        )
    return parser


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter as a CLI argument. Required parameters are positional; nullable options accept 'none'."""
    if parameter.default is parameter.empty:
        parser.add_argument(parameter.name)
        return
    annotation = parameter.annotation
    type_args = typing.get_args(parameter.annotation)
    if annotation is bool:
        options = {"action": argparse.BooleanOptionalAction}
    elif isinstance(annotation, UnionType) and NoneType in type_args:
        options = {
            "type": lambda text: (
                None
                if text == "none"
                else _ARG_PARSERS.get(type_args[0], type_args[0])(text)
            )
        }
    elif typing.get_origin(annotation) is Sequence:
        options = {"type": type_args[0], "nargs": "+"}
    else:
        options = {"type": _ARG_PARSERS.get(annotation, annotation)}
    flag = f"--{parameter.name.replace('_', '-')}"
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **options
    )
