"""Run any job from the command line: ``python -m rooftree --help``."""

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import is_dataclass
from types import ModuleType
from typing import Any, get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from rooftree.plans import (
    backups,
    cleaning,
    crawl,
    dashboard,
    database,
    loading,
    maps,
    market,
    security,
    trends,
    valuation,
)
from rooftree.session import start_session
from rooftree.streaming import jobs as streaming

JOB_MODULES = (
    crawl,
    cleaning,
    loading,
    database,
    market,
    dashboard,
    maps,
    trends,
    valuation,
    backups,
    security,
    streaming,
)
TEXT_TYPES = (str, str | None)
NUMBER_TYPES = (int, int | None, float)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` with the signature ``(spark, data_dir, ...) -> DataFrame``."""

    def is_job(func: Callable) -> bool:
        signature = inspect.signature(func)
        return (
            list(signature.parameters)[:2] == ["spark", "data_dir"]
            and signature.return_annotation is DataFrame
        )

    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and not name.startswith("_") and is_job(member)
    }


def _from_json_value(value: Any, type_hint: Any) -> Any:
    """Recursively deserialise a parsed JSON value into the dataclass or mapping given by ``type_hint``."""
    if is_dataclass(type_hint):
        field_types = get_type_hints(type_hint)
        return type_hint(
            **{
                name: _from_json_value(item, field_types.get(name))
                for name, item in value.items()
            }
        )
    if get_origin(type_hint) is Mapping:
        return {
            name: _from_json_value(item, get_args(type_hint)[1])
            for name, item in value.items()
        }
    return value


def _get_arg_converter(type_hint: Any) -> Callable[[str], Any]:
    def json_value(text: str) -> Any:
        return _from_json_value(json.loads(text), type_hint)

    return str if type_hint in TEXT_TYPES else json_value


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using its docstring as help text and its parameters as options."""
    parser = argparse.ArgumentParser(
        prog="rooftree", description="Run a job over a data folder on Spark."
    )
    parser.add_argument(
        "--master",
        help="the Spark master; by default that of spark-submit, or else local",
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            converter = _get_arg_converter(parameter.annotation)
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=converter,
                metavar=(
                    "TEXT"
                    if converter is str
                    else "NUMBER" if parameter.annotation in NUMBER_TYPES else "JSON"
                ),
                required=required,
                default=parameter.default,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
            )
    return parser


def main(
    arguments: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Parse the command-line arguments, run the selected job, and print or save its result."""
    options = vars(build_parser(modules).parse_args(arguments))
    master, num_rows, output_path, job_name = (
        options.pop(name) for name in ("master", "show", "save", "job")
    )
    result_df = discover_jobs(modules)[job_name](start_session(master), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(num_rows, truncate=False)
