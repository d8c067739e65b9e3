"""Run any job from the command line or from a scheduler.

A job is a function whose first parameters are ``spark`` and ``landing_dir``. Its subcommand is
``<package>.<function>``, with options generated from its keyword-only parameters and help text
from its docstring, so adding a job requires no change here.
"""

import argparse
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Iterable, Sequence
from dataclasses import fields, is_dataclass, replace
from functools import partial
from importlib import import_module
from types import UnionType

from pyspark.sql import DataFrame, SparkSession

import scorelake
from scorelake.settings import Settings

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("mlb", "nfl", "nba", "nhl", "cross_sport", "quality", "streaming")
SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so filters on fetched_at skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def find_jobs() -> dict[str, Job]:
    """Every job of the library, under names such as ``mlb.weekly_refresh``."""
    jobs = {}
    for package in _JOB_PACKAGES:
        package_paths = import_module(f"scorelake.{package}").__path__
        for module in pkgutil.iter_modules(package_paths, f"scorelake.{package}."):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                leading_params = list(inspect.signature(func).parameters)[:2]
                if func.__module__ == module.name and leading_params == [
                    "spark",
                    "landing_dir",
                ]:
                    jobs[f"{package}.{name}"] = func
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, and print its result or write it as Parquet."""
    jobs = find_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    job_name, output_dir, num_rows, overrides = map(
        options.pop, ("job", "output", "show", "conf")
    )
    setting_names = [field.name for field in fields(Settings) if field.name in options]
    settings = Settings(**{option: options.pop(option) for option in setting_names})

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("scorelake").setLevel(logging.INFO)
    config = SESSION_CONFIG | dict(override.split("=", 1) for override in overrides)
    builder = SparkSession.builder.appName(f"scorelake {job_name}").config(map=config)
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    result_df = jobs[job_name](spark, settings=settings, **options)
    if output_dir:
        result_df.write.parquet(output_dir)
    else:
        result_df.show(num_rows, truncate=40)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scorelake", description=scorelake.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        command.add_argument(
            "landing_dir", help="the folder that holds the landed feeds"
        )
        command.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        command.add_argument(
            "--show", type=int, default=20, help="rows to print without --output"
        )
        command.add_argument(
            "--conf", action="append", default=[], help="Spark option: KEY=VALUE"
        )
        for title, target in (("job options", job), ("settings", Settings)):
            group = command.add_argument_group(title)
            for parameter in inspect.signature(target).parameters.values():
                if (
                    parameter.kind is parameter.KEYWORD_ONLY
                    and parameter.name != "settings"
                ):
                    flag = "--" + parameter.name.replace("_", "-")
                    group.add_argument(
                        flag,
                        default=argparse.SUPPRESS,
                        **_get_argument_options(parameter),
                    )
    return parser


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    """Derive ``add_argument`` options from a parameter's type annotation and default."""
    param_type = parameter.annotation
    default = parameter.default
    if isinstance(param_type, UnionType):
        param_type = typing.get_args(param_type)[0]
    options = {"required": default is parameter.empty}
    if isinstance(default, str | int | float | Sequence) or is_dataclass(default):
        options["help"] = f"default: {default}"

    if param_type is bool:
        return options | {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(param_type) in (Sequence, Iterable):
        return options | {"nargs": "+", "type": typing.get_args(param_type)[0]}
    if is_dataclass(param_type):
        return options | {
            "metavar": "JSON",
            "type": partial(_apply_json_overrides, default),
        }
    return options | {"type": param_type}


def _apply_json_overrides(default: object, changes: str) -> object:
    return replace(default, **json.loads(changes))
