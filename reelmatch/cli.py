"""Command-line interface that exposes each plan as a subcommand and its parameters as options."""

from __future__ import annotations

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Iterable, Mapping, Sequence
from types import ModuleType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from reelmatch import plans
from reelmatch.session import build_session
from reelmatch.sources.scratch import cleanup_scratch
from reelmatch.streaming.sources import StreamSettings

Plan = Callable[..., DataFrame]


def get_all_plans() -> dict[str, Plan]:
    """Return all plans in `reelmatch.plans`, keyed by name."""
    return discover_plans(
        importlib.import_module(info.name)
        for info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    )


def discover_plans(modules: Iterable[ModuleType]) -> dict[str, Plan]:
    """Return the public functions in `modules` that take `(spark, data_dir)`, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(offered: Mapping[str, Plan] | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmatch", description="Run a query or job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in sorted((offered or get_all_plans()).items()):
        description = inspect.getdoc(plan)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(plan=plan)
        subparser.add_argument(
            "--data-dir",
            nargs="+",
            required=True,
            help="folders of input tables, newest first",
        )
        subparser.add_argument(
            "--result", help="a new folder for the result; by default it is shown"
        )
        _add_options(subparser, plan)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the plan selected by `args`, then write its result as Parquet or show it."""
    options = dict(vars(args))
    plan, data_dir, result_path = map(options.pop, ["plan", "data_dir", "result"])
    if "settings" in inspect.signature(plan).parameters:
        field_names = [field.name for field in dataclasses.fields(StreamSettings)]
        options["settings"] = StreamSettings(
            **{name: options.pop(name) for name in field_names}
        )
    result = plan(spark, data_dir, **options)
    if result_path:
        result.write.parquet(result_path)
    else:
        result.show(truncate=60)


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Plan] | None = None
) -> None:
    args = build_parser(offered).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelmatch").setLevel(logging.INFO)
    with build_session(f"reelmatch {args.plan.__name__}") as spark:
        try:
            run(spark, args)
        finally:
            cleanup_scratch(spark)


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    """Add an option for each parameter of `target` that has a simple type and a default."""
    hints = get_type_hints(target)
    for name, parameter in inspect.signature(target).parameters.items():
        hint, default = hints[name], parameter.default
        flag = "--" + name.replace("_", "-")
        value_type = (get_args(hint) or [hint])[0]
        if hint is StreamSettings:
            _add_options(parser, StreamSettings)
        elif name == "output_dir":
            parser.add_argument(flag, required=True, help="where the job's tables go")
        elif get_origin(hint) is Mapping and get_args(hint) == (str, str):
            parser.add_argument(flag, type=json.loads, default={}, help="a JSON object")
        elif get_origin(hint) is Mapping:
            continue
        elif hint is bool:
            parser.add_argument(flag, action="store_true")
        elif default is not parameter.empty and value_type in (int, float, str):
            parser.add_argument(
                flag,
                type=(
                    _optional_type(value_type)
                    if type(None) in get_args(hint)
                    else value_type
                ),
                nargs="+" if get_origin(hint) is Sequence else None,
                default=default,
                help="default: %(default)s",
            )


def _optional_type(value_type: type) -> Callable[[str], object]:
    return lambda text: None if text == "none" else value_type(text)
