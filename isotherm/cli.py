"""Load, clean, audit and analyze temperatures and country indicators on Spark."""

import argparse
import inspect
import logging
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from isotherm.jobs import JOB_GROUPS, discover_jobs
from isotherm.plans.adhoc import query_warehouse, superseded_folders
from isotherm.plans.builds import build_indicators, build_temperatures, load_csv
from isotherm.plans.curation import trial_curation
from isotherm.session import build_session
from isotherm.sources.csv_files import write_csv
from isotherm.sources.warehouse import TableExistsError, TableNotFoundError, Warehouse
from isotherm.streaming.runner import Pace

_WAREHOUSE_COMMANDS = (
    build_temperatures,
    build_indicators,
    load_csv,
    trial_curation,
    query_warehouse,
    superseded_folders,
)
COMMAND_GROUPS = {
    "Whole warehouse": {command.__name__: command for command in _WAREHOUSE_COMMANDS},
    **{title: discover_jobs(*modules) for title, modules in JOB_GROUPS.items()},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print or write its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("isotherm").setLevel(logging.INFO)
    spark = build_session()
    arg_values = {**vars(args), "spark": spark}
    if "warehouse" in args:
        arg_values["warehouse"] = Warehouse(spark, args.warehouse, args.prefix)
    if "interval" in args:
        arg_values["pace"] = Pace(args.interval, args.max_files_per_batch)
    parameters = inspect.signature(args.command).parameters
    try:
        result = args.command(**{name: arg_values[name] for name in parameters})
    except (TableExistsError, TableNotFoundError) as exc:
        raise SystemExit(f"isotherm: {exc}") from exc
    if not isinstance(result, DataFrame):
        print(*result, sep="\n")
    elif not args.output:
        result.show(args.show, truncate=False)
    elif args.output.endswith(".csv"):
        write_csv(result, args.output)
    else:
        result.write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="isotherm",
        description=__doc__,
        epilog=_format_command_overview(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(
        required=True, metavar="COMMAND", help="one of those below"
    )
    for group in COMMAND_GROUPS.values():
        for name, command in group.items():
            _add_command_arguments(
                subparsers.add_parser(name, description=inspect.getdoc(command)),
                command,
            )
    return parser


def _format_command_overview() -> str:
    lines = []
    for title, group in COMMAND_GROUPS.items():
        lines.append(f"\n{title}:")
        for name, command in group.items():
            lines.append(f"  {name}\n      {inspect.getdoc(command).splitlines()[0]}")
    return "\n".join(lines)


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add CLI arguments derived from the command's function signature."""
    parser.set_defaults(command=command)
    signature = inspect.signature(command)
    for parameter in signature.parameters.values():
        if parameter.name == "warehouse":
            parser.add_argument(
                "--warehouse", required=True, help="folder of the stored tables"
            )
            parser.add_argument(
                "--prefix", default="", help="start of its catalog namespaces"
            )
        elif parameter.name == "pace":
            parser.add_argument(
                "--interval", help="keep looking for files, such as '5 minutes'"
            )
            parser.add_argument("--max-files-per-batch", type=int)
        elif parameter.name != "spark":
            _add_plain_argument(parser, parameter)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output", help="new folder for the result: Parquet, or CSV if *.csv"
        )
        parser.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )


def _add_plain_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    arg_type = parameter.annotation
    if typing.get_origin(arg_type) in (typing.Union, types.UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if parameter.default is parameter.empty:
        if parameter.kind is parameter.KEYWORD_ONLY:
            parser.add_argument(flag, required=True, type=arg_type)
        else:
            parser.add_argument(parameter.name, type=arg_type)
        return
    kwargs_by_type = {
        bool: {"action": argparse.BooleanOptionalAction},
        date: {"type": date.fromisoformat},
        Sequence[str]: {"nargs": "+"},
    }
    kwargs = kwargs_by_type.get(arg_type, {"type": arg_type})
    parser.add_argument(
        flag, default=parameter.default, help="default: %(default)s", **kwargs
    )
