"""Command-line interface with one subcommand per job, for use from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from commerce_marts import commands
from commerce_marts.plans.loading import LoadOptions, MalformedFilesError
from commerce_marts.plans.models import ALL_MODELS, BUSINESS_MODELS
from commerce_marts.plans.pages import PAGES
from commerce_marts.plans.quality import QualityGateError
from commerce_marts.queries.registry import discover_queries
from commerce_marts.session import build_session
from commerce_marts.sources.warehouse import Warehouse

logger = logging.getLogger("commerce_marts")

WAREHOUSE_COMMANDS = (
    commands.run,
    commands.load,
    commands.watch,
    commands.listen,
    commands.append,
    commands.import_facts,
    commands.merge,
    commands.correct,
    commands.quarantine,
    commands.replay,
    commands.follow,
    commands.build,
    commands.refresh,
    commands.check,
    commands.publish,
    commands.repair,
    commands.compact,
    commands.recover,
    commands.list_expired,
    commands.export_reports,
    commands.export_orders,
    commands.show_page,
    commands.show_order,
    commands.show_month,
)

# Maps each command parameter to its CLI name or flag and its ``add_argument`` keyword arguments.
ARGUMENTS = {
    "warehouse": ("warehouse", {"help": "folder that holds the stored tables"}),
    "landing": ("landing", {"help": "folder of JSON order files"}),
    "data_dir": ("data_dir", {"help": "folder of input tables, or a warehouse"}),
    "source": (
        "source",
        {"help": "folder that holds fact_orders and fact_order_items"},
    ),
    "target": ("target", {"help": "folder to export to"}),
    "table": ("table", {"choices": tuple(commands.LIVE_TABLES)}),
    "page": ("page", {"choices": tuple(PAGES)}),
    "order_id": ("order_id", {}),
    "year": ("year", {"type": int}),
    "month": ("month", {"type": int, "choices": range(1, 13), "metavar": "month"}),
    "load_id": (
        "--load-id",
        {"help": "names the load, so that a rerun does not repeat it"},
    ),
    "interval": (
        "--interval",
        {"help": "keep running, with a batch this often: '1 minute'"},
    ),
    "refresh": (
        "--refresh",
        {"action": "store_true", "help": "also update the stored marts"},
    ),
    "days": (
        "--days",
        {"type": float, "default": 7, "help": "keep replaced data this long"},
    ),
    "formats": (
        "--time-format",
        {
            "action": "append",
            "default": [],
            "dest": "formats",
            "help": "also read e.g. dd/MM/yyyy",
        },
    ),
    "select": (
        "--select",
        {
            "nargs": "+",
            "choices": ALL_MODELS,
            "default": BUSINESS_MODELS,
            "metavar": "MODEL",
        },
    ),
}
# These flags are combined into the ``LoadOptions`` passed as the ``how`` parameter.
LOAD_OPTION_ARGUMENTS = (
    (
        "--standard-fields",
        {"action": "store_true", "help": "ignore the fields that senders add"},
    ),
    (
        "--strict",
        {"action": "store_true", "help": "load nothing if a file is malformed"},
    ),
    ARGUMENTS["formats"],
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 1 if the data failed a check, else 0."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = _execute_command(build_session(args.master), args)
    except (MalformedFilesError, QualityGateError) as error:
        logger.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.rows, truncate=60)
    return 0


def _execute_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    if args.command is None:
        return discover_queries()[args.name](spark, args.data_dir)
    params = {
        **vars(args),
        "warehouse": Warehouse(spark, args.warehouse, args.database),
    }
    if "strict" in args:
        params["how"] = LoadOptions(not args.standard_fields, args.strict, args.formats)
    return args.command(
        *(params[name] for name in inspect.signature(args.command).parameters)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="commerce-marts", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "--database", help="catalog database that names the stored tables"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many result rows to show"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in WAREHOUSE_COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters:
            _add_argument(subparser, parameter)
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over input tables."
    )
    query_parser.set_defaults(command=None)
    query_names = sorted(discover_queries())
    query_parser.add_argument(
        "name", choices=query_names, metavar="name", help="one of %(choices)s"
    )
    _add_argument(query_parser, "data_dir")
    return parser


def _add_argument(parser: argparse.ArgumentParser, parameter: str) -> None:
    for arg_name, kwargs in (
        LOAD_OPTION_ARGUMENTS if parameter == "how" else [ARGUMENTS[parameter]]
    ):
        parser.add_argument(arg_name, **kwargs)
