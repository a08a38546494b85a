"""Command-line interface: ``python -m feverline PLAN DATA_DIR [options]``. Each plan is a subcommand."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feverline.plans import (
    backtest,
    experiments,
    features,
    refresh,
    search,
    signals,
    surveillance,
)
from feverline.session import build_session
from feverline.sources.exports import JsonExport
from feverline.sources.store import StoredTable

# The argparse settings for each optional plan parameter.
OPTIONS = {
    "destination": {
        "help": "folder for the plan's tables and exports; give the same one to update or resume"
    },
    "first_epiweek": {"type": int, "help": "first week to keep, as YYYYWW"},
    "last_epiweek": {"type": int, "help": "last week to keep, as YYYYWW"},
    "strict": {
        "action": "store_true",
        "help": "stop at the first response that is not usable",
    },
    "day": {"type": date.fromisoformat, "help": "the day to go back to, as yyyy-MM-dd"},
    "keywords": {
        "nargs": "+",
        "help": "the keywords to keep, spelt as in the extracts",
    },
    "as_of": {
        "type": date.fromisoformat,
        "help": "the extract to use instead of the newest, as yyyy-MM-dd",
    },
    "compressed": {
        "action": argparse.BooleanOptionalAction,
        "help": "whether to gzip the exported records",
    },
    "view_name": {"help": "name of the view"},
    "namespace": {
        "help": "database of the catalog in which tables and the view are named"
    },
    "min_surge": {
        "type": float,
        "help": "points above its baseline from which a value is a surge",
    },
    "peak_share": {
        "type": float,
        "help": "share of the way from the quiet level to the usual peak that marks a wave",
    },
    "min_quiet_weeks": {
        "type": int,
        "help": "quiet weeks that a series needs for a threshold",
    },
    "min_season_weeks": {
        "type": int,
        "help": "weeks with a rate that a season needs to be learned from",
    },
    "per_model": {"type": int, "help": "rows to list for each model"},
    "seed": {"type": int, "help": "seed of the resampling"},
    "in_regions": {"nargs": "+", "type": int, "help": "only these regions"},
    "in_seasons": {"nargs": "+", "type": int, "help": "only these seasons"},
    "groups": {"type": int, "help": "number of clusters"},
    "alphas": {"nargs": "+", "type": float, "help": "strengths of the lasso"},
    "observed_weeks": {
        "type": int,
        "help": "weeks of a season that are known when its peak is forecast",
    },
    "train_seasons": {"nargs": "+", "type": int, "help": "the seasons to train on"},
    "delay": {
        "type": int,
        "help": "age in weeks of the newest illness rate that a model may use",
    },
    "confidence": {
        "type": float,
        "help": "share of the rates that an interval is meant to hold",
    },
    "run_id": {
        "help": "name of this run; another attempt under the same name skips finished stages"
    },
    "files_per_batch": {"type": int, "help": "most files to take in one micro-batch"},
}


def get_available_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public plan functions, keyed by name."""
    return {
        name: plan
        for module in (
            surveillance,
            search,
            features,
            backtest,
            signals,
            experiments,
            refresh,
        )
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per plan and one option per optional plan parameter."""
    parser = argparse.ArgumentParser(
        prog="feverline", description="Run a plan over the tables in a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in get_available_plans().items():
        description = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(plan=plan)
        subparser.add_argument("data_dir", help="folder with the input tables")
        for option in list(inspect.signature(plan).parameters)[2:]:
            subparser.add_argument(
                f"--{option.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **OPTIONS[option],
            )
        output = subparser.add_mutually_exclusive_group()
        output.add_argument(
            "--to-table",
            metavar="PATH",
            help="store the result as a table instead of previewing it",
        )
        output.add_argument(
            "--to-json",
            metavar="PATH",
            help="export the result as JSON records instead",
        )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected plan, then store, export or preview its result."""
    options = dict(vars(args))
    plan, to_table, to_json = (
        options.pop(name) for name in ("plan", "to_table", "to_json")
    )
    result = plan(spark, **options)
    if to_table:
        table = StoredTable(spark, to_table)
        table.replace(result)
        table.report_rows()
    elif to_json:
        JsonExport(spark, to_json).write(result)
    else:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feverline").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args)
