"""Command-line interface: one subcommand per job, plus three data directory utilities."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from chargelens.errors import ChargelensError, WriteError
from chargelens.functions.geo import Position
from chargelens.operators.dashboards import Selection
from chargelens.operators.proximity import Metric
from chargelens.plans.catalog import JOBS, Job
from chargelens.session import build_session
from chargelens.sources.county_names import build_hungarian_aliases
from chargelens.sources.store import Store
from chargelens.sources.tables import read_table, list_tables

log = logging.getLogger(__name__)


def sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement with the data directory's tables registered as temp views."""
    for name in filter(str.isidentifier, list_tables(spark, data_dir)):
        read_table(spark, data_dir, name).createOrReplaceTempView(name)
    return spark.sql(statement)


def add_county_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the built-in Hungarian county alias table, failing if one already exists."""
    if "county_aliases" in list_tables(spark, data_dir):
        raise WriteError(f"{data_dir} already has a county_aliases table")
    with Store(spark, data_dir).transaction() as output:
        output.replace("county_aliases", build_hungarian_aliases(spark))
    return output.read("county_aliases")


def compact(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Rewrite a published table to compact the small files left by appends."""
    with Store(spark, data_dir).transaction() as output:
        layout = output.layout(table)
        output.replace(
            table, output.read(table), layout.file_format, layout.partition_by
        )
    return output.read(table)


def utc_time(text: str) -> datetime:
    """Parse ``now`` or an ISO timestamp into a naive UTC datetime, as stored in the tables."""
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def position(text: str) -> Position:
    """Parse ``longitude,latitude`` into a ``Position``."""
    return Position(*map(float, text.split(",")))


def selection(text: str) -> Selection:
    """Parse a dashboard filter from a JSON object with the fields of ``Selection``."""
    return Selection(**json.loads(text))


COMMANDS: dict[str, Job] = JOBS | {
    job.__name__: job for job in (sql, add_county_aliases, compact)
}

# argparse options, keyed by job parameter name.
_OPTIONS = {
    "output_dir": {"required": True, "help": "where the job publishes its tables"},
    "source": {
        "help": "the raw rows: a table, or .csv or .json files, in the data folder"
    },
    "strict": {
        "action": "store_true",
        "help": "read '120 Ft/kWh' as a price and drop '.hu'",
    },
    "exports": {
        "nargs": "+",
        "help": "CSV files or tables in the data folder, in load order",
    },
    "splittable": {"action": "store_true", "help": "no CSV field holds a line break"},
    "columns": {"nargs": "+", "help": "the only columns to take from the exports"},
    "loaded_at": {
        "type": utc_time,
        "default": "now",
        "help": "the load time; by default now",
    },
    "selections": {
        "type": selection,
        "nargs": "+",
        "metavar": "JSON",
        "help": "click filters",
    },
    "origins": {
        "type": position,
        "nargs": "+",
        "metavar": "LON,LAT",
        "help": "where to start",
    },
    "metric": {"choices": get_args(Metric), "help": "how nearness is measured"},
    "batches": {
        "type": int,
        "help": "in about how many batches to read the present input",
    },
    "first_day": {"type": date.fromisoformat, "help": "the first day to rebuild"},
    "last_day": {"type": date.fromisoformat, "help": "the last day to rebuild"},
    "min_votes": {"type": int, "help": "how many rows must lie in the proposed county"},
    "min_percent": {"type": float, "help": "and what percentage of the located rows"},
    "energy_kwh": {"type": float, "help": "the size of the charge to price"},
    "column": {"help": "the column to look at"},
    "statement": {"required": True, "help": "the SQL text"},
    "table": {"required": True, "help": "the published table"},
}


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Job] = COMMANDS
) -> int:
    """Run one command and return the exit status."""
    arguments = vars(_build_parser(commands).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chargelens").setLevel(logging.INFO)
    name, show, save_to = (arguments.pop(key) for key in ("command", "show", "save_to"))
    spark = build_session(arguments.pop("master"))
    try:
        result = commands[name](spark, **arguments)
        if save_to:
            with Store(spark, save_to).transaction() as output:
                output.replace(name, result)
            result = output.read(name)
        if show:
            result.show(show, truncate=False)
    except ChargelensError as error:
        log.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chargelens",
        description="Clean, load and analyse charging-network data on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("data_dir", help="the folder that holds the input tables")
        for parameter in inspect.signature(job).parameters:
            if parameter in _OPTIONS:
                flag = "--" + parameter.replace("_", "-")
                command.add_argument(
                    flag, **{"default": argparse.SUPPRESS, **_OPTIONS[parameter]}
                )
        command.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        command.add_argument(
            "--save-to", help="also publish the whole result in this folder"
        )
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser
