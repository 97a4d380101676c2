"""Command-line interface: one subcommand per job, each printing a single-line JSON summary."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException

from tallyhouse import commands
from tallyhouse.cluster import build_session, folder_name, tune_shuffle_partitions
from tallyhouse.errors import TallyhouseError
from tallyhouse.queries.catalog import get_queries
from tallyhouse.schemas import RETENTION_MONTHS
from tallyhouse.sinks.storage import Storage

logger = logging.getLogger(__name__)

# argparse option definitions, keyed by command parameter name.
OPTIONS = {
    "source": {"type": folder_name, "required": True, "help": "the input folder"},
    "landed": {
        "action": "store_true",
        "help": "the input folder holds landed tables, not files",
    },
    "output": {
        "type": folder_name,
        "required": True,
        "help": "the folder for the job's outputs",
    },
    "history": {
        "type": folder_name,
        "required": True,
        "help": "the folder of the stored history",
    },
    "table": {
        "type": folder_name,
        "required": True,
        "help": "the folder of a stored table",
    },
    "published": {"type": folder_name, "help": "the folder of the dashboard's table"},
    "view": {"required": True, "help": "the name of a view in the catalog"},
    "destination": {
        "choices": ("published", "csv"),
        "default": "published",
        "help": "publish the base after saving the CSV history (default), or stop at the CSV",
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "help": "as yyyy-MM-ddTHH:mm:ss; default: now",
    },
    "months": {
        "type": int,
        "default": RETENTION_MONTHS,
        "help": "the months that the base keeps",
    },
    "numbers": {
        "choices": tuple(commands.NUMBER_PARSERS),
        "default": "comma",
        "help": "how numbers are read; only 'local' understands 1.234,56",
    },
    "fail_fast": {
        "action": "store_true",
        "help": "stop at an unreadable or headerless workbook",
    },
    "ignore_unreadable": {
        "action": "store_true",
        "help": "go on without a damaged history",
    },
    "xlsx_only": {
        "action": "store_true",
        "help": "take only the workbooks kept as XLSX bytes",
    },
    "extension": {"required": True, "choices": tuple(commands.SHEET_READERS)},
    "day": {"type": date.fromisoformat, "required": True, "help": "as yyyy-MM-dd"},
    "first_month": {
        "type": date.fromisoformat,
        "required": True,
        "help": "any day of the month",
    },
    "n_months": {"type": int, "default": 1, "help": "how many months to close"},
    "rows": {"type": int, "default": 5, "help": "how many rows to show"},
    "every": {
        "help": "keep running with a batch at this interval, such as '5 minutes'"
    },
    "job": {"required": True, "choices": tuple(commands.STREAMS)},
    "name": {"required": True, "choices": tuple(get_queries()), "metavar": "QUERY"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command and one option per command parameter."""
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands.COMMANDS:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters
        for name in parameters:
            subparser.add_argument(f"--{name.replace('_', '-')}", **OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if "run_time" in options:
        options["run_time"] = options["run_time"] or datetime.now()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session()
    input_paths = (
        options[name] for name in ("source", "history", "table") if name in options
    )
    tune_shuffle_partitions(
        spark, sum(Storage(spark, path).size_bytes() for path in input_paths)
    )
    try:
        summary = command(spark, **options)
    except (TallyhouseError, AnalysisException, ValueError) as error:
        logger.error("%s", error)
        return 1
    print(json.dumps(summary, default=str, ensure_ascii=False))
    return 0
