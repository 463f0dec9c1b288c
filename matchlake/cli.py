"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from matchlake.jobs import discover_jobs
from matchlake.plans.marts.build import read_models, register_views
from matchlake.plans.marts.core import sort_for_dashboard
from matchlake.plans.warehouse.store import TableNames
from matchlake.session import build_session
from matchlake.sources.destination import Destination
from matchlake.sources.revisions import MergeOnReadTable
from matchlake.sources.tables import Table


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


DATE = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

# Keyword arguments for `add_argument`, keyed by job parameter name.
OPTIONS = {
    "out_dir": {"help": "folder for the job's tables and progress"},
    "run_date": DATE,
    "run_dates": DATE | {"nargs": "+"},
    "first": DATE,
    "last": DATE,
    "daily_from": DATE | {"help": "first upload date that is loaded by day"},
    "stream_from": DATE | {"help": "first upload date that is streamed"},
    "test_from": DATE | {"help": "first day of the held-out games"},
    "days": {
        "nargs": "+",
        "metavar": "YYMMDD",
        "help": "date codes of the files to load",
    },
    "names": {
        "type": lambda text: TableNames(*text.split(",")),
        "metavar": "UNITS,TRAITS,AUGMENTS,RARITY",
    },
    "query": {"help": "such as 'SELECT * FROM int_champ_items'"},
    "version": {"help": "catalog version"},
    "versions": {"nargs": "+", "help": "catalog versions, published in turn"},
    "old_version": {"help": "catalog version that the stored names come from"},
    "new_version": {"help": "catalog version to move to"},
    "locale": {"help": "catalog language"},
    "slot": {"type": int, "help": "seat, counted from 0"},
    "loads": {"type": int, "help": "number of loads to cut the files into"},
    "sweep_time": {
        "type": _parse_timestamp,
        "help": "ISO time, UTC unless it names a zone",
    },
    "max_age": {"type": lambda days: timedelta(days=float(days)), "metavar": "DAYS"},
    "free": {
        "action": argparse.BooleanOptionalAction,
        "help": "delete the unused data files that this run wrote",
    },
    "destination": {
        "type": lambda text: Destination(**json.loads(text)),
        "help": 'JSON such as {"database": "catalog.games", "format": "parquet", "options": {}}',
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs and the `files`, `compact` and `sql` commands."""
    parser = argparse.ArgumentParser(
        prog="matchlake", description="Run a job over a folder of input tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    files_parser = subparsers.add_parser(
        "files", help="List the Parquet files of a stored table."
    )
    files_parser.add_argument("table", help="folder of the table")
    files_parser.add_argument(
        "--retired",
        action="store_true",
        help="list the files that the table no longer uses",
    )
    files_parser.set_defaults(run=_list_files)

    compact_parser = subparsers.add_parser(
        "compact", help="Rewrite a stored table's current rows as few large files."
    )
    compact_parser.add_argument("table", help="folder of the table")
    compact_parser.set_defaults(
        run=lambda spark, args: MergeOnReadTable(spark, args.table).compact()
    )

    for name, job in ({"sql": query_models} | discover_jobs()).items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.partition("\n")[0], description=description
        )
        job_parser.add_argument("data_dir", help="folder with the input tables")
        output = job_parser.add_mutually_exclusive_group()
        output.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="print this many rows (the default)",
        )
        output.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to a new Parquet folder",
        )
        output.add_argument(
            "--save-table",
            metavar="TABLE",
            help="make the result the content of a catalog table",
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            job_parser.add_argument(
                flag,
                required=required,
                default=argparse.SUPPRESS,
                **OPTIONS[parameter.name],
            )
        job_parser.set_defaults(run=_run_job, job=job)
    return parser


def query_models(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run Spark SQL on the staging models, intermediate models and marts of a warehouse."""
    register_views(read_models(spark, data_dir))
    return spark.sql(query)


def _list_files(spark: SparkSession, args: argparse.Namespace) -> None:
    table = Table(spark, args.table)
    for path in table.retired_files() if args.retired else table.files():
        print(path)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    result = args.job(
        spark,
        args.data_dir,
        **{name: value for name, value in vars(args).items() if name in OPTIONS},
    )
    if args.save:
        result.write.parquet(args.save)
    elif args.save_table:
        result.write.mode("overwrite").saveAsTable(args.save_table)
    else:
        sort_for_dashboard(result, args.command).show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    args.run(build_session(), args)
