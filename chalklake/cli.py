"""Command-line interface. Each command runs as one Spark application, suitable for cron or any other scheduler."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from chalklake.errors import ChalklakeError
from chalklake.execution import materialize
from chalklake.layers.bronze import decode_workbooks, load_bronze, read_bronze
from chalklake.layers.deliveries import land_bronze, load_folder
from chalklake.layers.gold import publish_gold, read_gold
from chalklake.layers.lake import Lake
from chalklake.layers.reconciliation import stale_marts
from chalklake.layers.refresh import run_pipeline
from chalklake.layers.reload import reload_sheet
from chalklake.layers.revisions import merge_revisions
from chalklake.layers.silver import read_silver, rebuild_silver
from chalklake.layers.updates import TARGET_FILE_ROWS, compact_silver
from chalklake.plans.catalog import JOBS
from chalklake.session import create_session
from chalklake.sheets.reshape import preview_sheets
from chalklake.sheets.triage import isolate_bad_sheets
from chalklake.sources.database import Database
from chalklake.sources.storage import write_parquet
from chalklake.sources.workbooks import (
    header_catalog,
    read_workbook_files,
    scan_workbooks,
)

logger = logging.getLogger(__name__)

_ARGUMENTS = {
    "workbooks": {"help": "an XLSX file, or a folder of them"},
    "csv": {"help": "a CSV file, or a folder of them"},
    "sheet": {"help": "the exact name of a sheet"},
    "revisions": {"help": "a Parquet table of corrections to the release"},
    "lake": {"help": "the root URI of the stored layers"},
    "name": {
        "choices": JOBS,
        "metavar": "name",
        "help": "a job that the jobs command lists",
    },
    "data_dir": {"help": "the folder of the input tables"},
    "--lake": {"help": "where the job stores its layers; a temporary lake by default"},
    "--run-id": {
        "help": "the id of a failed run, to resume it at the step that failed"
    },
    "--infer-types": {
        "action": "store_true",
        "help": "infer column types; this loses leading zeros",
    },
    "--row": {"type": int, "default": 1, "help": "the header's row number, from 1"},
    "--sheet": {
        "action": "append",
        "help": "a sheet to preview; all data sheets by default",
    },
    "--file-rows": {
        "type": int,
        "default": TARGET_FILE_ROWS,
        "help": "how many rows a file should hold",
    },
    "--output": {
        "help": "store the whole result as Parquet here, replacing what is there"
    },
    "--show": {
        "type": int,
        "default": 50,
        "help": "how many rows to print if there is no output",
    },
}


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        logger.info("Wrote %d rows to %s", write_parquet(df, args.output), args.output)
    else:
        df.show(args.show, truncate=False)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily pipeline: rebuild Bronze, Silver and Gold from workbooks."""
    report_df = run_pipeline(
        spark, args.workbooks, args.lake, Database.from_session(spark), args.run_id
    )
    report_df.orderBy("ended_at").show(truncate=False)


def _bronze(spark: SparkSession, args: Namespace) -> None:
    """Reshape workbooks to long format and overwrite Bronze."""
    load_bronze(
        decode_workbooks(read_workbook_files(spark, args.workbooks)), Lake(args.lake)
    )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Land long-format CSV files unmodified and overwrite Bronze with their records."""
    land_bronze(spark, args.csv, Lake(args.lake))


def _load(spark: SparkSession, args: Namespace) -> None:
    """Land CSV files unmodified, overwrite Silver with their records, and report per-file load statistics."""
    _write_or_show(load_folder(spark, args.csv, Lake(args.lake)), args)


def _silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild Silver from the Bronze table."""
    lake = Lake(args.lake)
    rebuild_silver(read_bronze(spark, lake, infer_types=args.infer_types), lake)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections into the Silver table."""
    merge_revisions(spark.read.parquet(args.revisions), Lake(args.lake))


def _reload(spark: SparkSession, args: Namespace) -> None:
    """Reload one sheet, overwriting only its provinces in Silver."""
    reload_sheet(
        read_workbook_files(spark, args.workbooks), args.sheet, Lake(args.lake)
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact small files in the Silver table."""
    logger.info(
        "Compacted %d provinces",
        len(compact_silver(spark, Lake(args.lake), args.file_rows)),
    )


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the marts and any database tables from the Silver table."""
    lake = Lake(args.lake)
    publish_gold(read_silver(spark, lake), lake, Database.from_session(spark))


def _check(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the marts against the Silver table and fail if they are stale."""
    lake = Lake(args.lake)
    stale_df = materialize(
        stale_marts(read_silver(spark, lake), read_gold(spark, lake))
    )
    _write_or_show(stale_df, args)
    if not stale_df.isEmpty():
        raise ChalklakeError("the marts are out of date; run the gold command")


def _inspect(spark: SparkSession, args: Namespace) -> None:
    """List the column headers in the given row of each sheet."""
    rows_df = scan_workbooks(
        read_workbook_files(spark, args.workbooks), last_row=args.row - 1
    )
    _write_or_show(header_catalog(rows_df, args.row - 1), args)


def _preview(spark: SparkSession, args: Namespace) -> None:
    """Preview the reshaped output for the first rows of each sheet."""
    rows_df = decode_workbooks(
        read_workbook_files(spark, args.workbooks), include=args.sheet
    )
    valid_sheets_df, _ = isolate_bad_sheets(rows_df)
    _write_or_show(preview_sheets(rows_df, valid_sheets_df), args)


def _job(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined job on a folder of input tables."""
    job = JOBS[args.name]
    options = {"root": args.lake} if args.lake else {}
    if options and "root" not in inspect.signature(job).parameters:
        raise ChalklakeError(f"{args.name} stores nothing in a lake")
    _write_or_show(job(spark, args.data_dir, **options), args)


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], list[str]]] = {
    "refresh": (_refresh, ["workbooks", "lake", "--run-id"]),
    "bronze": (_bronze, ["workbooks", "lake"]),
    "land": (_land, ["csv", "lake"]),
    "load": (_load, ["csv", "lake", "--output", "--show"]),
    "silver": (_silver, ["lake", "--infer-types"]),
    "merge": (_merge, ["revisions", "lake"]),
    "reload": (_reload, ["workbooks", "sheet", "lake"]),
    "compact": (_compact, ["lake", "--file-rows"]),
    "gold": (_gold, ["lake"]),
    "check": (_check, ["lake", "--output", "--show"]),
    "inspect": (_inspect, ["workbooks", "--row", "--output", "--show"]),
    "preview": (_preview, ["workbooks", "--sheet", "--output", "--show"]),
    "job": (_job, ["name", "data_dir", "--lake", "--output", "--show"]),
}


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="chalklake", description="School report cards on Spark."
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores, rather than where spark-submit points",
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("chalklake").setLevel(logging.INFO)
    try:
        args.run(create_session(args.cores, dict(args.conf)), args)
    except (ChalklakeError, AnalysisException) as error:
        logger.error("%s", f"{error}: {error.__cause__}" if error.__cause__ else error)
        return 1
    return 0
