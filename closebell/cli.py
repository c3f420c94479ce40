"""Load, maintain and query a warehouse of end-of-day market bars."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from closebell import catalog
from closebell.defaults import UTC
from closebell.plans.dashboard import refresh_charts
from closebell.plans.ingest.extract import backfill_days, extract_latest_day
from closebell.plans.ingest.retention import archive_loaded_bars
from closebell.plans.ingest.staging import compact_staging
from closebell.plans.nightly import nightly_run, nightly_run_in_database
from closebell.plans.quality.staging import check_bar_values
from closebell.plans.series.average_refresh import refresh_averages, store_averages
from closebell.plans.series.board import refresh_dashboard
from closebell.plans.warehouse.dimensions import upsert_dim_ticker
from closebell.plans.warehouse.facts import (
    load_late_bars,
    rebuild_facts,
    upsert_corrections,
)
from closebell.plans.warehouse.repair import repair_warehouse
from closebell.schemas import TABLE_SCHEMAS
from closebell.session import build_session
from closebell.sources.database import Database
from closebell.sources.lake import Lake
from closebell.sources.store import Table
from closebell.streaming.bars import (
    stream_facts,
    stream_market_totals,
    stream_ticker_board,
    stream_trading_spells,
)
from closebell.streaming.files import stream_bar_files, stream_ticker_files
from closebell.streaming.runner import TriggerConfig

MAINTENANCE_TASKS = {
    "load_late_bars": lambda lake, options: load_late_bars(
        lake, options.run_date, options.zone, options.arrived_since
    ),
    "upsert_corrections": lambda lake, options: upsert_corrections(
        lake, options.zone, options.arrived_since
    ),
    "rebuild_facts": lambda lake, options: rebuild_facts(lake, options.zone),
    "upsert_dim_ticker": lambda lake, _: upsert_dim_ticker(lake),
    "compact_staging": lambda lake, _: compact_staging(lake),
    "archive_staging": lambda lake, options: archive_loaded_bars(lake, options.zone),
    "repair_warehouse": lambda lake, _: repair_warehouse(lake),
    "check_bar_values": lambda lake, _: check_bar_values(lake),
    "store_averages": lambda lake, _: store_averages(lake),
    "refresh_averages": lambda lake, options: refresh_averages(lake, options.zone),
    "refresh_dashboard": lambda lake, _: refresh_dashboard(lake),
    "refresh_charts": lambda lake, _: refresh_charts(lake),
}

STREAMS = {
    "bar_files": lambda lake, _, trigger: stream_bar_files(lake, trigger),
    "ticker_files": lambda lake, _, trigger: stream_ticker_files(lake, trigger),
    "facts": lambda lake, zone, trigger: stream_facts(
        lake, lake.stg_prices, zone, trigger
    ),
    "market_totals": lambda lake, zone, trigger: stream_market_totals(
        lake, lake.stg_prices, zone, trigger
    ),
    "ticker_board": lambda lake, zone, trigger: stream_ticker_board(
        lake, lake.stg_prices, zone, trigger
    ),
    "trading_spells": lambda lake, _, trigger: stream_trading_spells(
        lake, lake.stg_prices, pace=trigger
    ),
}


def _get_session(options: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(options.master)


def _open_lake(options: argparse.Namespace) -> Lake:
    landing_dirs = {
        "bar_landing": options.bar_landing,
        "ticker_landing": options.ticker_landing,
    }
    return Lake(_get_session(options), options.lake, options.seed, **landing_dirs)


def _open_warehouse(options: argparse.Namespace) -> Database:
    return Database(_get_session(options), **json.loads(options.connection.read_text()))


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs and their descriptions."""
    for name, job in catalog.discover_jobs().items():
        print(f"{name:28} {catalog.get_job_description(job)}")


def _run_job(options: argparse.Namespace) -> None:
    """Run a job on a folder of Parquet tables. The input is not modified; the job writes to scratch space."""
    _write_or_show(
        catalog.discover_jobs()[options.job](_get_session(options), options.data),
        options.output,
    )


def _run_extract(options: argparse.Namespace) -> None:
    """Extract the feed's latest trading day, or backfill all days missing from the day ledger, and update the ledger."""
    lake = _open_lake(options)
    feed_df = lake.spark.read.schema(TABLE_SCHEMAS["bar_files"]).parquet(options.feed)
    ledger = (
        _open_warehouse(options).table("loaded_days")
        if options.connection
        else lake.loaded_days
    )
    (backfill_days if options.backfill else extract_latest_day)(
        lake, feed_df, options.run_date, ledger
    )


def _run_nightly(options: argparse.Namespace) -> None:
    """Load landed files into staging and the star schema, then publish the external tables."""
    job_args = (
        _open_lake(options),
        options.run_date,
        options.target,
        options.database,
        options.zone,
    )
    if options.connection:
        nightly_run_in_database(_open_warehouse(options), *job_args)
    else:
        nightly_run(*job_args)


def _run_maintenance(options: argparse.Namespace) -> None:
    """Repair, compact or refresh a lake's tables."""
    MAINTENANCE_TASKS[options.task](_open_lake(options), options)


def _list_obsolete_folders(options: argparse.Namespace) -> None:
    """List the staging, ledger and star schema folders that are no longer read and can be deleted manually."""
    for table in vars(_open_lake(options)).values():
        for folder in table.superseded_folders() if isinstance(table, Table) else []:
            print(folder)


def _run_report(options: argparse.Namespace) -> None:
    """Compute a measure, an audit or a model from a lake's current tables."""
    _write_or_show(
        catalog.discover_reports()[options.report](_open_lake(options)), options.output
    )


def _run_stream(options: argparse.Namespace) -> None:
    """Run a streaming query that updates a table from a lake's landing folder or price staging table."""
    trigger = TriggerConfig(max_files=options.max_files, interval=options.interval)
    STREAMS[options.stream](
        _open_lake(options), options.zone, trigger
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="closebell", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    parser.add_argument(
        "--log-file", help="append the log to this file instead of printing it"
    )
    subparsers = parser.add_subparsers(required=True)

    lake_args, date_args, output_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    lake_args.add_argument("--lake", required=True, help="root folder of the lake")
    lake_args.add_argument(
        "--seed",
        help="folder with the tables that the lake started from; give it on every run",
    )
    lake_args.add_argument(
        "--zone",
        default=UTC,
        help="time zone that dates the bars (default: %(default)s)",
    )
    lake_args.add_argument(
        "--bar-landing", help="landing folder of bar files (default: LAKE/landing/bars)"
    )
    lake_args.add_argument(
        "--ticker-landing",
        help="landing folder of ticker files (default: LAKE/landing/tickers)",
    )
    date_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="yyyy-mm-dd (default: today)",
    )
    output_args.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command("list", _list_jobs)
    run = add_command("run", _run_job, output_args)
    run.add_argument("job", choices=catalog.discover_jobs(), metavar="JOB")
    run.add_argument(
        "--data", required=True, help="folder that holds each table as <name>.parquet"
    )
    extract = add_command("extract", _run_extract, lake_args, date_args)
    extract.add_argument(
        "--feed",
        required=True,
        help="Parquet table of fetched documents: file_name, landed_at, body",
    )
    extract.add_argument("--backfill", action="store_true", help="fill older gaps too")
    extract.add_argument(
        "--connection",
        type=Path,
        help="JSON file naming the database that holds the day ledger",
    )
    nightly = add_command("nightly", _run_nightly, lake_args, date_args)
    nightly.add_argument("--target", required=True, help="folder to publish to")
    nightly.add_argument(
        "--database",
        default="closebell",
        help="catalog database of the external tables",
    )
    nightly.add_argument(
        "--connection",
        type=Path,
        help="JSON file naming a relational database to hold the tables",
    )
    maintenance = add_command("upkeep", _run_maintenance, lake_args, date_args)
    maintenance.add_argument("task", choices=MAINTENANCE_TASKS)
    maintenance.add_argument(
        "--arrived-since",
        type=date.fromisoformat,
        help="skip earlier late bars and corrections",
    )
    add_command("obsolete", _list_obsolete_folders, lake_args)
    add_command("report", _run_report, lake_args, output_args).add_argument(
        "report", choices=catalog.discover_reports(), metavar="JOB"
    )
    stream = add_command("stream", _run_stream, lake_args)
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument(
        "--interval", help="keep running with a batch this often, such as '1 minute'"
    )
    stream.add_argument("--max-files", type=int, help="files per batch")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(
        filename=options.log_file,
        format="%(asctime)s %(levelname)s %(name)s: %(message)s",
    )
    logging.getLogger("closebell").setLevel(logging.INFO)
    options.action(options)
