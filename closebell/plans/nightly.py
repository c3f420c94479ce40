"""Nightly pipeline that loads landed files into staging and the star schema, then publishes the tables.

Each stage is idempotent and derives its pending work from stored state. Rerunning after an interruption, on the
same date or a later one, neither loses nor duplicates data, and a rerun with no new input writes nothing.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.defaults import RUN_DATE, UTC
from closebell.plans.export.external import (
    publish_tables,
    get_star_tables,
    trial_database,
)
from closebell.plans.export.snapshots import (
    dated_snapshots_table,
    export_loaded_snapshots,
    merge_ticker_snapshot,
)
from closebell.plans.ingest.files import (
    FileLoad,
    land_both_feeds,
    load_bar_files,
    load_ticker_files,
)
from closebell.plans.warehouse.relational import (
    copy_loaded_dates,
    load_files_into_database,
    load_star_in_database,
)
from closebell.plans.warehouse.star import StarLoad, load_star
from closebell.schemas import STRING
from closebell.session import run_concurrently
from closebell.sources.database import Database
from closebell.sources.lake import Lake

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyRun:
    tickers: FileLoad
    bars: FileLoad
    star: StarLoad


def nightly_run(
    lake: Lake, run_date: date, target_dir: str, database: str, zone: str = UTC
) -> NightlyRun:
    """Load all landed files and publish the result under ``target_dir`` as external tables in ``database``.

    The tables contain the full corrected history, every ticker ever seen, and the snapshots for each run date, with
    dates stored as strings. Bar dates are derived in ``zone``, which must not change over the lifetime of a lake.
    """
    spark = lake.spark
    log.info("Run of %s: loading landed files into staging", run_date)
    tickers, bars = run_concurrently(
        spark, partial(load_ticker_files, lake), partial(load_bar_files, lake)
    )

    log.info("Run of %s: loading the star schema and the ticker snapshot", run_date)
    star, _ = run_concurrently(
        spark,
        partial(load_star, lake, run_date, zone),
        partial(merge_ticker_snapshot, lake),
    )

    _publish(lake, run_date, target_dir, database)
    return NightlyRun(tickers, bars, star)


def nightly_run_in_database(
    warehouse: Database,
    lake: Lake,
    run_date: date,
    target_dir: str,
    database: str,
    zone: str = UTC,
) -> None:
    """Like ``nightly_run``, but store the file ledger, staging and the star schema in the relational ``warehouse``."""
    log.info(
        "Run of %s: loading landed files into the database's staging and star schema",
        run_date,
    )
    load_files_into_database(warehouse, lake)
    load_star_in_database(warehouse, zone)

    log.info(
        "Run of %s: copying the new dates and the tickers out of the database", run_date
    )
    copy_loaded_dates(warehouse, lake, run_date)
    merge_ticker_snapshot(lake, warehouse.read("stg_tickers"))

    _publish(lake, run_date, target_dir, database)


def _publish(lake: Lake, run_date: date, target_dir: str, database: str) -> None:
    log.info("Run of %s: exporting snapshots and publishing", run_date)
    export_loaded_snapshots(lake)
    snapshots = {
        f"{name}_snapshots": dated_snapshots_table(lake, name)
        for name in ("fact_daily_price", "dim_date")
    }
    tables = get_star_tables(lake) | {"dim_ticker": lake.ticker_snapshot} | snapshots
    publish_tables(lake.spark, tables, target_dir, database, date_type=STRING)
    log.info("Run of %s: done", run_date)


def run_end_to_end_run(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, zone: str = UTC
) -> DataFrame:
    """Run the pipeline end to end, from landed files to published tables, and return this run's facts."""
    lake = Lake.sandbox(spark, data_dir)
    database = trial_database()
    land_both_feeds(lake, data_dir)
    nightly_run(lake, run_date, f"{lake.root}/published", database, zone)
    snapshots = spark.table(f"{database}.fact_daily_price_snapshots")
    return snapshots.filter(F.col("load_date") == str(run_date)).drop("load_date")
