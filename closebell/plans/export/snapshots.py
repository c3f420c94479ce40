"""Export snapshots for downstream consumers: each run's new dates and facts, and a cumulative ticker snapshot."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.defaults import RUN_DATE, UTC
from closebell.operators.keys import build_ticker_lookup
from closebell.operators.listings import dimension_rows
from closebell.plans.warehouse.dimensions import (
    calendar_rows,
    loaded_dates,
    unloaded_dates,
)
from closebell.plans.warehouse.star import facts_of_dates
from closebell.schemas import DATE, TABLE_SCHEMAS, STRING, struct
from closebell.session import run_concurrently
from closebell.sources.lake import Lake
from closebell.sources.store import Partitioning, Table, WriteResult


def dated_snapshots_table(lake: Lake, dataset: str) -> Table:
    """Return the ``dim_date`` or ``fact_daily_price`` snapshot table, partitioned by run date, with string dates."""
    schema = struct(TABLE_SCHEMAS[dataset], date=STRING, load_date=DATE)
    return lake.table(
        f"{dataset}_snapshots",
        schema,
        Partitioning("load_date", F.col("load_date"), one_per_write=True),
    )


def export_snapshot(
    lake: Lake, dataset: str, df: DataFrame, run_date: date, label: str = ""
) -> WriteResult:
    """Overwrite only the snapshot partition for ``run_date``. An empty DataFrame leaves it unchanged."""
    snapshot = df.withColumns(
        {"date": F.col("date").cast("string"), "load_date": F.lit(run_date)}
    )
    return dated_snapshots_table(lake, dataset).replace_partitions(snapshot, label)


def export_loaded_snapshots(lake: Lake) -> None:
    """Export snapshots for each run date that has marked dates as loaded since its last export.

    A fact snapshot contains all facts added to the lake for those dates, regardless of which job wrote them. The date
    snapshot is written last and labelled with the ``dim_date`` commit that both snapshots cover.
    """
    exported_commits = dated_snapshots_table(lake, "dim_date").labels()
    latest_commits = {
        commit.label: str(commit.number)
        for commit in lake.dim_date.appends()
        if commit.label
    }
    for label, commit_number in latest_commits.items():
        if commit_number not in exported_commits:
            dates = lake.dim_date.read_labelled(label).distinct()
            run_date = date.fromisoformat(label)
            days = loaded_dates(dates)
            facts = lake.facts.read(days)
            seed = lake.facts.read_seed(days)
            export_snapshot(
                lake,
                "fact_daily_price",
                facts if seed.isEmpty() else facts.exceptAll(seed),
                run_date,
            )
            export_snapshot(lake, "dim_date", dates, run_date, commit_number)


def export_pending_snapshots(lake: Lake, run_date: date, zone: str = UTC) -> None:
    """Export the dates and facts that a star schema load would append now, without loading them."""
    pending_dates = unloaded_dates(lake, zone)
    ticker_lookup = build_ticker_lookup(lake.dim_ticker.read(), lake.stg_tickers.read())
    facts = facts_of_dates(
        lake.staged_on(pending_dates, zone), ticker_lookup, pending_dates, zone
    )
    run_concurrently(
        lake.spark,
        lambda: export_snapshot(lake, "fact_daily_price", facts, run_date),
        lambda: export_snapshot(
            lake, "dim_date", calendar_rows(lake.spark, pending_dates), run_date
        ),
    )


def summarize_snapshot(lake: Lake, run_date: date) -> DataFrame:
    """Return each date in the run date's snapshot with the row count and total volume of its exported facts."""
    dates, facts = (
        dated_snapshots_table(lake, name).read([run_date])
        for name in ("dim_date", "fact_daily_price")
    )
    totals = facts.groupBy("load_date", "date").agg(
        F.count("*").alias("fact_rows"), F.sum("volume").alias("volume")
    )
    return dates.join(totals, ["load_date", "date"], "left").fillna(0, ["fact_rows"])


def merge_ticker_snapshot(lake: Lake, listings: DataFrame | None = None) -> None:
    """Merge the current ticker rows into the cumulative snapshot, skipping the write if it already has them all.

    Rows are deduplicated on all columns, so a ticker keeps one row for each market and type it has had.
    The current rows come from ``listings``, which defaults to the lake's staged listings.
    """
    previous = lake.ticker_snapshot.read()
    current = dimension_rows(lake.stg_tickers.read() if listings is None else listings)
    if not lake.ticker_snapshot.commits() or not current.subtract(previous).isEmpty():
        lake.ticker_snapshot.replace(previous.union(current).distinct())


def run_dated_snapshot_export(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Export the new dates and their facts as the run date's snapshots, and summarize them per date."""
    lake = Lake.sandbox(spark, data_dir)
    export_pending_snapshots(lake, run_date)
    return summarize_snapshot(lake, run_date)


def run_ticker_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the current ticker rows into the cumulative snapshot and return the updated snapshot."""
    lake = Lake.sandbox(spark, data_dir)
    merge_ticker_snapshot(lake)
    return lake.ticker_snapshot.read()
