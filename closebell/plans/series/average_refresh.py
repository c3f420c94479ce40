"""Incrementally refresh stored rolling averages without recomputing the full history."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.defaults import UTC
from closebell.functions.dates import to_local_date
from closebell.functions.measures import (
    LONG_WINDOW,
    close_moving_averages,
    trailing_window,
    ticker_date_window,
)
from closebell.operators.bars import DAY_KEY, get_daily_closes, get_staged_closes
from closebell.operators.keys import collect_distinct_dates
from closebell.schemas import DATE, DOUBLE, STRING, struct
from closebell.sources.lake import Lake, by_month
from closebell.sources.merge import upsert
from closebell.sources.scratch import materialize_with_metrics
from closebell.sources.store import Table

AVERAGES = struct(ticker=STRING, date=DATE, close=DOUBLE, avg_7=DOUBLE, avg_30=DOUBLE)

# For most tickers, this lookback contains enough bars to fill the long window.
_DEFAULT_LOOKBACK = timedelta(days=60)

# Approximate maximum number of tickers to broadcast.
_FEW_TICKERS = 10_000


def averages_table(lake: Lake) -> Table:
    """Return the rolling averages table, partitioned by month because one late bar affects up to 30 adjacent dates."""
    return lake.table("rolling_averages", AVERAGES, by_month())


def store_averages(lake: Lake) -> None:
    """Recompute the rolling averages from the full fact table and overwrite the stored ones."""
    closes = get_daily_closes(lake.facts.read()).select(*DAY_KEY, "close")
    averages_table(lake).replace(closes.withColumns(close_moving_averages()))


def recompute_affected_averages(
    stored_bars: DataFrame, new_bars: DataFrame
) -> DataFrame:
    """Recompute averages for each new bar and the 29 bars after it, skipping tickers with no stored bars."""
    bars = stored_bars.select(*DAY_KEY, "close", F.lit(False).alias("is_new"))
    bars = bars.union(new_bars.select(*DAY_KEY, "close", F.lit(True)))
    ticker_window = ticker_date_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_new_and_stored = F.bool_or("is_new").over(ticker_window) & ~F.bool_and(
        "is_new"
    ).over(ticker_window)
    bars = (
        bars.withColumn("has_both", has_new_and_stored)
        .filter("has_both")
        .drop("has_both")
    )
    is_affected = F.bool_or("is_new").over(trailing_window(LONG_WINDOW))
    return (
        bars.withColumns(close_moving_averages() | {"affected": is_affected})
        .filter("affected")
        .drop("affected")
    )


def refresh_averages(lake: Lake, zone: str = UTC) -> DataFrame:
    """Upsert and return the averages affected by newly staged and late-arriving bars.

    A staged bar is new if no bar is stored for its ticker and date. The commit is labelled with the staging version
    as a checkpoint, so the next refresh only processes dates that have received rows since.
    """
    averages = averages_table(lake)
    staging = lake.stg_prices
    version = staging.version()
    commits = averages.commits()
    unprocessed = (
        staging.read_after(int(commits[-1].label))
        if commits and commits[-1].label
        else staging.read()
    )
    days = collect_distinct_dates(unprocessed, to_local_date("timestamp", zone))
    staged = get_staged_closes(
        lake.staged_on(days, zone).filter(F.col("close") > 0), zone
    )
    new_bars = staged.join(
        averages.read({day.replace(day=1) for day in days}), list(DAY_KEY), "left_anti"
    )
    new_bars, stats = materialize_with_metrics(
        new_bars.select(*DAY_KEY, "close"),
        first=F.min("date"),
        tickers=F.approx_count_distinct("ticker"),
    )
    stored = (
        _read_lookback_bars(averages, new_bars, stats["first"], stats["tickers"])
        if stats["first"]
        else averages.read([])
    )
    return upsert(
        averages,
        recompute_affected_averages(stored, new_bars),
        DAY_KEY,
        str(version),
        hot_keys=False,
    )


def _read_lookback_bars(
    averages: Table, new_bars: DataFrame, first_new_date: date, ticker_count: int
) -> DataFrame:
    """Read stored bars for each ticker in ``new_bars``, from at least one long window before its first new bar.

    Older partitions are read only if some tickers have too few bars in the recent ones, and only for those tickers.
    Recent bars of other tickers are filtered out only if a broadcast join is possible, since a shuffle join would
    shuffle those rows anyway.
    """
    start_month = (first_new_date - _DEFAULT_LOOKBACK).replace(day=1)
    stored_months = {folder.partition for folder in averages.folders()}
    months = {month for month in stored_months if month >= start_month}
    tickers = new_bars.groupBy("ticker").agg(F.min("date").alias("first_new"))
    recent = averages.read(months)
    if ticker_count <= _FEW_TICKERS:
        recent = recent.join(F.broadcast(tickers), "ticker", "left_semi")
    if months == stored_months:
        return recent
    short_history, stats = materialize_with_metrics(
        _find_tickers_with_short_history(tickers, recent), tickers=F.count("*")
    )
    return (
        recent.union(
            averages.read_except(months).join(short_history, "ticker", "left_semi")
        )
        if stats["tickers"]
        else recent
    )


def _find_tickers_with_short_history(
    tickers: DataFrame, stored: DataFrame
) -> DataFrame:
    """Return tickers that may have too few stored bars before ``first_new`` to fill the long window.

    Counts are pre-aggregated by month before the shuffle, so a month containing a later bar is excluded entirely.
    """
    monthly = stored.groupBy("ticker", by_month().value).agg(
        F.count("*").alias("bars"), F.max("date").alias("last")
    )
    prior_bar_count = F.when(
        F.col("last") < F.col("first_new"), F.col("bars")
    ).otherwise(0)
    counts = (
        tickers.join(monthly, "ticker", "left")
        .groupBy("ticker")
        .agg(F.sum(prior_bar_count).alias("earlier"))
    )
    return counts.filter(F.col("earlier") < LONG_WINDOW - 1).select("ticker")


def run_incremental_average_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rolling averages from the fact table, refresh them from staging, and return the refreshed rows."""
    lake = Lake.sandbox(spark, data_dir)
    store_averages(lake)
    return refresh_averages(lake)
