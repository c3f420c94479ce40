"""Fact table maintenance by ticker and day, covering the rows that a date-based incremental load misses.

By default these jobs scan all of staging. With ``arrived_since`` they read only the days that received rows on
or after that date, which is sufficient for incremental runs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.defaults import RUN_DATE, UTC
from closebell.functions.dates import is_in_dates
from closebell.operators.bars import DAY_KEY, get_closing_versions
from closebell.operators.keys import anti_join, build_ticker_lookup
from closebell.plans.warehouse.dimensions import (
    calendar_rows,
    load_dim_ticker,
    loaded_dates,
)
from closebell.schemas import BAR_VALUE_COLUMNS, FACT_DAILY_PRICE
from closebell.session import run_concurrently
from closebell.sources.lake import Lake
from closebell.sources.merge import upsert
from closebell.sources.store import WriteResult


def load_late_bars(
    lake: Lake, run_date: date, zone: str = UTC, arrived_since: date | None = None
) -> WriteResult:
    """Append the missing facts for known tickers and staged days. ``late`` flags previously loaded days.

    This loads late-arriving bars and backfills tickers that were listed later. Existing facts are never updated.
    """
    _, staged_days, loaded_days = run_concurrently(
        lake.spark,
        lambda: load_dim_ticker(lake),
        lambda: lake.staged_days(zone, arrived_since),
        lambda: loaded_dates(lake.dim_date.read()),
    )
    prices = lake.staged_on(staged_days, zone)
    bars = get_closing_versions(prices, zone).join(
        build_ticker_lookup(lake.dim_ticker.read()), "ticker", "left_semi"
    )
    missing_bars = anti_join(bars, lake.facts.read(staged_days), *DAY_KEY)
    is_late = is_in_dates("date", loaded_days).alias("late")
    write_result = lake.facts.append(
        missing_bars.select(*FACT_DAILY_PRICE.names, is_late), label=str(run_date)
    )
    lake.dim_date.append(
        calendar_rows(lake.spark, set(staged_days) - loaded_days), label=str(run_date)
    )
    return write_result


def build_day_grain_facts(
    prices: DataFrame, listings: DataFrame, zone: str = UTC
) -> DataFrame:
    """Return exactly one fact per listed ticker and staged day, with the count of intraday ``versions``."""
    bars = get_closing_versions(prices, zone, versions=F.count_distinct("timestamp"))
    return bars.join(build_ticker_lookup(listings), "ticker", "left_semi").select(
        *FACT_DAILY_PRICE.names, "versions"
    )


def rebuild_facts(lake: Lake, zone: str = UTC) -> WriteResult:
    """Overwrite the fact table with day-grain facts built from the full staging history."""
    return lake.facts.replace(
        build_day_grain_facts(lake.ever_staged(), lake.stg_tickers.read(), zone)
    )


def find_fact_corrections(
    prices: DataFrame, dim_ticker: DataFrame, facts: DataFrame, zone: str = UTC
) -> DataFrame:
    """Return the staged daily bars whose fact rows are missing, have different values, or are duplicated."""
    bar_values = F.struct(*BAR_VALUE_COLUMNS)
    rows_replaced = F.col("rows_replaced")
    existing = facts.groupBy(*DAY_KEY).agg(
        F.count("*").alias("rows_replaced"), F.max(bar_values).alias("stored")
    )
    action = F.when(rows_replaced == 0, "insert").otherwise("update")
    return (
        get_closing_versions(prices, zone)
        .join(existing, list(DAY_KEY), "left")
        .fillna(0, ["rows_replaced"])
        .filter((rows_replaced != 1) | (bar_values != F.col("stored")))
        .join(build_ticker_lookup(dim_ticker), "ticker", "left_semi")
        .select(*FACT_DAILY_PRICE.names, action.alias("action"), rows_replaced)
    )


def upsert_corrections(
    lake: Lake, zone: str = UTC, arrived_since: date | None = None
) -> DataFrame:
    """Upsert corrections into the fact table and return them. Only the affected date partitions are rewritten."""
    days = lake.staged_days(zone, arrived_since)
    corrections = find_fact_corrections(
        lake.staged_on(days, zone), lake.dim_ticker.read(), lake.facts.read(days), zone
    )
    return upsert(lake.facts, corrections, DAY_KEY)


def run_late_bar_load(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Load facts by missing (ticker, day) key rather than by new date, and return the appended rows."""
    return load_late_bars(Lake.sandbox(spark, data_dir), run_date).read()


def run_fact_day_grain_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the fact table from all of staging with one row per ticker and day, and return it."""
    return rebuild_facts(Lake.sandbox(spark, data_dir)).read()


def run_fact_correction_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged bars into the fact table by ticker and day, and return the inserted and updated rows."""
    return upsert_corrections(Lake.sandbox(spark, data_dir))
