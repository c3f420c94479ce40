"""Daily data quality checks: date coverage across pipeline layers and stale price detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.defaults import UTC
from closebell.functions.dates import to_local_date
from closebell.functions.documents import parse_file_name_date
from closebell.functions.measures import (
    next_bar_value,
    previous,
    cumulative_window,
    ticker_date_window,
    traded_volume,
)
from closebell.operators.bars import DAY_KEY, get_daily_closes
from closebell.operators.keys import union_layers
from closebell.sources.feeds import BARS
from closebell.sources.tables import read_facts, read_tables

# Each date's ticker count is compared with the median over this many preceding dates that have facts.
_RECENT_DAYS = 10


def compute_day_coverage(
    loaded_days: DataFrame,
    bar_files: DataFrame,
    prices: DataFrame,
    dim_date: DataFrame,
    facts: DataFrame,
    min_coverage_ratio: float = 0.9,
    zone: str = UTC,
) -> DataFrame:
    """Return each date's counts per pipeline layer and its load ``state``.

    The day ledger and the date dimension each mark a date as permanently complete, so a date that failed after
    being marked, or was loaded from only some of its files, is never retried. From downstream to upstream, the
    states are: unmarked_facts, partial (below ``min_coverage_ratio`` of the trailing median ticker count), loaded,
    marked_without_facts, staged, landed and entered_only.
    """
    file_date = parse_file_name_date(F.col("file_name"), BARS.file_prefix)
    layer_dates = union_layers(
        ledger_entries=loaded_days.select(F.col("ingestion_date").alias("date")),
        landed_files=bar_files.select(file_date.alias("date")),
        staged_rows=prices.select(to_local_date("timestamp", zone).alias("date")),
        calendar_rows=dim_date.select("date"),
        fact_tickers=facts.select(*DAY_KEY).distinct().select("date"),
    )
    layers = [name for name in layer_dates.columns if name != "date"]
    ticker_count = F.col("fact_tickers")
    in_dim_date = F.col("calendar_rows") > 0
    # There is only one row per date, so the window partitions stay small.
    trailing_window = (
        Window.partitionBy(ticker_count > 0)
        .orderBy("date")
        .rowsBetween(-_RECENT_DAYS, -1)
    )
    recent_counts = F.collect_list(ticker_count).over(trailing_window)
    median_count = F.when(
        ticker_count > 0,
        F.get(F.sort_array(recent_counts), (F.size(recent_counts) / 2).cast("int")),
    )
    state = (
        F.when((ticker_count > 0) & ~in_dim_date, "unmarked_facts")
        .when(ticker_count < min_coverage_ratio * F.col("usual_tickers"), "partial")
        .when(ticker_count > 0, "loaded")
        .when(in_dim_date, "marked_without_facts")
        .when(F.col("staged_rows") > 0, "staged")
        .when(F.col("landed_files") > 0, "landed")
        .otherwise("entered_only")
    )
    return (
        layer_dates.filter(F.isnotnull("date"))
        .groupBy("date")
        .agg(*(F.count(layer).alias(layer) for layer in layers))
        .withColumn("usual_tickers", median_count)
        .withColumn("state", state)
    )


def find_stale_price_runs(facts: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs of at least ``min_bars`` bars with an unchanged close, indicating a trading halt or a stale feed.

    ``traded_bars`` counts the run's bars with positive volume. Volume at an unchanged price suggests a feed problem.
    """
    close_changed = ~F.col("close").eqNullSafe(previous("close"))
    return (
        get_daily_closes(facts)
        .withColumns(
            {"moves": close_changed, "is_last": next_bar_value("date").isNull()}
        )
        .withColumn(
            "run", F.count_if("moves").over(cumulative_window(ticker_date_window()))
        )
        .groupBy("ticker", "run", "close")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("bars"),
            F.count_if(traded_volume() > 0).alias("traded_bars"),
            F.bool_or("is_last").alias("ongoing"),
        )
        .filter(F.col("bars") >= min_bars)
        .select(
            "ticker",
            "start_date",
            "end_date",
            "close",
            "bars",
            "traded_bars",
            "ongoing",
        )
    )


def run_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = read_tables(
        spark,
        data_dir,
        "loaded_days",
        "bar_files",
        "stg_prices",
        "dim_date",
        "fact_daily_price",
    )
    return compute_day_coverage(*layers)


def run_stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_stale_price_runs(read_facts(spark, data_dir))
