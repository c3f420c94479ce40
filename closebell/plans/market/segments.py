"""Market metrics by segment, defined as a ticker's market and security type."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.measures import cumulative_window
from closebell.operators.bars import daily_bars, get_daily_closes, compute_daily_returns
from closebell.operators.listings import SEGMENT_COLUMNS, with_segment
from closebell.operators.median import count_sum_median
from closebell.sources.tables import read_tables

INDEX_BASE = 100


def compute_weekday_volume_pattern(
    facts: DataFrame, dim_ticker: DataFrame
) -> DataFrame:
    """Compute mean and exact median volume per segment and weekday, and each weekday's share of segment volume."""
    bars = with_segment(
        get_daily_closes(facts).filter(F.col("volume") >= 0), dim_ticker
    )
    group_keys = [*SEGMENT_COLUMNS, "weekday"]
    return count_sum_median(
        bars.withColumn("weekday", F.dayname("date")), group_keys, "volume"
    ).select(
        *group_keys,
        F.col("count").alias("bars"),
        (F.col("sum") / F.col("count")).alias("mean_volume"),
        F.col("median").alias("median_volume"),
        F.try_divide(
            "sum", F.sum("sum").over(Window.partitionBy(*SEGMENT_COLUMNS))
        ).alias("volume_share"),
    )


def build_turnover_cube(facts: DataFrame, dim_ticker: DataFrame) -> DataFrame:
    """Aggregate volume and traded value for every combination of market, type and month; totals are labelled 'ALL'.

    Each ticker belongs to one segment, so distinct ticker counts are additive within a month, and across months if
    a ticker is counted only in its first month. The cube can therefore run on sums per segment and month, avoiding
    a distinct count.
    """
    group_keys = [*SEGMENT_COLUMNS, "month"]
    sums = [
        F.sum(name).alias(name)
        for name in ("bars", "tickers", "newcomers", "volume", "turnover")
    ]
    is_first_month = (
        F.row_number().over(Window.partitionBy("ticker").orderBy("month")) == 1
    )
    ticker_months = (
        daily_bars(facts)
        .filter(F.col("volume") > 0)
        .select(
            "ticker",
            "date",
            "volume",
            (F.col("volume") * F.coalesce("vwap", "close")).alias("turnover"),
        )
        .repartition("ticker")
        .groupBy("ticker", F.trunc("date", "month").alias("month"))
        .agg(
            F.count("*").alias("bars"),
            F.sum("volume").alias("volume"),
            F.sum("turnover").alias("turnover"),
        )
        .withColumns({"tickers": F.lit(1), "newcomers": is_first_month.cast("int")})
    )
    return (
        with_segment(ticker_months, dim_ticker)
        .groupBy(*group_keys)
        .agg(*sums)
        .withColumn("month", F.date_format("month", "yyyy-MM"))
        .cube(*group_keys)
        .agg(*sums)
        .withColumn(
            "tickers",
            F.when(F.isnull("month"), F.col("newcomers")).otherwise(F.col("tickers")),
        )
        .fillna("ALL", group_keys)
        .drop("newcomers")
    )


def compute_segment_return_index(facts: DataFrame, dim_ticker: DataFrame) -> DataFrame:
    """Compute an equal-weighted index per segment by compounding its mean daily returns from a base of 100."""
    running_window = cumulative_window(
        Window.partitionBy(*SEGMENT_COLUMNS).orderBy("date")
    )
    return (
        with_segment(compute_daily_returns(facts), dim_ticker)
        .groupBy(*SEGMENT_COLUMNS, "date")
        .agg(F.count("*").alias("members"), (1 + F.avg("daily_return")).alias("growth"))
        .withColumn(
            "index_level", INDEX_BASE * F.product("growth").over(running_window)
        )
    )


def run_weekday_volume_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_weekday_volume_pattern(
        *read_tables(spark, data_dir, "fact_daily_price", "dim_ticker")
    )


def run_turnover_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_turnover_cube(
        *read_tables(spark, data_dir, "fact_daily_price", "dim_ticker")
    )


def run_segment_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_segment_return_index(
        *read_tables(spark, data_dir, "fact_daily_price", "dim_ticker")
    )
