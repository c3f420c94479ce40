"""Daily market-wide metrics.

The unpartitioned windows in this module are safe because they run over only one row per date.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.measures import (
    LONG_WINDOW,
    WINDOW_SIZES,
    bar_number,
    exceeds_tolerance,
    trailing_window,
    pct_change,
    previous,
    cumulative_window,
    traded_volume,
)
from closebell.operators.bars import (
    get_daily_closes,
    repartition_by_ticker,
    with_daily_return,
)
from closebell.operators.keys import collect_distinct_dates
from closebell.sources.tables import read_facts


def latest_vs_prior_close(facts: DataFrame) -> DataFrame:
    """Compare each ticker's close on the fact table's latest date with its close on the prior date.

    The two dates are collected first, so only their partitions are deduplicated and shuffled.
    """
    dates = collect_distinct_dates(facts.filter(F.col("close") > 0), F.col("date"))[-2:]
    prior_date, latest_date = (
        F.lit(day).cast("date") for day in [None, None, *dates][-2:]
    )
    latest_close = F.max(F.when(F.col("date") == latest_date, F.col("close")))
    prior_close = F.max(F.when(F.col("date") == prior_date, F.col("close")))
    return (
        get_daily_closes(facts.filter(F.col("date").isin(dates)))
        .groupBy("ticker")
        .agg(
            latest_date.alias("latest_date"),
            prior_date.alias("prior_date"),
            latest_close.alias("latest_close"),
            prior_close.alias("prior_close"),
            (latest_close - prior_close).alias("change"),
            pct_change(latest_close, prior_close).alias("pct_change"),
        )
    )


def market_volume_trend(facts: DataFrame) -> DataFrame:
    """Compute daily market volume, its change from the prior date, and its 7-day and 30-day moving averages."""
    date_window = Window.orderBy("date")
    volume = F.col("volume")
    prior_volume = F.lag("volume").over(date_window)
    moving_averages = {
        f"avg_volume_{size}": F.avg(volume).over(
            date_window.rowsBetween(1 - size, Window.currentRow)
        )
        for size in WINDOW_SIZES
    }
    return (
        get_daily_closes(facts)
        .groupBy("date")
        .agg(F.count("*").alias("tickers"), F.sum(traded_volume()).alias("volume"))
        .withColumns(
            {
                "change": volume - prior_volume,
                "pct_change": pct_change(volume, prior_volume),
            }
            | moving_averages
        )
    )


def compute_market_breadth(facts: DataFrame) -> DataFrame:
    """Count daily advancers, decliners and tickers above their 30-day average, and add the advance-decline line."""
    close = F.col("close")
    prior_close = F.col("prior_close")
    moving_avg = F.col("avg_30")
    full_window_avg = F.when(
        bar_number() >= LONG_WINDOW, F.avg(close).over(trailing_window(LONG_WINDOW))
    )
    advance_decline_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        cumulative_window(Window.orderBy("date"))
    )
    return (
        get_daily_closes(facts)
        .withColumns({"prior_close": previous("close"), "avg_30": full_window_avg})
        .groupBy("date")
        .agg(
            F.count("*").alias("tickers"),
            F.count_if(close > prior_close).alias("advancers"),
            F.count_if(close < prior_close).alias("decliners"),
            F.count_if(close == prior_close).alias("unchanged"),
            F.count_if(exceeds_tolerance(close - moving_avg, moving_avg)).alias(
                "above_avg_30"
            ),
        )
        .withColumn("advance_decline_line", advance_decline_line)
    )


def top_movers(facts: DataFrame, places: int = 10) -> DataFrame:
    """Rank each day's top gainers, top losers and most active tickers, breaking ties by ascending ticker.

    Spark applies the rank limit in each task before the shuffle, so a full day's bars are never shuffled to one task.
    """
    scores = {
        "gainers": F.col("daily_return"),
        "losers": -F.col("daily_return"),
        "most_active": F.col("volume"),
    }
    entries = [
        F.struct(F.lit(category).alias("board"), score.alias("score"))
        for category, score in scores.items()
    ]
    rank_window = Window.partitionBy("date", "board").orderBy(F.desc("score"), "ticker")
    return (
        with_daily_return(repartition_by_ticker(get_daily_closes(facts), facts.count()))
        .select("*", F.inline(F.array(*entries)))
        .filter(F.col("score") > 0)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select("date", "board", "place", "ticker", "close", "volume", "daily_return")
    )


def run_latest_vs_prior_close(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_vs_prior_close(read_facts(spark, data_dir))


def run_market_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_volume_trend(read_facts(spark, data_dir))


def run_market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_market_breadth(read_facts(spark, data_dir))


def run_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_movers(read_facts(spark, data_dir))
