"""Rolling highs and lows, and maximum drawdown."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.measures import (
    preceding_window,
    cumulative_window,
    ticker_date_window,
)
from closebell.operators.bars import DAY_KEY, get_daily_closes, repartition_by_ticker
from closebell.sources.tables import read_facts

DAYS_IN_52_WEEKS = 364


def with_trailing_high_low(closes: DataFrame, days: int) -> DataFrame:
    """Add ``past_high`` and ``past_low``, the ticker's maximum and minimum close in the ``days`` before each bar.

    A sliding window would rescan its whole frame for every row. Instead, dates are bucketed into blocks of ``days``,
    so each lookback combines two running aggregates: a suffix of the previous block and a prefix of the current one.
    No extra shuffle is needed if the input is already partitioned by ticker.
    """
    day = F.unix_date("date")
    block_window = Window.partitionBy("ticker", "block")
    previous_block_suffix = cumulative_window(
        block_window.orderBy(F.desc("day_in_block"), F.desc("carried"))
    )
    current_block_prefix = preceding_window(block_window.orderBy("date"))
    previous_block_close = F.when(F.col("carried") == 1, F.col("close"))
    return (
        closes.withColumn("carried", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumns(
            {
                "block": F.floor(day / days) + F.col("carried"),
                "day_in_block": F.pmod(day, F.lit(days)),
            }
        )
        .withColumns(
            {
                "past_high": F.max(previous_block_close).over(previous_block_suffix),
                "past_low": F.min(previous_block_close).over(previous_block_suffix),
            }
        )
        .filter(F.col("carried") == 0)
        .select(
            *closes.columns,
            F.greatest("past_high", F.max("close").over(current_block_prefix)).alias(
                "past_high"
            ),
            F.least("past_low", F.min("close").over(current_block_prefix)).alias(
                "past_low"
            ),
        )
    )


def yearly_high_low(facts: DataFrame) -> DataFrame:
    """Compute each bar's 52-week high and low close, its position in that range, and new high and new low flags."""
    close = F.col("close")
    high = F.greatest("past_high", close)
    low = F.least("past_low", close)
    closes = repartition_by_ticker(
        get_daily_closes(facts).drop("volume"), facts.count()
    )
    return with_trailing_high_low(closes, DAYS_IN_52_WEEKS).select(
        *DAY_KEY,
        close,
        high.alias("high_52w"),
        low.alias("low_52w"),
        F.try_divide(close - low, high - low).alias("range_position"),
        (close > F.col("past_high")).eqNullSafe(True).alias("new_high"),
        (close < F.col("past_low")).eqNullSafe(True).alias("new_low"),
    )


def max_drawdown(facts: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown in closing price, with its peak, trough and recovery dates."""
    close = F.col("close")
    running_window = cumulative_window(ticker_date_window())
    drawdown = F.struct(
        (close / F.col("peak")).alias("share_left"), "date", close, "peak"
    )
    trough = F.min(F.when(close < F.col("peak"), drawdown)).over(
        Window.partitionBy("ticker")
    )
    peak = F.col("trough.peak")
    is_recovered = (F.col("date") > F.col("trough.date")) & (close >= peak)
    return (
        get_daily_closes(facts)
        .withColumn("peak", F.max(close).over(running_window))
        .withColumn("trough", trough)
        .groupBy("ticker")
        .agg(
            F.coalesce(
                F.max(100 * (peak - F.col("trough.close")) / peak), F.lit(0.0)
            ).alias("drawdown_pct"),
            F.min(F.when(close == peak, F.col("date"))).alias("peak_date"),
            F.max("trough.date").alias("trough_date"),
            F.min(F.when(is_recovered, F.col("date"))).alias("recovery_date"),
        )
    )


def run_yearly_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly_high_low(read_facts(spark, data_dir))


def run_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return max_drawdown(read_facts(spark, data_dir))
