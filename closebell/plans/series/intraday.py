"""Aggregations over intraday snapshots of daily bars, in the exchange's time zone."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.defaults import EXCHANGE_ZONE
from closebell.functions.dates import to_local_date, to_local_hour
from closebell.operators.bars import BAR_KEY, DAY_KEY, filter_keyed_bars
from closebell.operators.dedupe import deduplicate_by_max
from closebell.operators.timeline import SLICE_LENGTH, with_previous_value
from closebell.sources.tables import read_table


def build_exchange_day_bars(prices: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Return the latest bar per ticker and exchange-local date, so that evening bars keep their trade date.

    ``versions`` counts the day's distinct timestamps, and ``shifted`` counts those that fall on a different UTC date.
    """
    return (
        deduplicate_by_max(
            filter_keyed_bars(prices), BAR_KEY, ("loaded_at", "volume", "close")
        )
        .withColumn("trade_date", to_local_date("timestamp", zone))
        .groupBy("ticker", "trade_date")
        .agg(
            F.max("timestamp").alias("timestamp"),
            F.max_by("close", "timestamp").alias("close"),
            F.max_by("volume", "timestamp").alias("volume"),
            F.count("*").alias("versions"),
            F.count_if(to_local_date("timestamp") != F.col("trade_date")).alias(
                "shifted"
            ),
        )
    )


def compute_intraday_volume_profile(
    prices: DataFrame, zone: str = EXCHANGE_ZONE, slice_length: timedelta = SLICE_LENGTH
) -> DataFrame:
    """Aggregate the volume deltas between consecutive snapshots of a bar by ticker and exchange-local hour."""
    snapshots = (
        deduplicate_by_max(filter_keyed_bars(prices), BAR_KEY, ("loaded_at", "volume"))
        .filter(F.col("volume") >= 0)
        .select(*BAR_KEY, to_local_date("timestamp", zone).alias("date"), "volume")
    )
    return (
        with_previous_value(snapshots, DAY_KEY, "timestamp", "volume", slice_length)
        .withColumn("gain", F.col("volume") - F.col("previous"))
        .filter(F.isnotnull("gain"))
        .groupBy("ticker", "date", to_local_hour("timestamp", zone).alias("hour"))
        .agg(
            F.count("*").alias("steps"),
            F.sum("gain").alias("gain"),
            F.max("gain").alias("max_gain"),
        )
        .groupBy("ticker", "hour")
        .agg(
            F.sum("steps").alias("step_count"),
            F.count("*").alias("days"),
            F.sum("gain").alias("volume_gain"),
            F.max("max_gain").alias("max_gain"),
        )
    )


def run_exchange_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_exchange_day_bars(read_table(spark, data_dir, "stg_prices"))


def run_intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_intraday_volume_profile(read_table(spark, data_dir, "stg_prices"))
