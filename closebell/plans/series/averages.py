"""Simple and exponential moving averages of closing prices, and moving average crossovers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.measures import (
    LONG_WINDOW,
    WINDOW_SIZES,
    close_moving_averages,
    bar_number,
    exceeds_tolerance,
    previous,
)
from closebell.operators.bars import DAY_KEY, build_close_series, get_daily_closes
from closebell.sources.tables import read_facts


def rolling_close_averages(facts: DataFrame) -> DataFrame:
    """Compute each ticker's average close over the last 7 and 30 trading days, with each window's bar count."""
    bar_counts = {
        f"bars_{size}": F.least(bar_number(), F.lit(size)).cast("long")
        for size in WINDOW_SIZES
    }
    return (
        get_daily_closes(facts)
        .select(*DAY_KEY, "close")
        .withColumns(close_moving_averages() | bar_counts)
    )


def compute_rolling_calendar_averages(facts: DataFrame) -> DataFrame:
    """Compute the average close and volume over the last 7 and 30 calendar days, ignoring days without a bar."""
    day_window = Window.partitionBy("ticker").orderBy("day_number")
    measures = {
        "bars": F.count("*"),
        "avg_close": F.avg("close"),
        "avg_volume": F.avg(F.when(F.col("volume") >= 0, F.col("volume"))),
    }
    columns = [
        measure.over(day_window.rangeBetween(1 - size, Window.currentRow)).alias(
            f"{name}_{size}"
        )
        for name, measure in measures.items()
        for size in WINDOW_SIZES
    ]
    return (
        get_daily_closes(facts)
        .withColumn("day_number", F.unix_date("date"))
        .select(*DAY_KEY, *columns)
    )


def find_average_crossovers(facts: DataFrame) -> DataFrame:
    """Return the bars where the 7-day average close crosses the 30-day average, once the 30-day window is full."""
    spread = F.col("avg_7") - F.col("avg_30")
    long_avg = F.col("avg_30")
    direction = F.when(exceeds_tolerance(spread, long_avg), "up").when(
        exceeds_tolerance(-spread, long_avg), "down"
    )
    return (
        get_daily_closes(facts)
        .withColumns(close_moving_averages() | {"bar": bar_number()})
        .withColumn("direction", direction)
        .filter((F.col("bar") >= LONG_WINDOW) & F.isnotnull("direction"))
        .withColumn("crossed", F.col("direction") != previous("direction"))
        .filter("crossed")
        .select(*DAY_KEY, "direction", "close", "avg_7", "avg_30")
    )


def compute_exponential_averages(facts: DataFrame) -> DataFrame:
    """Compute the 7-day and 30-day exponential moving averages (EMA) of the close over each ticker's full history.

    The EMA is recursive, so a window function cannot express it. Each task iterates over bar positions instead,
    vectorized across a batch of tickers.
    """

    def compute_ema_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bars = batch["series"].flatten()
            closes = bars.field("close").to_numpy()
            lengths = batch["series"].value_lengths().to_numpy()
            offsets = np.cumsum(lengths) - lengths
            emas = {span: closes.copy() for span in WINDOW_SIZES}
            for step in range(1, lengths.max(initial=0)):
                indices = offsets[lengths > step] + step
                for span, ema in emas.items():
                    alpha = 2 / (span + 1)
                    ema[indices] = (
                        alpha * closes[indices] + (1 - alpha) * ema[indices - 1]
                    )
            tickers = batch["ticker"].take(np.repeat(np.arange(len(batch)), lengths))
            columns = {"ticker": tickers, "date": bars.field("date"), "close": closes}
            yield pa.record_batch(
                columns | {f"ema_{span}": ema for span, ema in emas.items()}
            )

    schema = "ticker string, date date, close double, ema_7 double, ema_30 double"
    return build_close_series(facts).mapInArrow(compute_ema_batches, schema)


def run_rolling_close_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_close_averages(read_facts(spark, data_dir))


def run_rolling_calendar_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_rolling_calendar_averages(read_facts(spark, data_dir))


def run_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_average_crossovers(read_facts(spark, data_dir))


def run_exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_exponential_averages(read_facts(spark, data_dir))
