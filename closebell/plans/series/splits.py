"""Stock split detection and split-adjusted price history.

The feed adjusts bars only for splits known at fetch time, and loaded days are never refetched.
A later split therefore looks like a price crash in every chart, average and return that spans it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.measures import (
    preceding_window,
    next_bar_value,
    previous,
    ticker_date_window,
)
from closebell.functions.splits import nearest_split_ratio
from closebell.operators.bars import DAY_KEY, daily_bars, repartition_by_ticker
from closebell.sources.tables import read_facts

_PRICE_COLUMNS = ("open", "high", "low", "close", "vwap")

# The split ratio tolerance is this multiple of the ticker's median move, clamped so that 9:1 and 10:1 stay distinct.
_MEDIAN_MOVES = 4
_LEAST_TOLERANCE, _MOST_TOLERANCE = 0.03, 0.08
_VOLUME_BARS = 10


def with_split_ratio(bars: DataFrame) -> DataFrame:
    """Add ``split_ratio`` to the first bar after each split, and ``suspected_ratio`` where only prices suggest one.

    A split changes the close by a round ratio, within a tolerance based on the ticker's median move. The change must
    happen overnight and persist: the previous two closes are at the old level, while this bar's open and the next
    close, if any, are at the new one. This rejects a single bad price, but a real crash may still pass, so average
    log volume must also shift with the share count, by 0.5 to 2 times the log of the ratio.
    """

    def log_distance(price: Column | str, other: Column | str) -> Column:
        return F.abs(F.log(price) - F.log(other))

    def avg_log_volume(start: int, end: int) -> Column:
        segment_window = Window.partitionBy("ticker", "jumps").orderBy("date")
        return F.avg(F.log("volume")).over(segment_window.rowsBetween(start, end))

    raw_tolerance = _MEDIAN_MOVES * F.median("move").over(Window.partitionBy("ticker"))
    noise = F.greatest(
        log_distance("prior", "earlier"),
        log_distance("open", "close"),
        log_distance("next", "close"),
    )
    is_level_shift = F.isnotnull("earlier") & (noise <= F.col("move") / 3)
    ratio = F.when(
        is_level_shift,
        nearest_split_ratio(F.col("prior"), F.col("close"), F.col("tolerance")),
    )
    # "jumps" never decreases over time, so this is date order. It matches the existing order and avoids another sort.
    volume_before = F.lag("volume_until").over(
        Window.partitionBy("ticker").orderBy("jumps", "date")
    )
    volume_confirms_split = (
        (F.col("volume_shift") / F.log("ratio")).between(0.5, 2).eqNullSafe(True)
    )
    return (
        bars.withColumns(
            {
                "prior": previous("close"),
                "earlier": previous("close", 2),
                "next": next_bar_value("close"),
            }
        )
        .withColumn("move", log_distance("prior", "close"))
        .withColumn(
            "tolerance",
            F.least(
                F.greatest(raw_tolerance, F.lit(_LEAST_TOLERANCE)),
                F.lit(_MOST_TOLERANCE),
            ),
        )
        .withColumn("ratio", ratio)
        .withColumn("jumps", F.count("ratio").over(ticker_date_window()))
        .withColumns(
            {
                "volume_from": avg_log_volume(0, _VOLUME_BARS - 1),
                "volume_until": avg_log_volume(1 - _VOLUME_BARS, 0),
            }
        )
        .withColumn("volume_shift", F.col("volume_from") - volume_before)
        .select(
            *bars.columns,
            F.when(volume_confirms_split, F.col("ratio")).alias("split_ratio"),
            F.when(~volume_confirms_split, F.col("ratio")).alias("suspected_ratio"),
        )
    )


def split_adjusted_bars(facts: DataFrame) -> DataFrame:
    """Adjust daily bars by dividing prices and multiplying volume by the cumulative ``factor`` of later splits.

    Suspected splits are flagged but not applied.
    """
    later_bars_window = preceding_window(
        Window.partitionBy("ticker").orderBy(F.desc("date"))
    )
    factor = F.col("factor")
    return (
        with_split_ratio(repartition_by_ticker(daily_bars(facts), facts.count()))
        .withColumn(
            "factor",
            F.coalesce(F.product("split_ratio").over(later_bars_window), F.lit(1.0)),
        )
        .withColumns(
            {price: F.col(price) / factor for price in _PRICE_COLUMNS}
            | {"volume": F.col("volume") * factor}
        )
        .select(
            *DAY_KEY,
            *_PRICE_COLUMNS,
            "volume",
            "split_ratio",
            "suspected_ratio",
            factor,
        )
    )


def run_split_adjusted_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_adjusted_bars(read_facts(spark, data_dir))
