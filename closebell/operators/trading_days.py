"""Trading-day arithmetic, where trading days are the dates in the calendar dimension.

The calendar lookups have one row per date, so they stay small regardless of the market's size and can safely
use an unpartitioned window and a broadcast join.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def trading_days(dim_date: DataFrame) -> DataFrame:
    """Return the distinct non-null dates in the calendar dimension."""
    return dim_date.select("date").dropna().distinct()


def with_trading_day_counts(
    bars: DataFrame, dates: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Add cumulative trading-day counts: ``days_before`` excludes the bar's date and ``days_through`` includes it.

    ``dates`` is any table whose ``date`` column covers all the bars' dates, including non-trading days.
    """
    flagged_dates = dates.select("date", F.lit(0).alias("trades")).union(
        dim_date.select("date", F.lit(1))
    )
    running_count = F.sum("trades").over(Window.orderBy("date"))
    counts = (
        flagged_dates.dropna()
        .groupBy("date")
        .agg(F.max("trades").alias("trades"))
        .select(
            "date",
            (running_count - F.col("trades")).alias("days_before"),
            running_count.alias("days_through"),
        )
    )
    return bars.join(F.broadcast(counts), "date")


def with_trading_day(
    df: DataFrame, dim_date: DataFrame, index_col: str, output_col: str
) -> DataFrame:
    """Look up the date for the 1-based trading-day index in ``index_col`` and add it as ``output_col``."""
    indexed_days = trading_days(dim_date).select(
        F.row_number().over(Window.orderBy("date")).cast("long").alias(index_col),
        F.col("date").alias(output_col),
    )
    return df.join(F.broadcast(indexed_days), index_col)
