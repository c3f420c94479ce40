"""Forward-filled close series for charts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.measures import next_bar_value
from closebell.operators.bars import DAY_KEY, get_daily_closes
from closebell.operators.trading_days import with_trading_day, with_trading_day_counts
from closebell.sources.tables import read_tables


def forward_fill_closes(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return a close for every trading day from each ticker's first bar to its last, forward-filling gaps.

    Each bar is exploded into the trading days it covers, which avoids a cross join with the calendar.
    """
    fill_start = F.col("days_before") + 1
    fill_end = F.coalesce(next_bar_value("days_before"), "days_through")
    exploded = (
        with_trading_day_counts(get_daily_closes(facts), facts, dim_date)
        .withColumn("last_covered", fill_end)
        .filter(fill_start <= F.col("last_covered"))
        .withColumn("day_number", F.explode(F.sequence(fill_start, "last_covered")))
        .withColumnRenamed("date", "source_date")
    )
    filled = (F.col("source_date") < F.col("date")).alias("filled")
    return with_trading_day(exploded, dim_date, "day_number", "date").select(
        *DAY_KEY, "close", "source_date", filled
    )


def run_filled_close_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return forward_fill_closes(
        *read_tables(spark, data_dir, "fact_daily_price", "dim_date")
    )
