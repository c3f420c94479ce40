"""Dashboard summary table with each ticker's metrics as of its latest bar."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.measures import LONG_WINDOW, SHORT_WINDOW, pct_change
from closebell.operators.bars import daily_bars
from closebell.operators.listings import SEGMENT_COLUMNS, with_segment
from closebell.sources.lake import Lake
from closebell.sources.store import WriteResult


def dashboard_board(facts: DataFrame, dim_ticker: DataFrame) -> DataFrame:
    """Return each ticker's latest close, percent change, 7-bar and 30-bar averages, and 30-bar high and low."""

    def nth_latest_value(n: int, column: str) -> Column:
        return F.max(F.when(F.col("age") == n, F.col(column)))

    measures = {
        "last_date": F.max("date"),
        "close": nth_latest_value(1, "close"),
        "volume": nth_latest_value(1, "volume"),
        "prior_close": nth_latest_value(2, "close"),
        "pct_change": pct_change(
            nth_latest_value(1, "close"), nth_latest_value(2, "close")
        ),
        "avg_close_7": F.avg(F.when(F.col("age") <= SHORT_WINDOW, F.col("close"))),
        "avg_close_30": F.avg("close"),
        "high_30": F.max("high"),
        "low_30": F.min("low"),
        "avg_volume_30": F.avg("volume"),
    }
    summary = (
        daily_bars(facts)
        .withColumn(
            "age",
            F.row_number().over(Window.partitionBy("ticker").orderBy(F.desc("date"))),
        )
        .filter(F.col("age") <= LONG_WINDOW)
        .groupBy("ticker")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return with_segment(summary, dim_ticker).select(
        "ticker", *SEGMENT_COLUMNS, *measures
    )


def refresh_dashboard(lake: Lake) -> WriteResult:
    """Overwrite the dashboard table atomically, so readers see the previous version until the write completes."""
    summary = dashboard_board(lake.facts.read(), lake.dim_ticker.read())
    return lake.table("dashboard_board", summary.schema).replace(summary)


def run_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the per-ticker summary of latest close, change, averages, range and volume."""
    return refresh_dashboard(Lake.sandbox(spark, data_dir)).read()
