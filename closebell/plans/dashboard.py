"""Dashboard chart tables, all refreshed from a single pass over the fact table.

Each metric deduplicates to one bar per ticker and date and then partitions by ticker, which takes two full shuffles.
To avoid repeating them, the deduplicated bars are materialized once, bucketed by ticker, and reused by every metric.
"""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.bars import DAY_KEY, daily_bars
from closebell.plans.market.daily import latest_vs_prior_close, market_volume_trend
from closebell.plans.series.averages import rolling_close_averages
from closebell.plans.series.changes import (
    close_trend,
    daily_price_range,
    ticker_volume_movement,
)
from closebell.plans.series.periods import trend_kpi_rollup
from closebell.session import run_concurrently
from closebell.sources.lake import Lake
from closebell.sources.scratch import bucketed
from closebell.sources.store import WriteResult

CHARTS = {
    "close_trend": close_trend,
    "daily_price_range": daily_price_range,
    "latest_vs_prior_close": latest_vs_prior_close,
    "market_volume_trend": market_volume_trend,
    "ticker_volume_movement": ticker_volume_movement,
    "rolling_close_averages": rolling_close_averages,
    "trend_kpi_rollup": trend_kpi_rollup,
}

# Each bucket is read by one task; this many bars are about 100 MB of Parquet.
_BARS_PER_BUCKET = 3_000_000


def refresh_charts(lake: Lake) -> dict[str, WriteResult]:
    """Atomically replace each ``chart_<name>`` table; readers see the old version until the new one is complete."""
    facts = lake.facts.read()
    num_buckets = max(
        math.ceil(facts.count() / _BARS_PER_BUCKET),
        lake.spark.sparkContext.defaultParallelism,
    )

    def write_chart(name: str, bars: DataFrame) -> WriteResult:
        chart_df = CHARTS[name](bars)
        return lake.table(f"chart_{name}", chart_df.schema).replace(chart_df)

    with bucketed(daily_bars(facts), num_buckets, *DAY_KEY) as bars:
        write_results = run_concurrently(
            lake.spark, *(partial(write_chart, name, bars) for name in CHARTS)
        )
    return dict(zip(CHARTS, write_results, strict=True))


def run_dashboard_charts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all dashboard chart tables in one pass over the fact table and return their row counts."""
    write_results = refresh_charts(Lake.sandbox(spark, data_dir))
    row_count = F.count("*").alias("row_count")
    counts = (
        result.read().agg(F.lit(name).alias("chart"), row_count)
        for name, result in write_results.items()
    )
    return reduce(DataFrame.union, counts)
