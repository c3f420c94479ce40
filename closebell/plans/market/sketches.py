"""Approximate aggregations using mergeable sketches, whose size is independent of ticker cardinality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import to_local_date
from closebell.functions.measures import LONG_WINDOW, WINDOW_SIZES
from closebell.operators.bars import get_daily_closes
from closebell.sources.tables import read_facts, read_table

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Tickers with at least 2% of a load date's rows must be reported; those below 1% must not.
HEAVY_HITTER_SHARE = 0.015

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Bounds the relative rank error of each quantile at 1/2,000.
_QUANTILE_ACCURACY = 2_000
# Tracking 1,500 tickers keeps each count's error within 0.2% of the total row count.
_MAX_TRACKED_TICKERS = 1_500
# At most this many tickers can each account for 1% of the rows.
_MAX_HEAVY_HITTER_CANDIDATES = 100


def estimate_active_tickers(facts: DataFrame) -> DataFrame:
    """Estimate the distinct tickers traded per date and over trailing windows of 7 and 30 calendar days."""
    # The HLL sketch ignores empty strings, so hash the ticker to ensure an empty one is still counted.
    sketch = F.hll_sketch_agg(F.xxhash64("ticker"), _HLL_LG_CONFIG_K)
    unions = {
        days: F.hll_union_agg(F.when(F.col("age") < days, F.col("sketch")))
        for days in (1, *WINDOW_SIZES)
    }
    return (
        facts.filter(F.col("volume") > 0)
        .groupBy("date")
        .agg(sketch.alias("sketch"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(LONG_WINDOW - 1))))
        .groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            F.min("age").alias("youngest"),
            *(
                F.hll_sketch_estimate(union).alias(f"tickers_{days}d")
                for days, union in unions.items()
            ),
        )
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )


def estimate_volume_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of daily volume, per month and overall."""
    estimates = F.percentile_approx(
        "volume", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        get_daily_closes(facts)
        .filter(F.col("volume") >= 0)
        .select(F.trunc("date", "month").alias("month"), "volume")
        .rollup("month")
        .agg(F.count("*").alias("bars"), estimates.alias("estimates"))
        .select(
            F.coalesce(F.date_format("month", "yyyy-MM"), F.lit("all")).alias("period"),
            "bars",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def estimate_heavy_hitters(prices: DataFrame) -> DataFrame:
    """Return the heavy-hitter tickers in staged prices per load date, with their estimated row counts."""
    top_k = F.call_function(
        "approx_top_k",
        F.col("ticker"),
        F.lit(_MAX_HEAVY_HITTER_CANDIDATES),
        F.lit(_MAX_TRACKED_TICKERS),
    )
    return (
        prices.filter(F.isnotnull("ticker"))
        .groupBy(to_local_date("loaded_at").alias("load_date"))
        .agg(F.count("*").alias("day_rows"), top_k.alias("frequent"))
        .select(
            "load_date",
            "day_rows",
            F.inline("frequent").alias("ticker", "estimated_rows"),
        )
        .filter(F.col("estimated_rows") >= HEAVY_HITTER_SHARE * F.col("day_rows"))
        .select("load_date", "ticker", "day_rows", "estimated_rows")
    )


def run_approx_active_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimate_active_tickers(read_facts(spark, data_dir))


def run_approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimate_volume_quantiles(read_facts(spark, data_dir))


def run_approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimate_heavy_hitters(read_table(spark, data_dir, "stg_prices"))
