"""Row count audits for loads from staging into the star schema."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.defaults import EXCHANGE_ZONE, UTC
from closebell.functions.dates import to_local_date
from closebell.functions.measures import cumulative_window, sum_or_zero
from closebell.operators.bars import BAR_KEY
from closebell.operators.keys import (
    flag_matching_keys,
    has_non_null_keys,
    build_ticker_lookup,
)
from closebell.operators.trading_days import trading_days
from closebell.sources.tables import read_tables

OUTCOMES = ("already_present", "rejected", "loaded")


def _summarize_outcomes(target_table: str, counts: DataFrame) -> DataFrame:
    """Sum the ``rows`` and distinct ``keys`` counts by ``outcome``; a null outcome indicates a null key."""
    outcome = F.col("outcome")
    row_count = F.col("rows")
    key_count = F.col("keys")
    return counts.agg(
        F.lit(target_table).alias("target"),
        sum_or_zero(row_count).alias("rows_read"),
        sum_or_zero(F.when(outcome.isNull(), row_count)).alias("null_keys"),
        sum_or_zero(F.when(outcome.isNotNull(), row_count - key_count)).alias(
            "duplicates"
        ),
        *(
            sum_or_zero(F.when(outcome == name, key_count)).alias(name)
            for name in OUTCOMES
        ),
    )


def _count_dimension_outcomes(
    source: DataFrame, existing_keys: DataFrame, key: str
) -> DataFrame:
    outcome = F.when(F.col("present"), "already_present").when(
        has_non_null_keys(key), "loaded"
    )
    counts_by_key = source.groupBy(key).agg(
        F.count("*").alias("rows"), F.lit(1).alias("keys")
    )
    return flag_matching_keys(counts_by_key, existing_keys, "present").withColumn(
        "outcome", outcome
    )


def load_audit(
    prices: DataFrame,
    listings: DataFrame,
    dim_ticker: DataFrame,
    dim_date: DataFrame,
    zone: str = UTC,
) -> DataFrame:
    """Count staged rows by outcome for each target table: null key, duplicate, already present, rejected or loaded."""
    bar_date = to_local_date("timestamp", zone).alias("date")
    daily_counts = (
        prices.groupBy(*BAR_KEY)
        .count()
        .groupBy("ticker", bar_date)
        .agg(F.sum("count").alias("rows"), F.count("*").alias("keys"))
    )
    daily_counts = flag_matching_keys(daily_counts, trading_days(dim_date), "present")
    daily_counts = flag_matching_keys(
        daily_counts, build_ticker_lookup(dim_ticker, listings), "known"
    )
    outcome = (
        F.when(F.col("present"), "already_present")
        .when(F.col("known"), "loaded")
        .otherwise("rejected")
    )
    fact_counts = daily_counts.withColumn(
        "outcome", F.when(has_non_null_keys("ticker", "date"), outcome)
    )
    return (
        _summarize_outcomes(
            "dim_ticker",
            _count_dimension_outcomes(
                listings, build_ticker_lookup(dim_ticker), "ticker"
            ),
        )
        .union(
            _summarize_outcomes(
                "dim_date",
                _count_dimension_outcomes(
                    prices.select(bar_date), trading_days(dim_date), "date"
                ),
            )
        )
        .union(_summarize_outcomes("fact_daily_price", fact_counts))
    )


def simulate_nightly_loads(
    prices: DataFrame, listings: DataFrame, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Simulate nightly loads that only add new dates, and count the late-arriving bars they would permanently lose.

    Individual runs need not be replayed: a date is added by the first run that sees it, and a bar is loaded if
    and only if it first arrives in that same run.
    """
    run_date = to_local_date("loaded_at").alias("run_date")
    arrivals = (
        prices.filter(F.isnotnull("timestamp"))
        .groupBy(*BAR_KEY)
        .agg(F.min("loaded_at").alias("loaded_at"))
        .groupBy("ticker", to_local_date("timestamp", zone).alias("date"), run_date)
        .agg(F.count("ticker").alias("bars"))
    )
    is_listed = F.col("known")
    bar_count = F.col("bars")
    adds_date = F.col("adds_date")
    outcomes = (
        flag_matching_keys(arrivals, build_ticker_lookup(listings), "known")
        .groupBy("date", "run_date")
        .agg(
            sum_or_zero(F.when(is_listed, bar_count)).alias("listed"),
            sum_or_zero(F.when(~is_listed, bar_count)).alias("unlisted"),
        )
        .withColumn(
            "adds_date",
            F.col("run_date") == F.min("run_date").over(Window.partitionBy("date")),
        )
    )
    # A run with only redelivered bars or null timestamps has no outcomes, but still needs an output row.
    return (
        outcomes.unionByName(prices.select(run_date), allowMissingColumns=True)
        .groupBy("run_date")
        .agg(
            F.count_if(adds_date).alias("new_dates"),
            sum_or_zero(F.when(adds_date, F.col("listed"))).alias("loaded"),
            sum_or_zero(F.when(~adds_date, F.col("listed"))).alias("lost"),
            sum_or_zero("unlisted").alias("rejected"),
        )
        .withColumn(
            "total_loaded",
            F.sum("loaded").over(cumulative_window(Window.orderBy("run_date"))),
        )
    )


def run_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_audit(
        *read_tables(
            spark, data_dir, "stg_prices", "stg_tickers", "dim_ticker", "dim_date"
        )
    )


def run_nightly_load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return simulate_nightly_loads(
        *read_tables(spark, data_dir, "stg_prices", "stg_tickers")
    )
