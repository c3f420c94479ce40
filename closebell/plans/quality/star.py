"""Data quality checks for the star schema: key integrity, missing bars and reconciliation with staging."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.defaults import UTC
from closebell.functions.dates import is_in_dates
from closebell.functions.measures import next_bar_value, previous
from closebell.operators.bars import DAY_KEY, with_bar_date, get_staged_closes
from closebell.operators.dedupe import deduplicate_by_max
from closebell.operators.keys import collect_distinct_dates, union_layers
from closebell.operators.trading_days import (
    trading_days,
    with_trading_day,
    with_trading_day_counts,
)
from closebell.sources.tables import read_tables


def _find_key_violations(
    dimension: DataFrame, fact_counts: DataFrame, key: str, **extra_checks: Column
) -> DataFrame:
    """Return one row per key violation in a dimension. ``extra_checks`` maps check names to violating row counts."""
    dimension_rows = F.col("dimension_rows")
    fact_rows = F.col("fact_rows")
    checks = {
        "null_key": F.when(F.isnull(key), dimension_rows),
        f"repeated_{key}": F.when(
            F.isnotnull(key) & (dimension_rows > 1), dimension_rows
        ),
        f"orphan_{key}": F.when(dimension_rows.isNull(), fact_rows),
        **extra_checks,
    }
    subject = F.coalesce(F.col(key).cast("string"), F.lit(f"dim_{key}"))
    return (
        dimension.groupBy(key)
        .agg(F.count("*").alias("dimension_rows"))
        .join(fact_counts, key, "full")
        .select(
            subject.alias("subject"),
            *(count.alias(name) for name, count in checks.items()),
        )
        .unpivot("subject", list(checks), "problem", "row_count")
        .filter(F.col("row_count") > 0)
        .select("problem", "subject", "row_count")
    )


def check_warehouse_integrity(
    facts: DataFrame, dim_ticker: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Return all primary key and referential integrity violations. The result is empty for a valid warehouse."""
    fact_rows = F.count("*").alias("fact_rows")
    per_ticker = facts.groupBy("ticker").agg(
        fact_rows, F.count_distinct("date").alias("dates")
    )
    per_date = facts.groupBy("date").agg(fact_rows)
    surplus_rows = F.col("fact_rows") - F.col("dates")
    unused_rows = F.when(
        F.isnotnull("date") & F.isnull("fact_rows"), F.col("dimension_rows")
    )
    ticker_violations = _find_key_violations(
        dim_ticker, per_ticker, "ticker", surplus_facts=surplus_rows
    )
    return ticker_violations.union(
        _find_key_violations(dim_date, per_date, "date", date_without_facts=unused_rows)
    )


def reconcile_staging_with_facts(
    prices: DataFrame, facts: DataFrame, dim_date: DataFrame, zone: str = UTC
) -> DataFrame:
    """Count matching, differing, staging-only and fact-only bars for each loaded date still in staging.

    The dates are collected first to avoid scanning or shuffling the rest of the fact table.
    """
    loaded_prices = with_bar_date(prices, zone).join(
        F.broadcast(trading_days(dim_date)), "date", "left_semi"
    )
    date_filter = is_in_dates(
        "date", collect_distinct_dates(loaded_prices, F.col("date"))
    )
    values = F.struct("volume", "close")
    staged_bars = (
        get_staged_closes(prices, zone)
        .filter(date_filter)
        .select(*DAY_KEY, values.alias("staged"))
    )
    fact_bars = deduplicate_by_max(
        facts.filter(date_filter), DAY_KEY, ("volume", "close")
    )
    return (
        staged_bars.join(
            fact_bars.select(*DAY_KEY, values.alias("stored")), list(DAY_KEY), "full"
        )
        .groupBy("date")
        .agg(
            F.count_if(F.col("staged") == F.col("stored")).alias("matching"),
            F.count_if(F.col("staged") != F.col("stored")).alias("differing"),
            F.count_if(F.isnull("stored")).alias("staged_only"),
            F.count_if(F.isnull("staged")).alias("fact_only"),
        )
    )


def find_missing_bar_gaps(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return the ranges of missing trading days between each ticker's first and last fact rows.

    Gaps are detected as jumps in the trading-day count between consecutive rows, without generating the missing days.
    A row dated outside the trading calendar can start or end a ticker's history, but does not split a gap.
    """
    is_first_or_last = previous("date").isNull() | next_bar_value("date").isNull()
    gaps = (
        with_trading_day_counts(facts.select(*DAY_KEY).distinct(), facts, dim_date)
        .withColumn(
            "bounds_gap",
            is_first_or_last | (F.col("days_through") > F.col("days_before")),
        )
        .filter("bounds_gap")
        .select(
            "ticker",
            (previous("days_through") + 1).alias("first"),
            F.col("days_before").alias("last"),
        )
        .filter(F.col("first") <= F.col("last"))
    )
    ranges = with_trading_day(
        with_trading_day(gaps, dim_date, "first", "gap_start"),
        dim_date,
        "last",
        "gap_end",
    )
    return ranges.select(
        "ticker",
        "gap_start",
        "gap_end",
        (F.col("last") - F.col("first") + 1).alias("missing_days"),
    )


def compute_ticker_coverage(
    listings: DataFrame, dim_ticker: DataFrame, prices: DataFrame, facts: DataFrame
) -> DataFrame:
    """Report which layers contain each ticker and how many days its last fact row lags the latest fact date."""
    layer_rows = union_layers(
        listing=listings.select("ticker"),
        dimension=dim_ticker.select("ticker"),
        staged=prices.select("ticker"),
        fact=facts.select(*DAY_KEY),
    )
    return (
        layer_rows.filter(F.isnotnull("ticker"))
        .groupBy("ticker")
        .agg(
            (F.count("listing") > 0).alias("listed"),
            (F.count("dimension") > 0).alias("in_dimension"),
            F.count("staged").alias("staged_rows"),
            F.count("fact").alias("fact_rows"),
            F.min("date").alias("first_fact_date"),
            F.max("date").alias("last_fact_date"),
        )
        .withColumn(
            "days_stale",
            F.datediff(facts.agg(F.max("date")).scalar(), "last_fact_date"),
        )
    )


def run_warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return check_warehouse_integrity(
        *read_tables(spark, data_dir, "fact_daily_price", "dim_ticker", "dim_date")
    )


def run_staging_fact_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_staging_with_facts(
        *read_tables(spark, data_dir, "stg_prices", "fact_daily_price", "dim_date")
    )


def run_missing_bar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_missing_bar_gaps(
        *read_tables(spark, data_dir, "fact_daily_price", "dim_date")
    )


def run_ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = read_tables(
        spark, data_dir, "stg_tickers", "dim_ticker", "stg_prices", "fact_daily_price"
    )
    return compute_ticker_coverage(*layers)
