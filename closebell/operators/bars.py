"""Deduplication and validation of price bars from the staging and fact tables."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.defaults import UTC
from closebell.functions.dates import to_local_date
from closebell.functions.measures import previous
from closebell.operators.dedupe import deduplicate_by_max
from closebell.operators.keys import has_non_null_keys
from closebell.operators.skew import salted_join

BAR_KEY = ("ticker", "timestamp")
DAY_KEY = ("ticker", "date")

# Volume is cumulative within a day, so the highest volume marks the most complete row. The other columns break ties.
TIEBREAK_COLUMNS = ("volume", "close", "open", "high", "low", "vwap", "transactions")

# A task buffers all of its bars for each sort or aggregation; this many bars use about 40 MB per operation.
_BARS_PER_TASK = 250_000

# Unknown tickers are broadcast as hashes of this many bits, which caps the broadcast at a few megabytes.
_BUCKET_BITS = 18


def filter_keyed_bars(prices: DataFrame) -> DataFrame:
    """Return the staged rows with a non-null ticker and timestamp."""
    return prices.filter(has_non_null_keys(*BAR_KEY))


def with_bar_date(prices: DataFrame, zone: str = UTC) -> DataFrame:
    """Drop staged rows with null keys and add the local ``date`` in ``zone``."""
    return filter_keyed_bars(prices).withColumn(
        "date", to_local_date("timestamp", zone)
    )


def latest_deliveries(prices: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Return the most recently loaded row per ticker and timestamp, since it may be a correction."""
    return deduplicate_by_max(
        filter_keyed_bars(prices),
        BAR_KEY,
        ("loaded_at", *TIEBREAK_COLUMNS),
        **extra_aggs,
    )


def get_closing_versions(
    prices: DataFrame, zone: str = UTC, **extra_aggs: Column
) -> DataFrame:
    """Return the latest staged row per ticker and date, by timestamp and then load time."""
    return deduplicate_by_max(
        with_bar_date(prices, zone),
        DAY_KEY,
        ("timestamp", "loaded_at", *TIEBREAK_COLUMNS),
        **extra_aggs,
    )


def get_staged_closes(prices: DataFrame, zone: str = UTC) -> DataFrame:
    """Deduplicate like ``get_closing_versions``, keeping volume and close as the only measures."""
    return deduplicate_by_max(
        with_bar_date(prices, zone),
        DAY_KEY,
        ("timestamp", "loaded_at", "volume", "close"),
    )


def daily_bars(facts: DataFrame) -> DataFrame:
    """Return the most complete fact row with a positive close for each ticker and date.

    A ticker has at most one row per date regardless of how often it was polled, so downstream windows and
    aggregations by ticker are not skewed.
    """
    return deduplicate_by_max(
        facts.filter(F.col("close") > 0), DAY_KEY, TIEBREAK_COLUMNS
    )


def get_daily_closes(facts: DataFrame) -> DataFrame:
    """Deduplicate like ``daily_bars``, reading and shuffling only the keys, volume and close."""
    return deduplicate_by_max(
        facts.filter(F.col("close") > 0), DAY_KEY, ("volume", "close")
    )


def repartition_by_ticker(days: DataFrame, count: int) -> DataFrame:
    """Repartition up to roughly ``count`` daily rows by ticker, targeting a fixed number of rows per partition.

    Use this before long chains of window functions. Adaptive query execution (AQE) sizes partitions by compressed
    bytes, regardless of how often they are sorted later, and never exceeds the session's shuffle partition count.
    """
    num_partitions = max(
        math.ceil(count / _BARS_PER_TASK),
        days.sparkSession.sparkContext.defaultParallelism,
    )
    return days.repartition(num_partitions, "ticker")


def build_close_series(facts: DataFrame) -> DataFrame:
    """Collect each ticker's (date, close) pairs into a date-sorted ``series`` with at most one entry per date."""
    series = F.sort_array(F.collect_list(F.struct("date", "close")))
    return (
        get_daily_closes(facts)
        .repartition("ticker")
        .groupBy("ticker")
        .agg(series.alias("series"))
    )


def with_daily_return(bars: DataFrame) -> DataFrame:
    """Add ``daily_return`` relative to the ticker's previous close, or null for its first bar."""
    return bars.withColumn("daily_return", F.col("close") / previous("close") - 1)


def compute_daily_returns(facts: DataFrame) -> DataFrame:
    """Compute ``daily_return`` per ticker and date, excluding each ticker's first bar."""
    returns = with_daily_return(get_daily_closes(facts))
    return returns.filter(F.isnotnull("daily_return")).select(*DAY_KEY, "daily_return")


def rejected_bars(prices: DataFrame, tickers: DataFrame) -> DataFrame:
    """Return staged rows with a null key or unknown ticker, including duplicates, with a rejection ``reason``.

    ``tickers`` must be distinct. A single row count per ticker identifies both unknown tickers and hot keys.
    """
    known_tickers = tickers.select("ticker", F.lit(True).alias("known"))
    reason = (
        F.when(F.isnull("ticker"), "null_ticker")
        .when(F.isnull("timestamp"), "null_timestamp")
        .when(F.isnull("known"), "unknown_ticker")
    )
    # Joins push this filter down anyway. Applying it here lets all consumers of the counts reuse one scan and shuffle.
    ticker_counts = prices.filter(has_non_null_keys("ticker")).groupBy("ticker").count()
    unknown_counts = ticker_counts.join(known_tickers, "ticker", "left").filter(
        F.isnull("known")
    )
    joined = salted_join(
        _filter_suspect_bars(prices, unknown_counts), known_tickers, ticker_counts
    )
    return joined.select(*prices.columns, reason.alias("reason")).filter(
        F.isnotnull("reason")
    )


def _filter_suspect_bars(prices: DataFrame, unknown_counts: DataFrame) -> DataFrame:
    """Return rows that have a null key or share a hash bucket with an unknown ticker, without shuffling ``prices``."""
    bucket = F.shiftrightunsigned(F.hash("ticker"), 32 - _BUCKET_BITS).alias("_bucket")
    bucket_counts = unknown_counts.groupBy(bucket).agg(
        F.sum("count").alias("_unknown_rows")
    )
    flagged = prices.select("*", bucket).join(
        F.broadcast(bucket_counts), "_bucket", "left"
    )
    return flagged.filter(
        (F.col("_unknown_rows") > 0) | ~has_non_null_keys(*BAR_KEY)
    ).select(*prices.columns)
