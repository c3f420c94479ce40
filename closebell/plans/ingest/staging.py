"""Maintain the price staging table and aggregate individual trades into daily bars."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.documents import parse_json_object
from closebell.operators.bars import BAR_KEY, latest_deliveries
from closebell.operators.keys import has_non_null_keys
from closebell.schemas import LONG, STG_PRICES, struct
from closebell.sources.lake import Lake
from closebell.sources.merge import append_missing
from closebell.sources.store import WriteResult
from closebell.sources.tables import read_table

_PREVIEW_TIEBREAKERS = (
    "ticker",
    "timestamp",
    "volume",
    "vwap",
    "open",
    "close",
    "high",
    "low",
    "transactions",
)

# Fast path for props that contain only the trade size: a regex match is much cheaper than starting a JSON parser.
_TRADE_SIZE_PATTERN = r'\A\{"k": ?(0|[1-9]\d{0,17})\}\z'


def compact_staging(lake: Lake) -> WriteResult:
    """Deduplicate price staging to each bar's latest delivery; ``copies`` is the bar's original row count.

    Rows with a null key are quarantined first, so they are always present in at least one of the two tables.
    """
    staged = lake.stg_prices.read()
    append_missing(
        lake.table("keyless_staged_rows", STG_PRICES),
        staged.filter(~has_non_null_keys(*BAR_KEY)),
    )
    latest_bars = latest_deliveries(staged, copies=F.count("*"))
    return lake.stg_prices.replace(latest_bars.select(*STG_PRICES.names, "copies"))


def preview_staging(prices: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recently staged rows in a deterministic order. A per-task top-N avoids a global sort."""
    sort_order = [F.desc("loaded_at"), *map(F.asc_nulls_last, _PREVIEW_TIEBREAKERS)]
    position = F.row_number().over(Window.orderBy(*sort_order)).alias("position")
    return prices.orderBy(*sort_order).limit(limit).select(position, *STG_PRICES.names)


def aggregate_trades_to_bars(trades: DataFrame) -> DataFrame:
    """Build daily bars from trades with ``ticker``, local ``time``, ``trade_id``, ``price`` and ``size`` columns."""
    sort_key = F.struct("time", "trade_id", "price")
    return trades.groupBy("ticker", F.to_date("time").alias("date")).agg(
        F.min(sort_key)["price"].alias("open"),
        F.max(sort_key)["price"].alias("close"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.sum("size").alias("volume"),
        F.try_divide(F.sum(F.col("price") * F.col("size")), F.sum("size")).alias(
            "vwap"
        ),
        F.count("*").alias("transactions"),
    )


def events_as_trades(events: DataFrame) -> DataFrame:
    """Map an event log to trades: ``user_id`` becomes the ticker, ``value`` the price and property ``k`` the size."""
    digits = F.regexp_extract("props", _TRADE_SIZE_PATTERN, 1)
    size = F.when(digits != "", digits.cast("long")).otherwise(
        parse_json_object(F.col("props"), struct(k=LONG))["k"]
    )
    return events.filter(
        has_non_null_keys("user_id", "ts") & (F.abs("value") < float("inf"))
    ).select(
        F.concat(F.lit("U"), "user_id").alias("ticker"),
        F.col("ts").alias("time"),
        F.col("event_id").alias("trade_id"),
        F.col("value").alias("price"),
        F.greatest(size, F.lit(0)).cast("double").alias("size"),
    )


def run_staging_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove replayed rows and superseded corrections from price staging, and return the remaining rows."""
    return compact_staging(Lake.sandbox(spark, data_dir)).read()


def run_staging_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_staging(read_table(spark, data_dir, "stg_prices"))


def run_daily_bars_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily OHLCV bars with VWAP, treating events as trades."""
    return aggregate_trades_to_bars(
        events_as_trades(read_table(spark, data_dir, "events"))
    )
