"""Track the listing change history that the ticker dimension does not retain."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.bars import BAR_KEY, filter_keyed_bars
from closebell.operators.listings import (
    TRACKED_COLUMNS,
    latest_listings,
    lowercase_segment,
)
from closebell.operators.timeline import SLICE_LENGTH, as_of, build_validity_periods
from closebell.sources.tables import read_table, read_tables

VERSION_KEY = ("ticker", "last_updated_utc")


def _deduplicate_listing_versions(listings: DataFrame) -> DataFrame:
    return lowercase_segment(latest_listings(listings, VERSION_KEY))


def build_ticker_history(
    listings: DataFrame, slice_length: timedelta = SLICE_LENGTH
) -> DataFrame:
    """Build SCD Type 2 validity periods per ticker, tracking changes to its name, segment, exchange and status."""
    return build_validity_periods(
        _deduplicate_listing_versions(listings),
        *VERSION_KEY,
        TRACKED_COLUMNS,
        slice_length
    )


def join_listings_as_of(
    prices: DataFrame, listings: DataFrame, slice_length: timedelta = SLICE_LENGTH
) -> DataFrame:
    """Join each staged bar to its ticker's exchange, type and active flag as of the bar's timestamp."""
    updated_at = F.col("last_updated_utc")
    version = F.struct(
        updated_at.alias("listed_at"), "primary_exchange", "type", "active"
    )
    versions = _deduplicate_listing_versions(listings).select(
        "ticker", updated_at.alias("timestamp"), version.alias("version")
    )
    return as_of(filter_keyed_bars(prices), versions, *BAR_KEY, slice_length).select(
        *BAR_KEY, "version.*"
    )


def run_ticker_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_ticker_history(read_table(spark, data_dir, "stg_tickers"))


def run_bars_with_listing_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_listings_as_of(
        *read_tables(spark, data_dir, "stg_prices", "stg_tickers")
    )
