"""Deduplication and normalisation of ticker listings and the ticker dimension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.dedupe import deduplicate_by_max
from closebell.operators.keys import has_non_null_keys
from closebell.schemas import DIM_TICKER, STG_TICKERS

SEGMENT_COLUMNS = ("market", "type")
UNKNOWN_SEGMENT = "unknown"

# A change in any of these attributes counts as a new version of the listing.
TRACKED_COLUMNS = ("name", "market", "type", "primary_exchange", "active")

_RECENCY_ORDER = (
    "last_updated_utc",
    *(name for name in STG_TICKERS.names if name != "last_updated_utc"),
)


def latest_listings(
    listings: DataFrame, keys: Sequence[str] = ("ticker",), **extra_aggs: Column
) -> DataFrame:
    """Return the most recently updated listing per non-null key, breaking ties by the highest remaining values."""
    order_by = [name for name in _RECENCY_ORDER if name not in keys]
    return deduplicate_by_max(
        listings.filter(has_non_null_keys(*keys)), keys, order_by, **extra_aggs
    )


def lowercase_segment(listings: DataFrame) -> DataFrame:
    """Lowercase the market and type columns, since the feed's casing is inconsistent."""
    return listings.withColumns({name: F.lower(name) for name in SEGMENT_COLUMNS})


def dimension_rows(listings: DataFrame) -> DataFrame:
    """Build ticker dimension rows from each ticker's latest listing."""
    return lowercase_segment(latest_listings(listings)).select(*DIM_TICKER.names)


def deduplicate_tickers(dim_ticker: DataFrame) -> DataFrame:
    """Drop null and duplicate tickers from the ticker dimension."""
    return deduplicate_by_max(
        dim_ticker.filter(has_non_null_keys("ticker")), ["ticker"], SEGMENT_COLUMNS
    )


def with_segment(df: DataFrame, dim_ticker: DataFrame) -> DataFrame:
    """Add each ticker's lowercase market and type from the dimension, defaulting to 'unknown'."""
    joined = df.join(
        lowercase_segment(deduplicate_tickers(dim_ticker)), "ticker", "left"
    )
    return joined.fillna(UNKNOWN_SEGMENT, list(SEGMENT_COLUMNS))
