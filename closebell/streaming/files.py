"""Streaming jobs that update tables from files in the landing folders."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.operators.bars import latest_deliveries
from closebell.operators.listings import (
    SEGMENT_COLUMNS,
    latest_listings,
    lowercase_segment,
)
from closebell.schemas import BAR, TIMESTAMP, STG_PRICES, STG_TICKERS, struct
from closebell.sources.feeds import BARS, TICKERS, Feed, Intake, take_in
from closebell.sources.lake import Lake, by_ticker, by_utc_date
from closebell.sources.landing import LandingFolder
from closebell.sources.merge import merge_into_partitions
from closebell.sources.scratch import short_lived_folder
from closebell.sources.store import Table
from closebell.sources.tables import read_table
from closebell.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    create_file_stream_reader,
    start,
)

log = logging.getLogger(__name__)


def current_bars_table(lake: Lake) -> Table:
    """Return the table holding the latest version of each bar."""
    return lake.table("current_bars", STG_PRICES, by_utc_date())


def current_listings_table(lake: Lake) -> Table:
    """Return the table of each ticker's latest listing. All raw fields are kept, as any may be a later tiebreaker."""
    return lake.table(
        "current_listings", struct(STG_TICKERS, last_seen=TIMESTAMP), by_ticker()
    )


def current_ticker_dimension(lake: Lake) -> DataFrame:
    """Build the ticker dimension from the current listings, with market and type lowercased."""
    listings = lowercase_segment(current_listings_table(lake).read())
    return listings.select(
        "ticker", *SEGMENT_COLUMNS, "active", "last_updated_utc", "last_seen"
    )


def _start_feed_stream(
    lake: Lake,
    feed: Feed,
    landing_folder: LandingFolder,
    upsert: Callable[[Intake], None],
    pace: TriggerConfig,
) -> StreamingQuery:
    def process_batch(files_df: DataFrame, label: str) -> None:
        with short_lived_folder(lake.spark) as scratch_dir:
            parsed_batch = take_in(
                feed, landing_folder.documents_of(files_df), scratch_dir
            )
            upsert(parsed_batch)
            landing_folder.put_away_claimed(parsed_batch.files)
        log.info("Batch %s of %s: %s", label, feed.name, parsed_batch.counts)

    return start(
        lake,
        f"landed_{feed.name}",
        landing_folder.stream(create_file_stream_reader(lake.spark, pace)),
        process_batch,
        pace,
        landing_folder.claim,
    )


def stream_bar_files(lake: Lake, pace: TriggerConfig = AVAILABLE_NOW) -> StreamingQuery:
    """Upsert each batch of bar files into the current bars for its dates, then archive or quarantine the files."""
    bars = current_bars_table(lake)

    def upsert_bars(parsed_batch: Intake) -> None:
        new_bars = parsed_batch.keyed.select(
            *BAR.names, F.col("landed_at").alias("loaded_at")
        )
        bars.replace_partitions(
            latest_deliveries(new_bars.unionByName(bars.read(parsed_batch.days)))
        )

    return _start_feed_stream(lake, BARS, lake.bar_landing, upsert_bars, pace)


def stream_ticker_files(
    lake: Lake, pace: TriggerConfig = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert each batch of ticker files into the current listings, then archive or quarantine the files."""
    listings = current_listings_table(lake)

    def upsert_listings(parsed_batch: Intake) -> None:
        new_listings = parsed_batch.keyed.select(
            *STG_TICKERS.names, F.col("landed_at").alias("last_seen")
        )
        merge_into_partitions(
            listings,
            new_listings,
            lambda df: latest_listings(df, last_seen=F.max("last_seen")),
        )

    return _start_feed_stream(lake, TICKERS, lake.ticker_landing, upsert_listings, pace)


def run_stream_bar_file_load(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Load and archive the bar files as a stream and return the latest version of each bar."""
    lake = Lake.sandbox(spark, data_dir)
    lake.bar_landing.land(read_table(spark, data_dir, "bar_files"))
    stream_bar_files(lake, pace).awaitTermination()
    return current_bars_table(lake).read().select(*BAR.names)


def run_stream_ticker_upsert(
    spark: SparkSession, data_dir: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Stream ticker files into the ticker dimension and return its final rows."""
    lake = Lake.sandbox(spark, data_dir)
    lake.ticker_landing.land(read_table(spark, data_dir, "ticker_files"))
    stream_ticker_files(lake, pace).awaitTermination()
    return current_ticker_dimension(lake)
