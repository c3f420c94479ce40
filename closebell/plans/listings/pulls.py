"""Check pulls of the listings feed for completeness and detect changes between consecutive pulls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.documents import (
    parse_file_name_date,
    has_json_suffix,
    parse_json_object,
)
from closebell.operators.chains import BROKEN, resolve_chains
from closebell.operators.dedupe import deduplicate_by_max
from closebell.operators.listings import (
    TRACKED_COLUMNS,
    latest_listings,
    lowercase_segment,
)
from closebell.schemas import ENVELOPE
from closebell.sources.feeds import TICKERS
from closebell.sources.scratch import materialize
from closebell.sources.tables import read_table

# Only URLs of pages after the first contain this query parameter.
CURSOR_PARAMETER = "cursor="


def diff_ticker_pulls(ticker_files: DataFrame) -> DataFrame:
    """Return the tickers added, removed or changed between consecutive pulls of the listings feed."""
    dated_files = ticker_files.select(
        "file_name",
        "body",
        parse_file_name_date(F.col("file_name"), TICKERS.file_prefix).alias("pull"),
    )
    deduplicated = latest_listings(TICKERS.records(dated_files), ("pull", "ticker"))
    listings = materialize(
        lowercase_segment(deduplicated).select(
            "pull", "ticker", F.struct(*TRACKED_COLUMNS).alias("listing")
        )
    )

    # The unpartitioned window and the broadcast are safe: there is only one row per pull date.
    pull_window = Window.orderBy("pull")
    adjacent_pulls = {
        "pull_before": F.lag("pull").over(pull_window),
        "pull_after": F.lead("pull").over(pull_window),
    }
    pulls = F.broadcast(listings.select("pull").distinct().withColumns(adjacent_pulls))

    ticker_window = Window.partitionBy("ticker").orderBy("pull")
    added_or_changed = F.when(
        ~F.lag("pull").over(ticker_window).eqNullSafe(F.col("pull_before")), "added"
    ).when(F.lag("listing").over(ticker_window) != F.col("listing"), "changed")
    removed = F.when(
        ~F.lead("pull").over(ticker_window).eqNullSafe(F.col("pull_after")), "removed"
    )
    stacked_changes = F.stack(
        F.lit(2),
        "pull",
        "pull_before",
        "on_arrival",
        "pull_after",
        "pull",
        "on_departure",
    )
    return (
        listings.join(pulls, "pull")
        .withColumns({"on_arrival": added_or_changed, "on_departure": removed})
        .select("ticker", stacked_changes.alias("pull_date", "prior_date", "change"))
        .dropna()
        .select("pull_date", "prior_date", "ticker", "change")
    )


def validate_ticker_pagination(ticker_files: DataFrame) -> DataFrame:
    """Follow each pull's pagination links from its first page and classify it as complete, broken or looping.

    For a broken pull, ``resume_url`` is the URL to retry. If a URL was fetched more than once, the
    latest valid response is used.
    """
    envelope = parse_json_object(F.col("body"), ENVELOPE)
    valid_responses = (
        ticker_files.filter(has_json_suffix(F.col("file_name")))
        .select("request_url", "landed_at", "file_name", F.inline(F.array(envelope)))
        .withColumn("records", F.array_size("results"))
        .filter(F.col("records") > 0)
    )
    pages = deduplicate_by_max(
        valid_responses,
        ["request_url"],
        ["landed_at", "file_name", "next_url", "records"],
    )
    chains = resolve_chains(
        pages.select("request_url", "next_url", "records").toDF(
            "node", "next", "weight"
        )
    )
    return (
        ticker_files.filter(~F.col("request_url").contains(CURSOR_PARAMETER))
        .select(F.col("request_url").alias("node"))
        .distinct()
        .join(chains, "node", "left")
        .select(
            F.col("node").alias("start_url"),
            F.coalesce("state", F.lit(BROKEN)).alias("state"),
            F.coalesce("nodes", F.lit(0)).alias("pages"),
            F.coalesce("weight", F.lit(0)).alias("records"),
            F.when(F.isnull("state"), F.col("node"))
            .otherwise(F.col("missing"))
            .alias("resume_url"),
        )
    )


def run_ticker_pull_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return diff_ticker_pulls(read_table(spark, data_dir, "ticker_files"))


def run_ticker_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_ticker_pagination(read_table(spark, data_dir, "ticker_files"))
