"""Streaming jobs that update tables from staged bars. Each job accepts the staging table or a Parquet path."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from closebell.defaults import UTC
from closebell.functions.measures import (
    LONG_WINDOW,
    WINDOW_SIZES,
    preceding_window,
    pct_change,
    traded_volume,
)
from closebell.operators.bars import (
    BAR_KEY,
    DAY_KEY,
    get_closing_versions,
    with_bar_date,
    filter_keyed_bars,
    rejected_bars,
    get_staged_closes,
)
from closebell.operators.keys import build_ticker_lookup
from closebell.schemas import (
    DATE,
    DOUBLE,
    FACT_DAILY_PRICE,
    TIMESTAMP,
    LONG,
    REJECTED_BARS,
    STRING,
    struct,
)
from closebell.session import run_concurrently
from closebell.sources.lake import Lake, by_date, by_ticker
from closebell.sources.merge import merge_into_partitions, read_affected_partitions
from closebell.sources.store import Table
from closebell.sources.tables import table_path
from closebell.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    StagedSource,
    start_staging_stream,
)

DAY_CLOSE = struct(
    timestamp=TIMESTAMP, loaded_at=TIMESTAMP, volume=DOUBLE, close=DOUBLE
)
BOARD = struct(
    ticker=STRING,
    last_date=DATE,
    close=DOUBLE,
    prior_close=DOUBLE,
    pct_change=DOUBLE,
    avg_7=DOUBLE,
    avg_30=DOUBLE,
)
TRADING_SESSIONS = struct(
    ticker=STRING, first_bar=TIMESTAMP, last_bar=TIMESTAMP, deliveries=LONG
)

# Large enough that a long weekend does not split a session.
SESSION_GAP = timedelta(hours=120)


def live_facts_table(lake: Lake) -> Table:
    """Return the table with one fact per ticker and day, plus ``timestamp`` and ``loaded_at`` for ordering versions."""
    return lake.table(
        "live_facts",
        struct(FACT_DAILY_PRICE, timestamp=TIMESTAMP, loaded_at=TIMESTAMP),
        by_date(),
    )


def live_rejects_table(lake: Lake) -> Table:
    return lake.table("live_rejected_bars", REJECTED_BARS)


def market_totals_table(lake: Lake) -> Table:
    return lake.table(
        "market_totals", struct(date=DATE, bars=LONG, tickers=LONG, volume=DOUBLE)
    )


def ticker_board_table(lake: Lake) -> Table:
    """Return the ticker board table. ``recent`` holds the daily closes needed to compute each ticker's metrics."""
    return lake.table(
        "ticker_board", struct(BOARD, recent=ArrayType(DAY_CLOSE)), by_ticker()
    )


def trading_spells_table(lake: Lake) -> Table:
    return lake.table("trading_spells", TRADING_SESSIONS, by_ticker())


def stream_facts(
    lake: Lake,
    staged: StagedSource,
    zone: str = UTC,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert each batch into the affected live fact partitions and record bars rejected by the dimension lookup."""
    facts = live_facts_table(lake)
    rejects = live_rejects_table(lake)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        ticker_lookup = build_ticker_lookup(lake.dim_ticker.read())

        def build_daily_facts(df: DataFrame) -> DataFrame:
            return get_closing_versions(df, zone).join(
                ticker_lookup, "ticker", "left_semi"
            )

        writes = [
            lambda: merge_into_partitions(
                facts, with_bar_date(batch_df, zone), build_daily_facts
            )
        ]
        if label not in rejects.labels():
            writes.append(
                lambda: rejects.append(rejected_bars(batch_df, ticker_lookup), label)
            )
        run_concurrently(lake.spark, *writes)

    return start_staging_stream(lake, "live_facts", staged, process_batch, pace)


def stream_market_totals(
    lake: Lake,
    staged: StagedSource,
    zone: str = UTC,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain daily volume and exact distinct bar and ticker counts, recomputing only the dates in each batch.

    Exact counts require every bar seen so far. This state lives in a date-partitioned table, not in executor memory.
    """
    seen_bars = lake.table(
        "seen_bars",
        struct(ticker=STRING, timestamp=TIMESTAMP, date=DATE, volume=DOUBLE),
        by_date(),
    )
    totals = market_totals_table(lake)

    def deduplicate_bars(df: DataFrame) -> DataFrame:
        return df.groupBy(*BAR_KEY, "date").agg(F.max(traded_volume()).alias("volume"))

    def process_batch(batch_df: DataFrame, _: str) -> None:
        updated_totals = (
            merge_into_partitions(
                seen_bars, with_bar_date(batch_df, zone), deduplicate_bars
            )
            .read()
            .groupBy(*DAY_KEY)
            .agg(F.count("*").alias("bars"), F.max("volume").alias("volume"))
            .groupBy("date")
            .agg(
                F.sum("bars").alias("bars"),
                F.count("*").alias("tickers"),
                F.sum("volume").alias("volume"),
            )
        )
        totals.replace(
            updated_totals.unionByName(
                totals.read().join(updated_totals, "date", "left_anti")
            )
        )

    return start_staging_stream(lake, "market_totals", staged, process_batch, pace)


def update_board(board: DataFrame, prices: DataFrame, zone: str = UTC) -> DataFrame:
    """Merge staged prices into the board. Dates are never removed, so each ticker needs only its latest 30 closes."""
    closes = F.col("recent.close")
    close, prior_close = closes[0], F.get(closes, 1)

    def moving_average(window_size: int) -> Column:
        latest_closes = F.slice(closes, 1, window_size)
        return F.aggregate(latest_closes, F.lit(0.0), lambda acc, x: acc + x) / F.size(
            latest_closes
        )

    new_closes = prices.filter(F.col("close") > 0).select("ticker", *DAY_CLOSE.names)
    newest_first = F.sort_array(F.collect_list(F.struct(*DAY_CLOSE.names)), asc=False)
    return (
        get_staged_closes(
            new_closes.unionByName(board.select("ticker", F.inline("recent"))), zone
        )
        .repartition("ticker")
        .groupBy("ticker")
        .agg(
            F.max("date").alias("last_date"),
            F.slice(newest_first, 1, LONG_WINDOW).alias("recent"),
        )
        .withColumns(
            {
                "close": close,
                "prior_close": prior_close,
                "pct_change": pct_change(close, prior_close),
            }
        )
        .withColumns(
            {
                f"avg_{window_size}": moving_average(window_size)
                for window_size in WINDOW_SIZES
            }
        )
    )


def stream_ticker_board(
    lake: Lake,
    staged: StagedSource,
    zone: str = UTC,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each ticker's latest close, prior close and moving averages, including late bars and corrections."""
    board = ticker_board_table(lake)

    def process_batch(batch_df: DataFrame, _: str) -> None:
        board.replace_partitions(
            update_board(read_affected_partitions(board, batch_df), batch_df, zone)
        )

    return start_staging_stream(lake, "ticker_board", staged, process_batch, pace)


def build_partial_sessions(prices: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate each ticker's bars into tumbling windows of length ``gap``. A session cannot split within one."""
    time_bucket = F.floor(F.unix_seconds("timestamp") / gap.total_seconds())
    bounds = F.min("timestamp").alias("first_bar"), F.max("timestamp").alias("last_bar")
    return (
        filter_keyed_bars(prices)
        .groupBy("ticker", time_bucket)
        .agg(*bounds, F.count("*").alias("deliveries"))
    )


def united_spells(pieces: DataFrame, gap: timedelta) -> DataFrame:
    """Merge full and partial sessions at most ``gap`` apart. The date range bounds the row count per ticker."""
    ticker_window = Window.partitionBy("ticker").orderBy("first_bar", "last_bar")
    max_prior_end = F.max("last_bar").over(preceding_window(ticker_window))
    is_new_session = F.unix_micros("first_bar") - F.unix_micros(
        max_prior_end
    ) > gap // timedelta(microseconds=1)
    return (
        pieces.withColumn("breaks", is_new_session)
        .withColumn("spell", F.count_if("breaks").over(ticker_window))
        .groupBy("ticker", "spell")
        .agg(F.min("first_bar"), F.max("last_bar"), F.sum("deliveries"))
        .drop("spell")
        .toDF(*TRADING_SESSIONS.names)
    )


def stream_trading_spells(
    lake: Lake,
    staged: StagedSource,
    gap: timedelta = SESSION_GAP,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain each ticker's sessions of bars at most ``gap`` apart. A late bar may merge two sessions.

    A batch rewrites only its tickers' buckets. Each batch is merged exactly once to avoid double counting.
    """
    sessions = trading_spells_table(lake)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if label not in sessions.labels():
            merge_into_partitions(
                sessions,
                build_partial_sessions(batch_df, gap),
                partial(united_spells, gap=gap),
                label,
            )

    return start_staging_stream(lake, "trading_spells", staged, process_batch, pace)


def run_stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staged bars into the daily fact table and return its final rows."""
    lake = Lake.sandbox(spark, data_dir)
    stream_facts(lake, table_path(data_dir, "stg_prices")).awaitTermination()
    return (
        live_facts_table(lake)
        .read()
        .select(*FACT_DAILY_PRICE.names, F.col("timestamp").alias("as_of"))
    )


def run_stream_market_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake.sandbox(spark, data_dir)
    stream_market_totals(lake, table_path(data_dir, "stg_prices")).awaitTermination()
    return market_totals_table(lake).read()


def run_stream_ticker_board(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake.sandbox(spark, data_dir)
    stream_ticker_board(lake, table_path(data_dir, "stg_prices")).awaitTermination()
    return ticker_board_table(lake).read().select(*BOARD.names)


def run_stream_trading_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lake.sandbox(spark, data_dir)
    stream_trading_spells(lake, table_path(data_dir, "stg_prices")).awaitTermination()
    return trading_spells_table(lake).read()
