"""Data lake layout: the folders and tables that the load jobs read and write."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell import schemas
from closebell.defaults import TICKER_BUCKETS
from closebell.functions.dates import (
    to_local_date,
    is_in_dates,
    overlapping_days,
    within_utc_days,
)
from closebell.operators.keys import collect_distinct_dates
from closebell.sources.filesystem import exists
from closebell.sources.landing import RECEIPTS, LandingFolder
from closebell.sources.scratch import create_scratch_folder
from closebell.sources.store import Partitioning, Table
from closebell.sources.tables import table_path


def by_date() -> Partitioning:
    return Partitioning("date", F.col("date"))


def by_utc_date() -> Partitioning:
    return Partitioning(
        "utc_date",
        to_local_date("timestamp"),
        span=partial(within_utc_days, "timestamp"),
    )


def by_month() -> Partitioning:
    return Partitioning("month", F.trunc("date", "month"))


def by_ticker(num_buckets: int = TICKER_BUCKETS) -> Partitioning:
    """Hash-partition by ticker, for tables whose updates touch few tickers. A table's bucket count must not change."""
    return Partitioning(
        "bucket", F.pmod(F.hash("ticker"), F.lit(num_buckets)), kind=schemas.INT
    )


class Lake:
    """Landing folders, load ledgers, staging tables and the star schema under one ``root``.

    ``seed`` is a data folder containing the tables' initial rows. It is read in place and never modified, so
    an existing warehouse can be used without copying it. A lake keeps no state outside its folders.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seed: str | None = None,
        *,
        bar_landing: str | None = None,
        ticker_landing: str | None = None,
    ) -> None:
        if seed and not exists(spark, seed):
            raise FileNotFoundError(f"The seed folder {seed} does not exist")
        self.spark = spark
        self.root = root
        self.seed = seed
        self.bar_landing = self._landing_folder("bars", bar_landing)
        self.ticker_landing = self._landing_folder("tickers", ticker_landing)
        self.loaded_files = self._seeded_table("loaded_files")
        self.loaded_days = self._seeded_table("loaded_days")
        self.stg_tickers = self._seeded_table("stg_tickers")
        self.stg_prices = self._seeded_table("stg_prices", by_utc_date())
        self.dim_ticker = self._seeded_table("dim_ticker")
        self.dim_date = self._seeded_table("dim_date")
        self.facts = self._seeded_table("fact_daily_price", by_date())
        self.ticker_snapshot = self._seeded_table("ticker_snapshot")
        self.rejected_bars = self.table("rejected_bars", schemas.REJECTED_BARS)
        self.archived_prices = self.table(
            "archived_prices", schemas.STG_PRICES, by_utc_date()
        )

    @classmethod
    def sandbox(cls, spark: SparkSession, data_dir: str) -> "Lake":
        """Create a lake in scratch space, seeded with the tables in ``data_dir``, for a trial run."""
        return cls(spark, create_scratch_folder(spark), seed=data_dir)

    def table(
        self, name: str, schema: StructType, partitioning: Partitioning | None = None
    ) -> Table:
        """Return an unseeded table in this lake, which is empty until a job writes to it."""
        return Table(self.spark, f"{self.root}/tables/{name}", schema, partitioning)

    def staged_days(self, zone: str, arrived_since: date | None = None) -> list[date]:
        """Return the days with staged rows, optionally only those that received rows on or after a UTC date."""
        prices = self.stg_prices.read()
        if arrived_since:
            prices = prices.filter(
                within_utc_days("loaded_at", arrived_since, date.max)
            )
        return collect_distinct_dates(prices, to_local_date("timestamp", zone))

    def ever_staged(self, utc_days: Collection[date] | None = None) -> DataFrame:
        """Return the union of staged and archived rows, as archived rows may still take precedence over later ones."""
        return self.stg_prices.read(utc_days).union(self.archived_prices.read(utc_days))

    def staged_on(self, days: Collection[date], zone: str) -> DataFrame:
        """Return the staged and archived rows for ``days`` in time zone ``zone``, pruning all other partitions."""
        prices = self.ever_staged(
            {utc_day for day in days for utc_day in overlapping_days(day, zone)}
        )
        return (
            prices.withColumn("date", to_local_date("timestamp", zone))
            .filter(is_in_dates("date", days))
            .drop("date")
        )

    def staged_beyond(self, days: Collection[date], zone: str) -> DataFrame:
        """Read the staging partitions that may contain bars outside ``days`` in time zone ``zone``."""
        days = set(days)
        return self.stg_prices.read_except(
            {day for day in days if overlapping_days(day, zone) <= days}
        )

    def _seeded_table(
        self, name: str, partitioning: Partitioning | None = None
    ) -> Table:
        seed_path = table_path(self.seed, name) if self.seed else None
        return Table(
            self.spark,
            f"{self.root}/tables/{name}",
            schemas.TABLE_SCHEMAS[name],
            partitioning,
            seed_path,
        )

    def _landing_folder(self, feed: str, path: str | None) -> LandingFolder:
        return LandingFolder(
            self.spark,
            path or f"{self.root}/landing/{feed}",
            inbox=f"{self.root}/inbox/{feed}",
            archive=f"{self.root}/archive/{feed}",
            quarantine=f"{self.root}/quarantine/{feed}",
            receipts=self.table(f"{feed}_receipts", RECEIPTS),
        )
