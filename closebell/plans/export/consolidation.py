"""Compaction of small daily fact snapshots into monthly snapshots for closed months, leaving all rows unchanged."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.schemas import FACT_DAILY_PRICE
from closebell.session import fork_session
from closebell.sources.filesystem import get_file_count_and_size
from closebell.sources.lake import Lake, by_date, by_month
from closebell.sources.scratch import discard
from closebell.sources.store import CommitFolder

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20


@dataclass(frozen=True)
class ConsolidationResult:
    """Snapshot (file count, bytes) before and after compaction, and the obsolete folders that need manual cleanup."""

    before: tuple[int, int]
    after: tuple[int, int]
    obsolete: list[str]


class FactSnapshots:
    """A lake's fact snapshots, stored as ``daily`` partitions and compacted into ``monthly`` ones after month end.

    A monthly commit becomes visible only once the daily table has a commit with the same label, which clears the
    compacted dates. That commit is the atomic cutover, so readers see every row exactly once even if a run fails.
    """

    def __init__(self, lake: Lake) -> None:
        self.daily = lake.table("daily_fact_snapshots", FACT_DAILY_PRICE, by_date())
        self.monthly = lake.table(
            "monthly_fact_snapshots", FACT_DAILY_PRICE, by_month()
        )

    def store(self, facts: DataFrame) -> None:
        """Append the facts to the daily snapshots, partitioned by date."""
        self.daily.append(facts)

    def read(self) -> DataFrame:
        """Read all snapshot rows, with a ``consolidated`` flag marking those from monthly snapshots."""
        monthly = self.monthly.read_labelled(*self.daily.labels()).withColumn(
            "consolidated", F.lit(True)
        )
        return monthly.union(self.daily.read().withColumn("consolidated", F.lit(False)))

    def consolidate(
        self, target_file_bytes: int = TARGET_FILE_BYTES
    ) -> ConsolidationResult:
        """Compact the daily snapshots of all months before the latest, validating the output before removing them.

        Superseded folders and those left by interrupted runs are deleted if this run created them, otherwise reported.
        """
        spark = self.daily.spark
        append_commits = set(self.daily.appends())
        size_before = self._size()
        folders = [
            folder for folder in self.daily.folders() if folder.commit in append_commits
        ]
        latest_date = max((folder.partition for folder in folders), default=None)
        if closed_month_folders := [
            folder
            for folder in folders
            if folder.partition < latest_date.replace(day=1)
        ]:
            self._rewrite(closed_month_folders, target_file_bytes)
        committed_labels = self.daily.labels()
        orphaned = [
            self.monthly.path_of(commit)
            for commit in self.monthly.commits()
            if commit.label not in committed_labels
        ]
        obsolete = [
            *self.daily.superseded_folders(),
            *self.monthly.superseded_folders(),
            *orphaned,
        ]
        pending_cleanup = [folder for folder in obsolete if not discard(spark, folder)]
        result = ConsolidationResult(size_before, self._size(), pending_cleanup)
        log.info(
            "Snapshots had %d files of %d bytes, and now have %d of %d",
            *result.before,
            *result.after,
        )
        return result

    def _rewrite(self, folders: list[CommitFolder], target_file_bytes: int) -> None:
        dates = {folder.partition for folder in folders}
        label = str(self.monthly.version() + 1)
        rows_per_file = self.read().count() * target_file_bytes // self._size()[1] + 1
        file_size_conf = {
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_file_bytes),
            "spark.sql.files.maxRecordsPerFile": str(rows_per_file),
        }
        daily_df = replace(
            self.daily, spark=fork_session(self.daily.spark, file_size_conf)
        ).read(dates)
        write_result = self.monthly.append(daily_df, label)
        if _fingerprints(write_result.read()) != _fingerprints(daily_df):
            raise RuntimeError(
                "The monthly snapshots differ from the daily ones, which therefore stay"
            )
        self.daily.replace_partitions(daily_df.limit(0), label, also=dates)

    def _size(self) -> tuple[int, int]:
        committed_labels = self.daily.labels()
        folders = self.daily.folders() + [
            folder
            for folder in self.monthly.folders()
            if folder.commit.label in committed_labels
        ]
        sizes = [
            get_file_count_and_size(self.daily.spark, folder.path) for folder in folders
        ]
        return sum(file_count for file_count, _ in sizes), sum(
            size for _, size in sizes
        )


def _fingerprints(facts: DataFrame) -> list:
    """Return the row count and sum of row hashes per date. The hash also captures which columns are null."""
    row_hash = F.xxhash64(*facts.columns, *map(F.isnull, facts.columns)).cast(
        "decimal(38, 0)"
    )
    return sorted(
        map(tuple, facts.groupBy("date").agg(F.count("*"), F.sum(row_hash)).collect())
    )


def summarise_snapshot_months(snapshots: DataFrame) -> DataFrame:
    """Return each month's date, ticker, row and distinct row counts, total volume and whether it is fully compacted."""
    return (
        snapshots.groupBy(*snapshots.columns)
        .count()
        .groupBy(F.trunc("date", "month").alias("month"))
        .agg(
            F.bool_and("consolidated").alias("consolidated"),
            F.size(F.collect_set("date")).cast("long").alias("days"),
            F.count_distinct("ticker").alias("tickers"),
            F.sum("count").alias("fact_rows"),
            F.count("*").alias("distinct_rows"),
            F.sum(F.col("volume") * F.col("count")).alias("volume"),
        )
    )


def run_snapshot_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table as daily snapshots, compact closed months and summarise the stored data by month."""
    lake = Lake.sandbox(spark, data_dir)
    snapshots = FactSnapshots(lake)
    snapshots.store(lake.facts.read())
    snapshots.consolidate()
    return summarise_snapshot_months(snapshots.read())
