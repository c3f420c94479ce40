"""Publish the warehouse as external tables that stay in sync with its loads and corrections.

Each published table is a copy under the target path, and every write to it is labelled with the source version. A
refresh, even after an interrupted run, can therefore identify the changed date partitions and write only those to new
folders. The catalog's partition locations are then updated. The table stays readable throughout, readers never see a
partially written partition, and date filters benefit from partition pruning.
"""

import uuid
from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from closebell.functions.dates import is_in_dates
from closebell.operators.listings import SEGMENT_COLUMNS, with_segment
from closebell.plans.export.publish import DATASETS, publish_datasets
from closebell.plans.warehouse.facts import upsert_corrections
from closebell.schemas import DATE, struct
from closebell.sources.filesystem import qualify_path
from closebell.sources.lake import Lake
from closebell.sources.store import Partition, Table

# Catalog table properties: a hash of the table's location and schema, and the published version it points to.
_LAYOUT = "closebell.layout"
_VERSION = "closebell.version"


def get_star_tables(lake: Lake) -> dict[str, Table]:
    return dict(
        zip(DATASETS, (lake.facts, lake.dim_ticker, lake.dim_date), strict=True)
    )


def get_published_table(source: Table, path: str) -> Table:
    return replace(source, path=path, seed=None)


def publish_tables(
    spark: SparkSession,
    tables: Mapping[str, Table],
    target: str,
    database: str,
    date_type: DataType = DATE,
) -> None:
    """Sync each table to ``<target>/<name>`` and register it as ``<database>.<name>``.

    Date columns are published as ``date_type``. Dropping an external table does not delete its files.
    """

    def publish(name: str) -> None:
        source = tables[name]
        schema = struct(
            source.schema,
            **{
                field.name: date_type
                for field in source.schema
                if field.dataType == DATE
            },
        )
        published = get_published_table(source, f"{target}/{name}")
        external_table = _ExternalTable(f"{database}.{name}", published, schema)
        registered_version = external_table.registered_version()
        # Partition dates are stored in folder names, so they can be read as either type.
        _refresh_published_table(
            published if published.partitioning else replace(published, schema=schema),
            source,
        )
        external_table.follow(registered_version)

    sql_args = {"name": F.lit(database), "home": F.lit(f"{target}/_database")}
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :home", sql_args
    )
    publish_datasets(spark, {name: partial(publish, name) for name in tables})


def _refresh_published_table(published: Table, source: Table) -> None:
    source_version = source.version()
    commits = published.commits()
    synced_version = int(commits[-1].label) if commits else -1
    if source_version == synced_version:
        return
    if source.partitioning and source.replaced_at() <= synced_version < source_version:
        changed_partitions = {
            folder.partition for folder in source.folders(after=synced_version)
        }
        published.replace_partitions(
            source.read(changed_partitions),
            str(source_version),
            also=changed_partitions,
        )
    else:
        published.replace(source.read().to(published.schema), str(source_version))


class _ExternalTable:
    """The catalog entry for a published table."""

    def __init__(self, name: str, published: Table, schema: StructType) -> None:
        self.spark = published.spark
        self.name = name
        self.copy = published
        self.table = f"IDENTIFIER({_quote_sql_string(name)})"
        self.columns = schema.toDDL()
        self.home = qualify_path(published.spark, published.path)
        self.layout = sha256(f"{self.home} {self.columns}".encode()).hexdigest()

    def registered_version(self) -> int:
        """Return the version registered in the catalog, or 0 if the entry is missing or refers to another copy."""
        if not self.spark.catalog.tableExists(self.name):
            return 0
        if self.spark.catalog.getTable(self.name).tableType != "EXTERNAL":
            raise ValueError(f"{self.name} exists and is not an external table")
        properties = dict(self.spark.sql(f"SHOW TBLPROPERTIES {self.table}").collect())
        version = (
            int(properties[_VERSION]) if properties.get(_LAYOUT) == self.layout else 0
        )
        return version if version <= self.copy.version() else 0

    def follow(self, registered_version: int) -> None:
        """Update the catalog entry with the folders written since ``registered_version``.

        The new version is recorded last, so an interrupted update is safe to retry.
        """
        version = self.copy.version()
        if version == registered_version:
            return
        locations = {
            folder.partition: _quote_sql_string(
                self.home + folder.path.removeprefix(self.copy.path)
            )
            for folder in self.copy.folders(after=registered_version)
        }
        if not registered_version:
            self._declare(locations)
        elif self.copy.partitioning:
            self._point_partitions(
                locations, drop_others=self.copy.replaced_at() > registered_version
            )
        else:
            self._alter(f"SET LOCATION {locations[None]}")
        self._alter(
            f"SET TBLPROPERTIES ('{_LAYOUT}' = '{self.layout}', '{_VERSION}' = '{version}')"
        )

    def _declare(self, locations: Mapping[Partition | None, str]) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")
        create_sql = f"CREATE TABLE {self.table} ({self.columns}) USING parquet"
        if self.copy.partitioning:
            self.spark.sql(
                f"{create_sql} PARTITIONED BY ({self.copy.partitioning.column}) LOCATION {_quote_sql_string(self.home)}"
            )
            self._add_partitions(locations)
        else:
            self.spark.sql(f"{create_sql} LOCATION {locations[None]}")

    def _point_partitions(
        self, locations: Mapping[Partition, str], drop_others: bool
    ) -> None:
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.table}").collect()
        existing_partitions = {
            self.copy.partitioning.of_folder(name) for (name,) in partition_rows
        }
        self._add_partitions(
            {
                day: path
                for day, path in locations.items()
                if day not in existing_partitions
            }
        )
        for day in existing_partitions & locations.keys():
            self._alter(f"{self._partition(day)} SET LOCATION {locations[day]}")
        if drop_others and (stale_partitions := existing_partitions - locations.keys()):
            self._alter(f"DROP {', '.join(map(self._partition, stale_partitions))}")

    def _add_partitions(self, locations: Mapping[Partition, str]) -> None:
        if locations:
            self._alter(
                "ADD "
                + " ".join(
                    f"{self._partition(day)} LOCATION {path}"
                    for day, path in locations.items()
                )
            )

    def _partition(self, day: Partition) -> str:
        return f"PARTITION ({self.copy.partitioning.column} = '{day}')"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.table} {clause}")


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def build_monthly_summary(
    facts: DataFrame, dim_ticker: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Build the dashboard summary per month and segment: fact rows, tickers, trading days, high and low.

    Facts are pre-aggregated to one row per ticker and month, which holds the distinct dates for that month.
    """
    # Safe to broadcast: there is only one row per date.
    calendar = F.broadcast(dim_date.select("date", "year", "month").distinct())
    high = F.max("high").alias("high")
    low = F.min("low").alias("low")
    ticker_months = (
        facts.join(calendar, "date")
        .groupBy("ticker", "year", "month")
        .agg(
            F.count("*").alias("fact_rows"),
            F.sort_array(F.collect_set("date")).alias("dates"),
            high,
            low,
        )
    )
    is_first_date = F.col("place") == 0
    return (
        with_segment(ticker_months, dim_ticker)
        .select("*", F.posexplode("dates").alias("place", "date"))
        .groupBy("year", "month", *SEGMENT_COLUMNS)
        .agg(
            F.sum(F.when(is_first_date, F.col("fact_rows"))).alias("fact_rows"),
            F.count_if(is_first_date).alias("tickers"),
            F.count_distinct("date").alias("trading_days"),
            high,
            low,
        )
    )


def trial_database() -> str:
    """Return a unique database name for a trial run, so later runs cannot repoint the tables its result reads."""
    return f"closebell_trial_{uuid.uuid4().hex}"


def run_external_table_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the star schema as external tables and build the monthly summary from them."""
    lake = Lake.sandbox(spark, data_dir)
    database = trial_database()
    publish_tables(spark, get_star_tables(lake), f"{lake.root}/published", database)
    return build_monthly_summary(
        *(spark.table(f"{database}.{dataset}") for dataset in DATASETS)
    )


def run_published_correction_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse, upsert corrections, republish the affected dates and return the published facts."""
    lake = Lake.sandbox(spark, data_dir)
    database = trial_database()
    target = f"{lake.root}/published"
    published = get_published_table(lake.facts, f"{target}/fact_daily_price")
    publish_tables(spark, get_star_tables(lake), target, database)
    initial_version = published.version()

    upsert_corrections(lake)
    publish_tables(spark, get_star_tables(lake), target, database)
    rewritten_dates = {
        folder.partition for folder in published.folders(after=initial_version)
    }
    facts = spark.table(f"{database}.fact_daily_price").select(*published.schema.names)
    return facts.withColumn("rewritten", is_in_dates("date", rewritten_dates))
