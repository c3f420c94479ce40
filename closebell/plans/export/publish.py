"""Publish prepared Parquet datasets to plain folders, with one partition per source file."""

import logging
import re
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from closebell.functions.measures import sum_or_zero
from closebell.schemas import TABLE_SCHEMAS
from closebell.session import run_concurrently
from closebell.sources.filesystem import hadoop_path
from closebell.sources.scratch import create_scratch_folder
from closebell.sources.tables import table_path

log = logging.getLogger(__name__)

DATASETS = ("fact_daily_price", "dim_ticker", "dim_date")


class PublishError(ExceptionGroup):
    """Raised when one or more datasets fail to publish. All other datasets were published."""


def read_published(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def publish_datasets(
    spark: SparkSession, publishers: Mapping[str, Callable[[], None]]
) -> None:
    """Run each dataset's publisher and log the outcome. Failures are raised together after all publishers finish."""

    def try_publish(dataset: str) -> Exception | None:
        try:
            publishers[dataset]()
        except Exception as error:
            log.error("Could not publish %s: %s", dataset, error)
            return error
        log.info("Published %s", dataset)
        return None

    results = run_concurrently(
        spark, *(partial(try_publish, dataset) for dataset in publishers)
    )
    errors = {
        dataset: error
        for dataset, error in zip(publishers, results, strict=True)
        if error
    }
    if errors:
        raise PublishError(
            f"Could not publish {', '.join(errors)}", list(errors.values())
        )


def publish_prepared_files(
    spark: SparkSession, source_paths: Mapping[str, str], target: str
) -> None:
    """Publish each dataset's prepared Parquet files to ``<target>/<dataset>``, preserving the partition layout.

    Each file is written to a ``source`` partition named after its path relative to the dataset root. Republishing a
    file overwrites only that partition.
    """

    def publish(dataset: str) -> None:
        df = spark.read.parquet(source_paths[dataset])
        filesystem, root = hadoop_path(spark, source_paths[dataset])
        root_pattern = rf"^\w+:(?://[^/]*)?(?:/[^/]+){{{filesystem.makeQualified(root).depth()}}}/?"
        *folders, _ = re.sub(root_pattern, "", df.inputFiles()[0]).split("/")
        partition_columns = [folder.partition("=")[0] for folder in folders]
        relative_path = F.nullif(
            F.regexp_replace("_metadata.file_path", root_pattern, ""), F.lit("")
        )
        writer = df.withColumn(
            "source", F.coalesce(relative_path, "_metadata.file_name")
        ).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            *partition_columns, "source"
        )
        writer.parquet(f"{target}/{dataset}")

    publish_datasets(
        spark, {dataset: partial(publish, dataset) for dataset in source_paths}
    )


def profile_dataset(dataset: str, df: DataFrame) -> DataFrame:
    """Return one row with total and distinct row counts, plus distinct tickers and date range where applicable."""
    has_ticker_column = "ticker" in df.columns
    date_column = F.col("date") if "date" in df.columns else F.lit(None).cast("date")
    return (
        df.groupBy(*df.columns)
        .count()
        .agg(
            F.lit(dataset).alias("dataset"),
            sum_or_zero("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            (
                F.count_distinct("ticker")
                if has_ticker_column
                else F.lit(None).cast("long")
            ).alias("tickers"),
            F.min(date_column).alias("first_date"),
            F.max(date_column).alias("last_date"),
        )
    )


def run_warehouse_publish(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the fact table and both dimensions twice, then profile the published datasets."""
    target = target or f"{create_scratch_folder(spark)}/published"
    source_paths = {dataset: table_path(data_dir, dataset) for dataset in DATASETS}
    publish_prepared_files(spark, source_paths, target)
    publish_prepared_files(spark, source_paths, target)
    profiles = (
        profile_dataset(
            name, read_published(spark, f"{target}/{name}", TABLE_SCHEMAS[name])
        )
        for name in DATASETS
    )
    return reduce(DataFrame.union, profiles)
