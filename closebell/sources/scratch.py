"""Scratch storage for intermediate results, kept in the cluster's shared folder to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from closebell.session import is_local
from closebell.sources.filesystem import hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_created_folders: set[str] = set()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark.sparkContext.master):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a uniquely named folder under the shared folder. It is deleted when the application exits."""
    folder = f"{_shared_folder(spark)}/closebell-{uuid.uuid4().hex}"
    filesystem, jvm_path = hadoop_path(spark, folder)
    filesystem.mkdirs(jvm_path)
    filesystem.deleteOnExit(jvm_path)
    _created_folders.add(folder)
    return folder


def discard(spark: SparkSession, path: str) -> bool:
    """Delete the path only if it is within a scratch folder created by this run, and return whether it was."""
    parts = path.split("/")
    if ".." in parts or _created_folders.isdisjoint(
        "/".join(parts[:depth]) for depth in range(len(parts) + 1)
    ):
        return False
    filesystem, jvm_path = hadoop_path(spark, path)
    filesystem.delete(jvm_path, True)
    filesystem.cancelDeleteOnExit(jvm_path)
    _created_folders.discard(path)
    return True


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a scratch folder that is deleted when the context exits, for long-running applications."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        discard(spark, folder)


def materialize(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the rows to Parquet and read them back, to truncate lineage and give the planner accurate size statistics."""
    path = f"{folder or create_scratch_folder(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, folder: str | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the rows, and compute named aggregates over them in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metrics.items())
        ),
        folder,
    )
    return materialized, observation.get


@contextmanager
def bucketed(
    rows: DataFrame, buckets: int, key: str, *order: str
) -> Iterator[DataFrame]:
    """Materialize the rows bucketed by ``key``, so that grouping or ordering by it needs no shuffle.

    Bucketing metadata is stored only in the catalog, so the rows are an external table until the context exits.
    """
    spark = rows.sparkSession
    table_name = f"closebell_{uuid.uuid4().hex}"
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = (
        rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key, *order)
    )
    writer.saveAsTable(
        table_name, format="parquet", path=f"{create_scratch_folder(spark)}/rows"
    )
    try:
        yield spark.table(table_name)
    finally:
        spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table_name})
