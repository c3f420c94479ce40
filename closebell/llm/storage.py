"""Materialize intermediate tables in shared storage to truncate lineage and survive executor loss."""

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from closebell.sources.filesystem import find
from closebell.sources.scratch import create_scratch_folder, short_lived_folder

Store = Callable[[DataFrame], DataFrame]

_MARK_SUCCESS_CONF = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write the DataFrame to Parquet and read it back. Spark removes upstream shuffle files when the write ends."""
    spark = df.sparkSession
    path = path or f"{create_scratch_folder(spark)}/rows"
    with _enable_shuffle_cleanup(spark):
        df.write.option(_MARK_SUCCESS_CONF, "true").parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def load_or_compute(
    spark: SparkSession, folder: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load a completed result from ``folder``, or call ``compute`` and store its result there.

    Each attempt writes to its own subfolder, so partial output from an interrupted run is neither read nor deleted.
    """
    if success_markers := find(spark, folder, "*/_SUCCESS"):
        return spark.read.parquet(f"{folder}/{success_markers[0][0]}")
    return stored(compute(), f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with short_lived_folder(spark) as folder:
        yield lambda df: stored(df, f"{folder}/{next(table_ids)}")


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup.

    Only the caller that enabled the setting resets it, so concurrent writes leave the session config unchanged.
    """
    if was_disabled := spark.conf.get(_SHUFFLE_CLEANUP_CONF) == "false":
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if was_disabled:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "false")
