"""Helpers for creating Spark sessions and running independent Spark jobs concurrently."""

import os
import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Results do not depend on these settings; the jobs also run in a caller-provided session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike Spark's legacy INT96 encoding, this one has column statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Per-date sketches exceed the default group limit, above which Spark falls back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Streaming queries run in their own sessions, which would otherwise recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, tasks and file listings are cheap, and the default of 200 shuffle partitions is far too many.
LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's default settings. If ``master`` is omitted, spark-submit sets it."""
    local_settings = LOCAL_SETTINGS if master and is_local(master) else {}
    builder = SparkSession.builder.appName("closebell").config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL selects local mode, where all tasks run in the driver process."""
    return re.fullmatch(r"local(\[.*])?", master) is not None


def fork_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a session with the SQL config of ``spark`` overridden by ``settings``, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if new_session.conf.isModifiable(key)
    }
    for key, value in {**inherited, **settings}.items():
        new_session.conf.set(key, value)
    return new_session


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so small writes do not leave the cluster idle, and return their results.

    All steps finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
