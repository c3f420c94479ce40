"""Fault injection that simulates executor loss in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import Event

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Unregister the first map output of each newly observed shuffle once, forcing Spark to rerun that task."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()
    stop_event = Event()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_map_outputs(seen: set[int]) -> int:
        dropped_count = 0
        while not stop_event.wait(0.02):
            for shuffle_id in get_shuffle_ids() - seen:
                # Spark may clean up a shuffle at any time.
                with suppress(Py4JJavaError):
                    has_output = tracker.getNumAvailableOutputs(shuffle_id) > 0
                    if has_output and not tracker.findMissingPartitions(
                        shuffle_id
                    ).get().contains(0):
                        seen.add(shuffle_id)
                        tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
                        dropped_count += 1
        return dropped_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_map_outputs, get_shuffle_ids())
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0
