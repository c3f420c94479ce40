"""Helpers for starting streaming queries that resume from a checkpoint.

Spark's checkpoint tracks the files in each batch and replays an incomplete batch after a restart.
Each job's merge is either idempotent or labelled with its batch so that it is applied exactly once.
No job uses a watermark, because bars must be processed no matter how late they arrive.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from closebell.schemas import STG_PRICES
from closebell.session import fork_session
from closebell.sources.filesystem import ensure_folder, exists, find, write_file
from closebell.sources.lake import Lake
from closebell.sources.store import Table

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, str], object]
StagedSource = Table | str

_POLL_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size limits and trigger settings for a stream.

    A batch reads up to ``max_bytes`` of files, or up to ``max_files`` if that is set. With an ``interval``
    such as "1 minute" the stream keeps running; otherwise it stops after processing all available files.
    """

    max_bytes: int = 64 * 2**30
    max_files: int | None = None
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def create_file_stream_reader(
    spark: SparkSession, pace: TriggerConfig
) -> DataStreamReader:
    """Create a file stream reader in an isolated Spark session."""
    settings = {
        # Spark lists each batch's files again, by default using one task per file.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }
    rate_limit = (
        {"maxFilesPerTrigger": pace.max_files}
        if pace.max_files
        else {"maxBytesPerTrigger": pace.max_bytes}
    )
    # By default, Spark ignores files more than a week older than the newest file.
    return fork_session(spark, settings).readStream.options(
        maxFileAge="36500d", **rate_limit
    )


def start(
    lake: Lake,
    name: str,
    stream_df: DataFrame,
    process_batch: BatchHandler,
    pace: TriggerConfig,
    supply: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch and a unique label that is stable across replays.

    ``supply`` makes new input visible to the stream. It runs before startup, then periodically for interval triggers.
    """

    def process_labelled_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, f"{query_id}.{batch_id}")

    if supply:
        supply()
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_labelled_batch).trigger(
        **trigger
    )
    query = writer.option(
        "checkpointLocation", f"{lake.root}/checkpoints/{name}"
    ).start()
    if supply and pace.interval:
        Thread(target=_poll_for_input, args=(query, supply), daemon=True).start()
    return query


def _poll_for_input(query: StreamingQuery, supply: Callable[[], None]) -> None:
    while not query.awaitTermination(_POLL_INTERVAL_SECONDS):
        try:
            supply()
        except Exception:
            log.exception("Could not supply stream %s; trying again", query.id)


def start_staging_stream(
    lake: Lake,
    name: str,
    source: StagedSource,
    process_batch: BatchHandler,
    pace: TriggerConfig,
) -> StreamingQuery:
    """Like ``start``, but stream staged bars from a table, a Parquet file, or files arriving in a folder.

    A table's folders may contain incomplete writes, so its stream reads manifest files instead: one for the seed and
    one per committed append. In that case ``max_files`` counts manifests.
    """
    spark = lake.spark
    reader = create_file_stream_reader(lake.spark, pace)
    if isinstance(source, str):
        parent, _, basename = source.rstrip("/").rpartition("/")
        # The file source accepts a single file only when the path is a glob pattern.
        bars = reader.schema(STG_PRICES).parquet(
            f"{parent}/{{{basename}}}", recursiveFileLookup=True
        )
        return start(lake, name, bars, process_batch, pace)

    manifest_dir = f"{lake.root}/checkpoints/{name}_input"

    def write_manifests() -> None:
        paths = (
            {"seed": source.seed} if source.seed and exists(spark, source.seed) else {}
        )
        paths |= {commit.name: source.path_of(commit) for commit in source.appends()}
        for manifest in sorted(
            paths.keys() - {manifest for (manifest,) in find(spark, manifest_dir, "*")}
        ):
            write_file(spark, f"{manifest_dir}/{manifest}", paths[manifest].encode())

    def process_manifest_batch(batch_df: DataFrame, label: str) -> None:
        paths = [row.value for row in batch_df.collect()]
        process_batch(
            spark.read.schema(STG_PRICES).parquet(*paths, recursiveFileLookup=True),
            label,
        )

    ensure_folder(spark, manifest_dir)
    return start(
        lake,
        name,
        reader.text(manifest_dir),
        process_manifest_batch,
        pace,
        write_manifests,
    )
