"""A landing folder for JSON documents, with its archive and quarantine folders."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from closebell.functions.documents import JSON_SUFFIX
from closebell.operators.keys import anti_join
from closebell.schemas import TIMESTAMP, STRING, struct
from closebell.sources import file_tasks
from closebell.sources.filesystem import (
    ensure_folder,
    get_file_count_and_size,
    get_input_paths,
)
from closebell.sources.scratch import materialize_with_metrics
from closebell.sources.store import Table

RECEIPTS = struct(file_name=STRING, landed_at=TIMESTAMP)

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_BYTES_PER_TASK = 32 * 2**20
_FILES_PER_TASK = 1_000

# Inbox file name format: <claim token>@<arrival time in epoch microseconds>@<name in the landing folder>.
_CLAIMED_NAME_PATTERN = r"(?s)\A\w+@(-?\d+)@(.*\.json)"

# These are percent-encoded in stored names. Hadoop cannot address names with a colon, Spark ignores names starting
# with an underscore or a dot, and a glob character in one name makes its file stream duplicate the rest of the batch.
_UNSAFE, _UNSAFE_FIRST = "%:*?[]{}\\", "_."


def _percent_encode(character: str) -> Column:
    return F.lit(f"%{ord(character):02X}")


def _encode_file_name(file_name: Column) -> Column:
    for character in _UNSAFE:
        file_name = F.replace(file_name, F.lit(character), _percent_encode(character))
    for character in _UNSAFE_FIRST:
        file_name = F.regexp_replace(
            file_name, f"^[{character}]", _percent_encode(character)
        )
    return file_name


def _decode_file_name(stored_name: Column) -> Column:
    for character in reversed(_UNSAFE + _UNSAFE_FIRST):
        stored_name = F.replace(
            stored_name, _percent_encode(character), F.lit(character)
        )
    return stored_name


def _stored_name_from_path(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1).alias("stored_name")


def _body() -> Column:
    return F.col("content").cast("string").alias("body")


def _run_tasks(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


@dataclass(frozen=True, eq=False)
class LandingFolder:
    """Manages the ``*.json`` files directly under ``path``. Files with other extensions are never read or moved.

    Documents are rows of ``file_name``, ``stored_name``, ``landed_at`` and ``body``. The arrival time comes from
    ``receipts``, falling back to the file's modification time. This preserves the order of files copied from a
    feed on file systems where modification times cannot be set.

    File bodies are never shuffled. Names are broadcast instead, bounded by the file listing already on the driver.
    """

    spark: SparkSession
    path: str
    inbox: str
    archive: str
    quarantine: str
    receipts: Table

    def land(self, documents: DataFrame) -> None:
        """Write each document unchanged under its ``file_name``, overwriting any existing file with that name."""
        if "landed_at" in documents.columns:
            self.receipts.append(documents.select(*RECEIPTS.names))
        files = documents.select(
            _encode_file_name(F.col("file_name")).alias("name"), "body"
        )
        write_fn = partial(file_tasks.write_files, ensure_folder(self.spark, self.path))
        _run_tasks(files.mapInArrow(write_fn, "name string"))

    def documents(self) -> DataFrame:
        """Return the documents currently in the landing folder."""
        files = self._files()
        return self._documents(files, self._arrivals(files))

    def documents_not_in(self, ledger: DataFrame) -> DataFrame:
        """Return documents not in the ledger's ``filename`` column. Files older than all of them are not opened."""
        files = self._files()
        ledger = ledger.select(F.col("filename").alias("file_name"))
        new_files = anti_join(self._arrivals(files), ledger, "file_name")
        new_files, metrics = materialize_with_metrics(
            new_files, oldest=F.unix_micros(F.min("modificationTime"))
        )
        is_recent = F.col("modificationTime") >= F.timestamp_micros(
            F.lit(metrics["oldest"]).cast("long")
        )
        return self._documents(files.filter(is_recent), new_files)

    def put_away(self, files: DataFrame) -> None:
        """Archive each ``stored_name`` that is ``well_formed`` and quarantine the rest."""
        self._move(
            self.path, files, F.col("well_formed"), self.archive, F.col("stored_name")
        )

    def claim(self) -> None:
        """Move landed files to the inbox for ``stream``, and quarantine zero-byte files.

        A file stream processes each path only once, so every delivery gets a unique name, which also encodes its
        arrival time.
        """
        file_metadata = self._arrivals(self._files())
        is_non_empty = F.isnotnull("modificationTime")
        claimed_name = F.concat_ws(
            "@", F.lit(uuid.uuid4().hex[:12]), F.unix_micros("landed_at"), "stored_name"
        )
        new_name = F.when(is_non_empty, claimed_name).otherwise(F.col("stored_name"))
        self._move(self.path, file_metadata, is_non_empty, self.inbox, new_name)

    def stream(self, reader: DataStreamReader) -> DataFrame:
        """Stream documents from the inbox as they are claimed."""
        ensure_folder(self.spark, self.inbox)
        files = (
            reader.format("binaryFile")
            .schema(_FILE_SCHEMA)
            .load(self.inbox)
            .select(_stored_name_from_path("path"), _body())
        )
        micros, name = (
            F.regexp_extract("stored_name", _CLAIMED_NAME_PATTERN, group)
            for group in (1, 2)
        )
        landed_at = F.timestamp_micros(micros.cast("long")).alias("landed_at")
        return files.select(
            _decode_file_name(name).alias("file_name"), "stored_name", landed_at, "body"
        )

    def documents_of(self, batch: DataFrame) -> DataFrame:
        """Coalesce a micro-batch from ``stream`` into appropriately sized partitions."""
        return self._packed(batch, self.inbox)

    def put_away_claimed(self, files: DataFrame) -> None:
        """Archive or quarantine inbox files like ``put_away``, restoring their original names."""
        original_name = F.regexp_extract("stored_name", _CLAIMED_NAME_PATTERN, 2)
        self._move(self.inbox, files, F.col("well_formed"), self.archive, original_name)

    def _move(
        self,
        folder: str,
        files: DataFrame,
        is_valid: Column,
        target: str,
        new_name: Column,
    ) -> None:
        target_uris = {
            path: ensure_folder(self.spark, path) for path in (target, self.quarantine)
        }
        moves = files.select(
            "stored_name", F.when(is_valid, target).otherwise(self.quarantine), new_name
        )
        move_fn = partial(
            file_tasks.move_files, ensure_folder(self.spark, folder), target_uris
        )
        _run_tasks(
            moves.toDF("name", "target", "new_name").mapInArrow(move_fn, "name string")
        )

    def _files(self) -> DataFrame:
        ensure_folder(self.spark, self.path)
        reader = self.spark.read.format("binaryFile").option(
            "pathGlobFilter", f"*{JSON_SUFFIX}"
        )
        return self._packed(reader.load(self.path), self.path)

    def _arrivals(self, files: DataFrame) -> DataFrame:
        """Return each listed file's names and arrival time without opening it.

        Spark's readers skip zero-byte files, but these are failed deliveries, so they are included here with a null
        modification time.
        """
        names = get_input_paths(files).select(_stored_name_from_path("path"))
        names = names.withColumn("file_name", _decode_file_name(F.col("stored_name")))
        receipts = self.receipts.read().join(
            F.broadcast(names), "file_name", "left_semi"
        )
        receipts = receipts.groupBy("file_name").agg(
            F.max("landed_at").alias("landed_at")
        )
        modification_times = files.select(
            _stored_name_from_path("path"), "modificationTime"
        )
        file_metadata = names.join(modification_times, "stored_name", "left").join(
            receipts, "file_name", "left"
        )
        return file_metadata.withColumn(
            "landed_at", F.coalesce("landed_at", "modificationTime")
        )

    def _documents(self, files: DataFrame, file_metadata: DataFrame) -> DataFrame:
        non_empty = files.select(_stored_name_from_path("path"), _body()).join(
            F.broadcast(file_metadata), "stored_name"
        )
        empty = file_metadata.filter(F.isnull("modificationTime")).withColumn(
            "body", F.lit("")
        )
        return non_empty.unionByName(empty).select(
            "file_name", "stored_name", "landed_at", "body"
        )

    def _packed(self, files: DataFrame, folder: str) -> DataFrame:
        """Coalesce based on the folder's size, since Spark assigns at most 32 files per task however small they are."""
        file_count, total_bytes = get_file_count_and_size(self.spark, folder)
        num_partitions = max(
            total_bytes // _BYTES_PER_TASK,
            file_count // _FILES_PER_TASK,
            self.spark.sparkContext.defaultParallelism,
        )
        return files.coalesce(num_partitions)
