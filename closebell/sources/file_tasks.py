"""Executor-side operations that Spark's file sources do not support: writing named files and moving them.

Each operation is a ``mapInArrow`` function, takes folders as URIs, and is safe to retry at any point.
"""

import itertools
import re
import sys
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _exists(filesystem: fs.FileSystem, path: str) -> bool:
    return filesystem.get_file_info(path).type != fs.FileType.NotFound


def write_files(folder_uri: str, batches: Batches) -> Batches:
    """Write each (name, body) row to a temporary file and rename it, so readers never see a partial file."""
    filesystem, folder = _open_folder(folder_uri)
    for batch in batches:
        for name, body in zip(batch["name"].to_pylist(), batch["body"], strict=True):
            temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temp_path) as file:
                file.write(body.as_buffer())
            filesystem.move(temp_path, f"{folder}/{name}")
        yield batch.select(["name"])


def move_files(
    folder_uri: str, target_uris: dict[str, str], batches: Batches
) -> Batches:
    """Move the file for each (name, target, new_name) row if it still exists. Name collisions get a numeric suffix."""
    filesystem, folder = _open_folder(folder_uri)
    target_folders = {
        target: _open_folder(uri)[1] for target, uri in target_uris.items()
    }
    for batch in batches:
        for move in batch.to_pylist():
            source, destination = (
                f"{folder}/{move['name']}",
                f"{target_folders[move['target']]}/{move['new_name']}",
            )
            candidates = itertools.chain(
                [destination],
                (f"{destination}.{suffix}" for suffix in itertools.count(2)),
            )
            try:
                filesystem.move(
                    source,
                    next(path for path in candidates if not _exists(filesystem, path)),
                )
            except OSError:
                # A previous or concurrent task attempt may have already moved the file.
                if _exists(filesystem, source):
                    raise
        yield batch.select(["name"])
