"""Test that file write and move tasks are idempotent when retried after executor loss."""

import subprocess
import sys
from functools import partial

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from closebell.sources.file_tasks import move_files, write_files
from tests.builders import list_names


def test_write_retry_overwrites_file(tmp_path):
    for _ in range(2):
        list(
            write_files(
                tmp_path.as_uri(),
                [pa.record_batch({"name": ["a.json"], "body": ["Ü"]})],
            )
        )
    assert list_names(tmp_path) == ["a.json"]
    assert (tmp_path / "a.json").read_bytes() == "Ü".encode()


def test_retry_completes_partial_move_without_duplicates(tmp_path):
    landing = tmp_path / "landing"
    archive = tmp_path / "archive"
    landing.mkdir()
    archive.mkdir()
    for name in "ab":
        (landing / name).touch()
    for names in (["a"], ["a", "b"]):
        moves = pa.record_batch(
            {"name": names, "target": ["archive"] * len(names), "new_name": names}
        )
        list(move_files(landing.as_uri(), {"archive": archive.as_uri()}, [moves]))
    assert (list_names(landing), list_names(archive)) == ([], ["a", "b"])


def test_task_fails_when_file_cannot_be_moved(tmp_path):
    (tmp_path / "a").touch()
    moves = pa.record_batch({"name": ["a"], "target": ["archive"], "new_name": ["a"]})
    with pytest.raises(OSError):
        list(
            move_files(
                tmp_path.as_uri(), {"archive": (tmp_path / "missing").as_uri()}, [moves]
            )
        )


def test_task_unpickles_without_package_installed(tmp_path):
    unpickle_script = "import pickle, sys; sys.modules['closebell'] = None; pickle.load(sys.stdin.buffer)"
    pickled_task = cloudpickle.dumps(partial(write_files, tmp_path.as_uri()))
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_task,
        check=True,
        timeout=120,
    )
