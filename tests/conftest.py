import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from closebell.session import build_session
from closebell.sources.lake import Lake
from closebell.sources.store import Table
from tests.awkward import generate_edge_case_tables
from tests.builders import write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone far from UTC to expose any dependence on the session time zone."""
    settings = {
        # Tests are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the sample, edge-case (ties and invalid values) and empty datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return {
        "sample": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "awkward": write_data_dir(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
        ),
        "empty": write_data_dir(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def lake_of(spark: SparkSession, tmp_path: Path):
    """Return a factory that creates a Lake seeded with the given rows for each table."""

    def make_lake(**tables: list[dict]) -> Lake:
        return Lake(
            spark,
            str(tmp_path / "lake"),
            seed=write_data_dir(tmp_path / "seed", **tables),
        )

    return make_lake


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch):
    """Return a context manager that fails the named table's write, leaving data files but no _SUCCESS marker."""
    original_write = Table._write

    @contextmanager
    def inject_write_failure(name: str) -> Iterator[None]:
        def write_and_fail(table: Table, df: DataFrame, folder: str) -> int:
            count = original_write(table, df, folder)
            if Path(table.path).name == name:
                Path(folder, "_SUCCESS").unlink()
                raise InterruptedError(f"stopped at {name}")
            return count

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped at|Could not publish"
        ):
            patch.setattr(Table, "_write", write_and_fail)
            yield

    return inject_write_failure
