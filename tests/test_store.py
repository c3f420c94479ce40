"""Tests for atomic table writes and merge operations."""

import pytest
from pyspark.sql import functions as F

from closebell.operators.bars import DAY_KEY
from closebell.sources import store
from closebell.sources.filesystem import exists, find
from closebell.sources.lake import Lake
from closebell.sources.merge import append_missing, upsert
from closebell.sources.scratch import (
    SHARED_FOLDER_SETTING,
    discard,
    materialize,
    create_scratch_folder,
)
from tests.builders import day, fact, get_file_mtimes, make_df, collect_sorted

MONDAY = day("2025-01-06")
TUESDAY = day("2025-01-07")


@pytest.fixture
def table(lake_of):
    return lake_of(
        fact_daily_price=[fact("A", MONDAY, 1.0), fact("A", TUESDAY, 2.0)]
    ).facts


@pytest.fixture
def facts(spark):
    return lambda *rows: make_df(spark, "fact_daily_price", list(rows))


def test_read_snapshot_is_isolated_from_later_writes(table, facts):
    table.append(facts(fact("B", MONDAY, 3.0)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("close", F.col("close") * 10))
    table.append(facts(fact("C", MONDAY, 4.0)))
    assert collect_sorted(snapshot_df, "close") == [1, 2, 3]
    assert collect_sorted(table.read(), "close") == [4, 10, 20, 30]
    assert table.superseded_folders() == [
        f"{table.path}/commit=00000001-append/date={MONDAY}"
    ]


@pytest.mark.parametrize("write", ["append", "replace", "replace_partitions"])
def test_interrupted_write_leaves_table_unchanged(table, facts, stop_at, write):
    with stop_at("fact_daily_price"):
        getattr(table, write)(facts(fact("B", MONDAY, 3.0)))
    assert collect_sorted(table.read(), "close") == [1, 2]
    table.append(facts(fact("B", MONDAY, 4.0)))
    assert collect_sorted(table.read(), "close") == [1, 2, 4]


def test_replace_partitions_preserves_other_partitions_and_later_appends(table, facts):
    table.replace_partitions(facts(fact("A", MONDAY, 3.0), fact("A", TUESDAY, 4.0)))
    table.append(facts(fact("B", MONDAY, 5.0), fact("B", TUESDAY, 6.0)))
    table.replace_partitions(facts(fact("C", MONDAY, 7.0)))
    assert collect_sorted(table.read(), "close") == [4, 6, 7]
    assert collect_sorted(table.read([MONDAY]), "close") == [7]
    assert collect_sorted(table.read_except([MONDAY]), "close") == [4, 6]
    assert len(table.superseded_folders()) == 2


def test_replace_partitions_can_empty_a_partition(table, facts):
    table.append(facts(fact("B", MONDAY, 3.0)))
    table.replace_partitions(facts(), also=[MONDAY])
    assert collect_sorted(table.read(), "close") == [2]
    assert table.read([MONDAY]).isEmpty()


def test_partition_read_skips_listing_other_partitions_and_superseded_commits(
    table, facts, monkeypatch
):
    for write in table.append, table.replace, table.append:
        write(facts(fact("B", MONDAY), fact("B", TUESDAY)))
    listed_paths = []

    def spy_find(*args) -> list[list[str]]:
        listed_paths.extend(matches := find(*args))
        return matches

    monkeypatch.setattr(store, "find", spy_find)
    assert table.read([MONDAY]).count() == 2
    partitions = [
        path_parts for path_parts in listed_paths if path_parts[-1].startswith("date=")
    ]
    assert partitions == [
        [f"commit=0000000{suffix}", f"date={MONDAY}"]
        for suffix in ("2-replace", "3-append")
    ]


def test_incremental_read_skips_already_processed_commits(table, facts, monkeypatch):
    for ticker in "BCD":
        table.append(facts(fact(ticker, MONDAY)))
    accessed_paths = []
    for name, func in ("find", find), ("exists", exists):
        monkeypatch.setattr(
            store,
            name,
            lambda *args, func=func: accessed_paths.append(args[-1]) or func(*args),
        )
    assert (table.version(), table.replaced_at(), len(table.appends(after=2))) == (
        3,
        0,
        1,
    )
    assert collect_sorted(table.read_after(2), "ticker") == ["D"]
    assert all(
        "commit=00000003-append/" in path
        for path in accessed_paths
        if path != "commit=*"
    )


def test_discard_only_deletes_scratch_folders_of_current_run(spark, tmp_path):
    scratch_dir = create_scratch_folder(spark)
    assert (
        not discard(spark, str(tmp_path))
        and not discard(spark, f"{scratch_dir}/../elsewhere")
        and tmp_path.exists()
    )
    assert discard(spark, scratch_dir) and not exists(spark, scratch_dir)


def test_empty_write_commits_only_for_full_replace(table, facts):
    table.append(facts())
    table.replace_partitions(facts())
    assert get_file_mtimes(table.path) == {}
    table.replace(facts())
    assert table.read().isEmpty()
    table.append(facts(fact("B", MONDAY)))
    assert collect_sorted(table.read(), "ticker") == ["B"]


def test_reads_commits_by_label_and_version(table, facts):
    table.append(facts(fact("B", MONDAY)), label="2025-01-07")
    version = table.version()
    table.append(facts(fact("C", MONDAY)), label="2025-01-08")
    assert collect_sorted(table.read_labelled("2025-01-07"), "ticker") == ["B"]
    assert collect_sorted(table.read_after(version), "ticker") == ["C"]


def test_append_rejects_schema_mismatch_and_unsafe_labels(table, facts):
    with pytest.raises(ValueError, match="close"):
        table.append(facts().withColumn("close", F.lit("high")))
    with pytest.raises(ValueError, match="label"):
        table.append(facts(), label="../up")


def test_upsert_replaces_all_rows_with_matching_key(table, facts):
    table.append(facts(fact("A", MONDAY, 1.5), fact("B", MONDAY, 3.0)))
    upsert(table, facts(fact("A", MONDAY, 9.0)), DAY_KEY)
    assert collect_sorted(table.read(), "close") == [2, 3, 9]


@pytest.mark.parametrize("hot_keys", [True, False])
def test_upsert_preserves_null_keys_and_unmatched_duplicates(table, facts, hot_keys):
    table.append(
        facts(
            fact("A", MONDAY, 1.5),
            *[fact("B", MONDAY, 3.0)] * 2,
            fact(None, MONDAY, 4.0),
        )
    )
    upsert(
        table,
        facts(*[fact("A", MONDAY, 9.0)] * 2, fact(None, MONDAY, 5.0)),
        DAY_KEY,
        hot_keys=hot_keys,
    )
    assert collect_sorted(table.read(), "close") == [2, 3, 3, 4, 5, 9, 9]
    assert collect_sorted(table.read_after(1).select("date").distinct()) == [MONDAY]
    assert (
        upsert(table, facts(), DAY_KEY, hot_keys=hot_keys).isEmpty()
        and table.version() == 2
    )


def test_append_missing_keeps_duplicates_within_batch_and_is_idempotent(table, facts):
    duplicates_df = facts(fact("B", MONDAY, None), fact("B", MONDAY, None))
    assert [append_missing(table, duplicates_df).count for _ in range(2)] == [2, 0]


def test_missing_seed_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Lake(spark, str(tmp_path), seed=f"{tmp_path}/mistyped")


def test_materialize_writes_to_session_shared_folder(spark):
    shared_dir = spark.conf.get(
        SHARED_FOLDER_SETTING, spark.sparkContext.getCheckpointDir()
    )
    assert all(
        shared_dir.removeprefix("file:").strip("/") in file
        for file in materialize(spark.range(3)).inputFiles()
    )
