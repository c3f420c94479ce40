"""Tests for snapshots, file publishing and external tables."""

import logging
import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closebell.plans.export.external import publish_tables, get_star_tables
from closebell.plans.export.publish import (
    PublishError,
    publish_prepared_files,
    read_published,
)
from closebell.plans.export.snapshots import (
    dated_snapshots_table,
    export_snapshot,
    merge_ticker_snapshot,
)
from closebell.schemas import DATE, DIM_TICKER, struct
from closebell.sources.lake import Lake
from tests.builders import (
    make_arrow_table,
    day,
    fact,
    get_file_mtimes,
    make_df,
    listing,
    collect_sorted,
)


def write_prepared_files(folder: Path, **files: list[str]) -> str:
    folder.mkdir(parents=True)
    for name, tickers in files.items():
        pq.write_table(
            make_arrow_table("dim_ticker", [{"ticker": t} for t in tickers]),
            folder / f"{name}.parquet",
        )
    return str(folder)


def test_snapshot_overwrites_only_its_run_date_and_skips_empty_input(spark, lake_of):
    lake = lake_of()
    first_date = day("2025-01-07")
    second_date = day("2025-01-08")
    for run_date, tickers in (
        (first_date, "A"),
        (second_date, "B"),
        (second_date, "C"),
        (second_date, ""),
    ):
        facts_df = make_df(
            spark,
            "fact_daily_price",
            [fact(ticker, "2025-01-06") for ticker in tickers],
        )
        export_snapshot(lake, "fact_daily_price", facts_df, run_date)
    snapshots = collect_sorted(
        dated_snapshots_table(lake, "fact_daily_price").read(),
        "load_date",
        "ticker",
        "date",
    )
    assert snapshots == [
        (first_date, "A", "2025-01-06"),
        (second_date, "C", "2025-01-06"),
    ]


def test_ticker_snapshot_initializes_recovers_from_interruption_and_keeps_history(
    spark, tmp_path, stop_at
):
    lake = Lake(spark, str(tmp_path))
    lake.stg_tickers.append(make_df(spark, "stg_tickers", [listing("A", "2025-01-01")]))
    merge_ticker_snapshot(lake)
    lake.stg_tickers.append(
        make_df(spark, "stg_tickers", [listing("A", "2025-02-01", type=None)])
    )
    with stop_at("ticker_snapshot"):
        merge_ticker_snapshot(lake)
    assert collect_sorted(lake.ticker_snapshot.read(), "type") == ["cs"]

    merge_ticker_snapshot(lake)
    mtimes_before = get_file_mtimes(lake.root)
    merge_ticker_snapshot(lake)
    assert collect_sorted(lake.ticker_snapshot.read(), "type") == [None, "cs"]
    assert get_file_mtimes(lake.root) == mtimes_before


def test_publish_overwrites_same_name_files_and_keeps_others(spark, tmp_path):
    target = f"{tmp_path}/not/there/yet"
    publish_prepared_files(
        spark,
        {
            "tickers": write_prepared_files(
                tmp_path / "old", monday=["A", "A"], tuesday=["B"]
            )
        },
        target,
    )
    publish_prepared_files(
        spark,
        {
            "tickers": write_prepared_files(
                tmp_path / "new", tuesday=["C"], wednesday=["D"]
            )
        },
        target,
    )
    assert collect_sorted(
        read_published(spark, f"{target}/tickers", DIM_TICKER), "ticker"
    ) == ["A", "A", "C", "D"]


def test_failed_dataset_does_not_block_other_datasets(spark, tmp_path, caplog):
    prepared_dirs = {
        "lost": f"{tmp_path}/missing",
        "tickers": write_prepared_files(tmp_path / "prepared", monday=["A"]),
    }
    with caplog.at_level(logging.INFO, "closebell"), pytest.raises(
        PublishError, match="lost"
    ):
        publish_prepared_files(spark, prepared_dirs, f"{tmp_path}/target")
    assert collect_sorted(
        read_published(spark, f"{tmp_path}/target/tickers", DIM_TICKER), "ticker"
    ) == ["A"]
    assert (
        "Published tickers" in caplog.text and "Could not publish lost" in caplog.text
    )


def test_same_name_files_in_different_partitions_do_not_collide(spark, tmp_path):
    for ticker, partition_date in (
        ("A", "2025-01-06"),
        ("B", "2025-01-07"),
        ("C", "2025-01-07"),
    ):
        write_prepared_files(
            tmp_path / f"night {ticker}" / f"date={partition_date}", part=[ticker]
        )
        publish_prepared_files(
            spark, {"tickers": f"{tmp_path}/night {ticker}/"}, f"{tmp_path}/target"
        )
    published_df = read_published(
        spark, f"{tmp_path}/target/tickers", struct(DIM_TICKER, date=DATE)
    )
    assert collect_sorted(published_df, "ticker", "date") == [
        ("A", day("2025-01-06")),
        ("C", day("2025-01-07")),
    ]
    assert (tmp_path / "target" / "tickers" / "date=2025-01-06").is_dir()


def test_external_tables_can_be_reregistered_and_dropped_without_data_loss(
    spark, lake_of, tmp_path
):
    tables = {"tickers": lake_of(dim_ticker=[{"ticker": "A"}]).dim_ticker}
    target = f"{tmp_path}/it's here"
    publish_tables(spark, tables, target, "exported")
    mtimes_before = get_file_mtimes(target)
    publish_tables(spark, tables, target, "exported")
    assert collect_sorted(spark.sql("SELECT ticker FROM exported.tickers")) == ["A"]
    spark.sql("DROP TABLE exported.tickers")
    assert get_file_mtimes(target) == mtimes_before


def test_refresh_writes_only_changed_partitions_and_recovers_from_interruption(
    spark, lake_of, tmp_path, stop_at, capsys
):
    lake = lake_of(fact_daily_price=[fact("A", "2025-01-06"), fact("A", "2025-01-07")])
    target = f"{tmp_path}/a b"
    publish_tables(spark, get_star_tables(lake), target, "refreshed")
    mtimes_before = get_file_mtimes(target)
    lake.facts.replace_partitions(
        make_df(
            spark,
            "fact_daily_price",
            [fact("B", "2025-01-07"), fact("C", "2025-01-08")],
        )
    )
    with stop_at("fact_daily_price"):
        publish_tables(spark, get_star_tables(lake), target, "refreshed")
    assert collect_sorted(spark.table("refreshed.fact_daily_price"), "ticker") == [
        "A",
        "A",
    ]
    publish_tables(spark, get_star_tables(lake), target, "refreshed")

    published_df = spark.table("refreshed.fact_daily_price")
    written_files = get_file_mtimes(target).items() - mtimes_before.items()
    assert collect_sorted(published_df, *lake.facts.schema.names) == collect_sorted(
        lake.facts.read()
    )
    assert not [
        path for path, _ in written_files if "2025-01-06" in path or "/dim_" in path
    ]
    published_df.filter("date = '2025-01-07'").explain("formatted")
    assert re.search(
        r"PartitionFilters: \[.*date#\d+ = 2025-01-07", capsys.readouterr().out
    )


def test_catalog_sync_alters_only_changed_partitions_and_recovers_from_interruption(
    spark, lake_of, tmp_path, monkeypatch
):
    fact_table = lake_of(
        fact_daily_price=[fact("A", "2025-01-06"), fact("A", "2025-01-07")]
    ).facts
    publish = partial(
        publish_tables, spark, {"facts": fact_table}, f"{tmp_path}/target", "followed"
    )
    publish()
    fact_table.replace_partitions(
        make_df(
            spark,
            "fact_daily_price",
            [fact("B", "2025-01-07"), fact("C", "2025-01-08")],
        )
    )
    original_sql, ddl_statements = spark.sql, []

    def fail_on_second_ddl(statement: str, *args):
        if statement.startswith(("ALTER TABLE", "CREATE TABLE", "DROP TABLE")):
            ddl_statements.append(statement)
            if len(ddl_statements) == 2:
                raise InterruptedError
        return original_sql(statement, *args)

    monkeypatch.setattr(spark, "sql", fail_on_second_ddl)
    with pytest.raises(PublishError):
        publish()
    assert collect_sorted(spark.table("followed.facts"), "ticker") == ["A", "A", "C"]
    publish()
    assert collect_sorted(spark.table("followed.facts"), "ticker") == ["A", "B", "C"]
    assert all(
        ddl.startswith("ALTER") and "2025-01-06" not in ddl for ddl in ddl_statements
    )
    ddl_statements.clear()
    publish()
    assert not ddl_statements


def test_external_tables_reflect_full_overwrite_and_new_target(
    spark, lake_of, tmp_path
):
    lake = lake_of(
        fact_daily_price=[fact("A", "2025-01-06"), fact("A", "2025-01-07")],
        dim_ticker=[{"ticker": "A"}],
    )
    tables = {"facts": lake.facts, "tickers": lake.dim_ticker}
    publish_tables(spark, tables, f"{tmp_path}/first", "moved")
    assert collect_sorted(spark.table("moved.tickers"), "ticker") == ["A"]
    lake.facts.replace(make_df(spark, "fact_daily_price", [fact("B", "2025-01-07")]))
    lake.dim_ticker.replace(make_df(spark, "dim_ticker", [{"ticker": "B"}]))
    for target in f"{tmp_path}/first", f"{tmp_path}/second":
        publish_tables(spark, tables, target, "moved")
        for published_df in map(spark.table, ("moved.facts", "moved.tickers")):
            assert collect_sorted(published_df, "ticker") == ["B"]
            assert all(target in file for file in published_df.inputFiles())
    assert any("2025-01-06" in path for path in get_file_mtimes(f"{tmp_path}/first"))


def test_publish_does_not_drop_existing_managed_table(spark, lake_of, tmp_path):
    spark.range(1).write.saveAsTable("default.precious")
    with pytest.raises(PublishError) as exc_info:
        publish_tables(
            spark, {"precious": lake_of().dim_ticker}, str(tmp_path), "default"
        )
    assert exc_info.group_contains(ValueError, match="not an external table")
    assert spark.table("default.precious").count() == 1
