"""Tests for repair, retention and consolidation: removed and archived rows, failure recovery and idempotency."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from closebell.plans.export import consolidation
from closebell.plans.export.consolidation import FactSnapshots
from closebell.plans.ingest.retention import archive_loaded_bars
from closebell.plans.warehouse.facts import upsert_corrections
from closebell.plans.warehouse.repair import removed_rows_table, repair_warehouse
from closebell.sources.lake import Lake
from closebell.sources.scratch import create_scratch_folder
from tests.builders import (
    bar,
    day,
    fact,
    get_file_mtimes,
    make_df,
    listing,
    collect_sorted,
)

MONDAY = day("2025-01-06")
TUESDAY = day("2025-01-07")
WEDNESDAY = day("2025-01-08")
VALID_MONDAY_ROW = {
    "date": MONDAY,
    "year": 2025,
    "month": 1,
    "weekyear": 2,
    "weekday": "Mon",
    "day": 6,
}


@pytest.fixture
def broken_lake(lake_of):
    return lake_of(
        fact_daily_price=[fact("A", MONDAY, 1.0)] * 2
        + [fact("A", MONDAY, 9.0, volume=None), fact("B", TUESDAY)],
        dim_ticker=[{"ticker": "A", "market": "Stocks"}, {"ticker": "A"}, {}],
        dim_date=[VALID_MONDAY_ROW, VALID_MONDAY_ROW, {"date": WEDNESDAY}, {}],
        stg_tickers=[
            listing("B", "2024-01-01", type="ETF"),
            listing("B", "2025-01-01"),
        ],
    )


def assert_repaired(lake) -> None:
    assert collect_sorted(lake.facts.read(), "ticker", "close") == [("A", 1), ("B", 10)]
    assert collect_sorted(lake.dim_ticker.read()) == [
        ("A", "Stocks", None),
        ("B", "stocks", "cs"),
    ]
    assert collect_sorted(lake.dim_date.read(), "date", "weekday") == [
        (MONDAY, "Mon"),
        (TUESDAY, "Tue"),
    ]
    reasons = {
        "fact_daily_price": ["surplus_fact"] * 2,
        "dim_ticker": ["null_key", "repeated_ticker"],
        "dim_date": ["date_without_facts", "null_key", "repeated_or_wrong_date"],
    }
    assert {
        name: collect_sorted(removed_rows_table(lake, name).read(), "reason")
        for name in reasons
    } == reasons


def test_repair_reports_row_counts_and_rerun_writes_nothing(broken_lake):
    counts = {
        name: (stats.kept, stats.added, stats.removed)
        for name, stats in repair_warehouse(broken_lake).items()
    }
    assert counts == {
        "fact_daily_price": (2, 0, 2),
        "dim_ticker": (1, 1, 2),
        "dim_date": (1, 1, 3),
    }
    assert_repaired(broken_lake)
    mtimes_before = get_file_mtimes(broken_lake.root)
    repair_warehouse(broken_lake)
    assert get_file_mtimes(broken_lake.root) == mtimes_before


def test_repair_scans_invalid_fact_table_three_times_and_valid_table_once(
    broken_lake, monkeypatch
):
    fact_scan_flags = []

    def spy_on_action(target_class, name, get_df):
        action = getattr(target_class, name)

        def wrapper(self, *args):
            files = get_df(self).inputFiles()
            fact_scan_flags.append(any("/fact_daily_price" in file for file in files))
            return action(self, *args)

        monkeypatch.setattr(target_class, name, wrapper)

    spy_on_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for name in ("count", "collect"):
        spy_on_action(type(broken_lake.facts.read()), name, lambda df: df)
    for expected_scans in (3, 1):
        fact_scan_flags.clear()
        repair_warehouse(broken_lake)
        assert sum(fact_scan_flags) == expected_scans


def test_repair_deduplicates_null_and_empty_keys_like_other_keys(lake_of):
    keys = [(None, None), (None, MONDAY), ("", MONDAY), ("A", None), ("A", MONDAY)]
    duplicates = [
        {"ticker": ticker, "date": date, "close": close}
        for ticker, date in keys
        for close in (None, 2.0, 2.0)
    ]
    listings = [
        listing(None),
        listing("A", None),
        listing("A", None, type=None),
        listing("UNTRADED"),
    ]
    lake = lake_of(
        fact_daily_price=[*duplicates, fact("A", TUESDAY, None)], stg_tickers=listings
    )
    counts = {
        name: (stats.kept, stats.added, stats.removed)
        for name, stats in repair_warehouse(lake).items()
    }
    assert counts == {
        "fact_daily_price": (6, 0, 10),
        "dim_ticker": (0, 3, 0),
        "dim_date": (0, 2, 0),
    }
    columns = ("ticker", "date", "close")
    assert collect_sorted(lake.facts.read(), *columns) == [
        *((*key, 2) for key in keys),
        ("A", TUESDAY, None),
    ]
    removed_df = removed_rows_table(lake, "fact_daily_price").read()
    assert collect_sorted(removed_df, *columns) == [
        (*key, close) for key in keys for close in (None, 2)
    ]
    assert collect_sorted(lake.dim_ticker.read()) == [
        (None, None, None),
        ("", None, None),
        ("A", "stocks", "cs"),
    ]


def test_repair_without_facts_only_empties_date_dimension(lake_of):
    lake = lake_of(dim_ticker=[{"ticker": "A"}], dim_date=[VALID_MONDAY_ROW])
    counts = {
        name: (stats.kept, stats.added, stats.removed)
        for name, stats in repair_warehouse(lake).items()
    }
    assert counts == {
        "fact_daily_price": (0, 0, 0),
        "dim_ticker": (1, 0, 0),
        "dim_date": (0, 0, 1),
    }


@pytest.mark.parametrize(
    "table", ["removed_dim_date", "removed_fact_daily_price", "fact_daily_price"]
)
def test_interrupted_repair_completes_on_rerun(broken_lake, stop_at, table):
    with stop_at(table):
        repair_warehouse(broken_lake)
    repair_warehouse(broken_lake)
    assert_repaired(broken_lake)


@pytest.mark.parametrize("table", ["archived_prices", "stg_prices"])
def test_retention_archives_loaded_rows_exactly_once_after_interruption(
    spark, lake_of, stop_at, table
):
    loaded_bars = [
        bar("A", f"{MONDAY} 15:00", 1.0),
        *[bar("A", f"{MONDAY} 21:00", 2.0, vwap=None)] * 2,
    ]
    unloaded_bars = [
        bar("A", f"{TUESDAY} 21:00", 3.0),
        bar("a", f"{TUESDAY} 21:00", 4.0),
        bar("A", f"{WEDNESDAY} 21:00", 5.0),
    ]
    lake = lake_of(
        stg_prices=[*loaded_bars, *unloaded_bars, bar("A", None, 6.0)],
        fact_daily_price=[
            fact("A", MONDAY, 2.0, vwap=None),
            fact("A", MONDAY, 1.0),
            fact("A", TUESDAY, 9.0),
        ],
        dim_date=[{"date": MONDAY}, {"date": TUESDAY}],
    )
    with stop_at(table):
        archive_loaded_bars(lake)
    remaining_df = archive_loaded_bars(lake)
    assert collect_sorted(remaining_df, "close", "state") == [
        (3, "differing"),
        (4, "missing"),
        (5, "pending"),
        (6, "null_key"),
    ]
    assert collect_sorted(lake.archived_prices.read()) == collect_sorted(
        make_df(spark, "stg_prices", loaded_bars)
    )
    mtimes_before = get_file_mtimes(lake.root)
    archive_loaded_bars(lake)
    assert get_file_mtimes(lake.root) == mtimes_before


def test_archived_closing_bar_takes_precedence_over_late_arriving_older_bar(
    spark, lake_of
):
    lake = lake_of(
        stg_prices=[bar("A", f"{MONDAY} 21:00", 2.0)],
        fact_daily_price=[fact("A", MONDAY, 2.0)],
        dim_ticker=[{"ticker": "A"}],
        dim_date=[{"date": MONDAY}],
    )
    assert archive_loaded_bars(lake).isEmpty()
    lake.stg_prices.append(
        make_df(spark, "stg_prices", [bar("A", f"{MONDAY} 15:00", 1.0)])
    )
    assert upsert_corrections(lake).isEmpty()


@pytest.fixture
def history(spark):
    closed_month_facts = [fact("A", MONDAY)] * 2 + [
        fact("B", TUESDAY, None),
        fact("A", "2024-12-31"),
    ]
    return make_df(
        spark,
        "fact_daily_price",
        [*closed_month_facts, fact("A", "2025-02-03"), fact("A", "2025-02-04")],
    )


def test_consolidation_preserves_rows_across_interruptions_and_only_reports_obsolete_folders(
    lake_of, history, stop_at
):
    snapshots = FactSnapshots(lake := lake_of())
    snapshots.store(history)
    initial_mtimes = get_file_mtimes(lake.root)
    for table in ("monthly_fact_snapshots", "daily_fact_snapshots"):
        with stop_at(table):
            snapshots.consolidate()
        assert collect_sorted(snapshots.read().drop("consolidated")) == collect_sorted(
            history
        )

    result = snapshots.consolidate()
    assert collect_sorted(snapshots.read().drop("consolidated")) == collect_sorted(
        history
    )
    assert collect_sorted(snapshots.read(), "consolidated") == [False] * 2 + [True] * 4
    assert (result.before[0], result.after[0]) == (5, 4)
    # Three superseded daily partitions, two interrupted writes, and the monthly write
    # left unconfirmed by the second interruption.
    assert (
        len(result.obsolete) == 6
        and initial_mtimes.items() <= get_file_mtimes(lake.root).items()
    )
    mtimes_before = get_file_mtimes(lake.root)
    snapshots.consolidate()
    assert get_file_mtimes(lake.root) == mtimes_before


def test_consolidation_uses_target_file_size_and_deletes_superseded_scratch_files(
    spark, history
):
    snapshots = FactSnapshots(Lake(spark, create_scratch_folder(spark)))
    snapshots.store(history)
    result = snapshots.consolidate(target_file_bytes=1)
    assert (result.after[0], result.obsolete) == (6, [])
    assert (
        len(list(Path(snapshots.daily.path.removeprefix("file:")).rglob("*.parquet")))
        == 2
    )


def test_consolidation_keeps_daily_snapshots_on_fingerprint_mismatch(
    lake_of, history, monkeypatch
):
    snapshots = FactSnapshots(lake_of())
    snapshots.store(history)
    monkeypatch.setattr(consolidation, "_fingerprints", id)
    with pytest.raises(RuntimeError, match="differ"):
        snapshots.consolidate()
    assert collect_sorted(snapshots.read(), "consolidated") == [False] * 6
