"""End-to-end tests for the nightly pipeline: initial load, incremental runs and failure recovery."""

import pytest

from closebell.plans.nightly import nightly_run
from closebell.plans.warehouse.facts import upsert_corrections
from closebell.sources.lake import Lake
from tests.builders import (
    bar,
    day,
    document,
    fact,
    get_file_mtimes,
    make_df,
    record,
    collect_sorted,
)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path))


def land_daily_files(lake: Lake, trade_date: str, listed: str, traded: str) -> None:
    ticker_file = document(
        f"tickers_{trade_date}.json",
        [{"ticker": ticker, "market": "Stocks"} for ticker in listed],
    )
    bar_file = document(
        f"daily_agg_{trade_date}.json",
        [record(ticker, f"{trade_date} 21:00") for ticker in traded],
    )
    lake.ticker_landing.land(make_df(lake.spark, "ticker_files", [ticker_file]))
    lake.bar_landing.land(make_df(lake.spark, "bar_files", [bar_file]))


def run(lake: Lake, run_date: str) -> None:
    nightly_run(lake, day(run_date), f"{lake.root}/published", "nightly")


def read_published_rows(lake: Lake, table: str, *columns: str) -> list:
    return collect_sorted(lake.spark.table(f"nightly.{table}"), *columns)


def test_nightly_run_publishes_incrementally_and_rerun_is_noop(lake):
    land_daily_files(lake, "2026-02-12", listed="A", traded="AX")
    run(lake, "2026-02-13")
    land_daily_files(lake, "2026-02-13", listed="AB", traded="AB")
    run(lake, "2026-02-14")
    mtimes_before = get_file_mtimes(lake.root)
    run(lake, "2026-02-14")

    assert get_file_mtimes(lake.root) == mtimes_before
    expected_facts = [("A", "2026-02-12"), ("A", "2026-02-13"), ("B", "2026-02-13")]
    assert (
        read_published_rows(lake, "fact_daily_price", "ticker", "date")
        == expected_facts
    )
    assert read_published_rows(lake, "dim_date", "date", "weekday") == [
        ("2026-02-12", "Thu"),
        ("2026-02-13", "Fri"),
    ]
    assert read_published_rows(lake, "dim_ticker", "ticker", "market") == [
        ("A", "stocks"),
        ("B", "stocks"),
    ]
    assert collect_sorted(lake.rejected_bars.read(), "ticker", "reason") == [
        ("X", "unknown_ticker")
    ]


def test_recovers_from_successive_write_failures_without_data_loss_or_duplicates(
    lake, stop_at
):
    land_daily_files(lake, "2026-02-12", listed="AB", traded="ABX")
    for table in (
        "loaded_files",
        "fact_daily_price",
        "dim_date",
        "fact_daily_price_snapshots",
    ):
        with stop_at(table):
            run(lake, "2026-02-13")
    run(lake, "2026-02-14")

    assert read_published_rows(lake, "fact_daily_price", "ticker") == ["A", "B"]
    assert read_published_rows(lake, "dim_ticker", "ticker") == ["A", "B"]
    assert read_published_rows(lake, "dim_date", "date") == ["2026-02-12"]
    assert collect_sorted(lake.stg_prices.read(), "ticker") == ["A", "B", "X"]
    assert collect_sorted(lake.loaded_files.read()) == ["tickers_2026-02-12.json"]


def test_publishes_existing_history_and_prior_corrections(lake_of):
    staged_bars = [
        bar("A", "2026-02-11 21:00", 2.0),
        bar("A", "2026-02-12 15:00", 3.0),
        bar("A", "2026-02-12 21:00", 4.0),
    ]
    lake = lake_of(
        fact_daily_price=[fact("A", "2026-02-10", 1.0), fact("A", "2026-02-11", 99.0)],
        dim_date=[{"date": day("2026-02-10")}, {"date": day("2026-02-11")}],
        dim_ticker=[{"ticker": "A"}],
        stg_prices=staged_bars,
    )
    upsert_corrections(lake)
    run(lake, "2026-02-13")
    assert read_published_rows(lake, "fact_daily_price", "close") == [1, 2, 3, 4]
    assert read_published_rows(
        lake, "fact_daily_price_snapshots", "load_date", "close"
    ) == [("2026-02-13", 3), ("2026-02-13", 4)]

    upsert_corrections(lake)
    run(lake, "2026-02-14")
    assert (
        read_published_rows(lake, "fact_daily_price", "close")
        == collect_sorted(lake.facts.read(), "close")
        == [1, 2, 4]
    )
