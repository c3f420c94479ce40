"""Tests for star schema loading and maintenance: persisted state, reruns and failure recovery."""

import pytest

from closebell.defaults import RUN_DATE
from closebell.plans.warehouse.facts import (
    load_late_bars,
    rebuild_facts,
    upsert_corrections,
)
from tests.builders import bar, day, fact, make_df, listing, collect_sorted

LOADED, NEW = day("2025-01-06"), day("2025-01-07")


@pytest.fixture
def lake(lake_of):
    return lake_of(
        stg_tickers=[listing("A", type="ETF"), listing("B")],
        dim_ticker=[{"ticker": "A", "market": "stocks", "type": "cs"}] * 2 + [{}],
        dim_date=[{"date": LOADED}, {}],
        fact_daily_price=[fact("A", "2025-01-03", 0.5), fact("A", LOADED, 1.0)],
        stg_prices=[
            bar("A", f"{LOADED} 21:00", 2.0),
            bar("B", f"{LOADED} 21:00", 3.0),
            bar("A", f"{NEW} 15:00", 4.0),
            bar("A", f"{NEW} 21:00", 5.0),
            bar("A", f"{NEW} 21:00", 5.0),
            bar("B", f"{NEW} 21:00", 6.0),
            bar("b", f"{NEW} 21:00", 7.0),
            bar("A", None),
        ],
    )


def assert_star_schema_loaded(lake) -> None:
    assert collect_sorted(lake.facts.read(), "close") == [0.5, 1, 4, 5, 6]
    assert collect_sorted(lake.dim_date.read(), "date") == [None, LOADED, NEW]
    assert collect_sorted(lake.dim_ticker.read(), "ticker", "type") == [
        (None, None),
        ("A", "cs"),
        ("A", "cs"),
        ("B", "cs"),
    ]
    assert collect_sorted(lake.rejected_bars.read(), "ticker", "reason") == [
        ("A", "null_timestamp"),
        ("b", "unknown_ticker"),
    ]


def test_late_load_inserts_missing_keys_without_updating_existing_facts(lake):
    assert collect_sorted(load_late_bars(lake, RUN_DATE).read(), "close", "late") == [
        (3, True),
        (5, False),
        (6, False),
    ]
    assert load_late_bars(lake, RUN_DATE).count == 0
    assert collect_sorted(lake.facts.read(), "close") == [0.5, 1, 3, 5, 6]
    assert collect_sorted(lake.dim_date.read(), "date") == [None, LOADED, NEW]


def test_corrections_rewrite_only_affected_partitions_and_recover_from_interruption(
    lake, stop_at
):
    with stop_at("fact_daily_price"):
        upsert_corrections(lake)
    assert collect_sorted(lake.facts.read(), "close") == [0.5, 1]
    assert collect_sorted(upsert_corrections(lake), "close", "action") == [
        (2, "update"),
        (5, "insert"),
    ]
    assert upsert_corrections(lake).isEmpty()
    assert collect_sorted(lake.facts.read(), "close") == [0.5, 2, 5]
    assert collect_sorted(lake.facts.read_after(0), "date") == [LOADED, NEW]


def test_arrived_since_limits_maintenance_to_dates_with_recent_arrivals(spark, lake):
    lake.stg_prices.append(
        make_df(
            spark, "stg_prices", [bar("A", f"{LOADED} 15:00", 9.0, loaded="2026-02-01")]
        )
    )
    cutoff_date = day("2026-02-01")
    assert collect_sorted(
        load_late_bars(lake, RUN_DATE, arrived_since=cutoff_date).read(),
        "date",
        "close",
    ) == [(LOADED, 3)]
    assert collect_sorted(
        upsert_corrections(lake, arrived_since=cutoff_date), "date", "close"
    ) == [(LOADED, 2)]
    assert collect_sorted(lake.dim_date.read(), "date") == [None, LOADED]


def test_rebuild_facts_is_idempotent(lake):
    rebuild_facts(lake)
    rebuild_facts(lake)
    assert collect_sorted(lake.facts.read(), "close") == [2, 3, 5, 6]
