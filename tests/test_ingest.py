"""Test the directory, ledger and table state after extracts, file loads and staging maintenance.

The truncated and empty documents are synthetic test data.
"""

import json

import pytest
from closebell.plans.ingest.staging import compact_staging
from closebell.plans.quality.landing import (
    MALFORMED_FILES,
    union_feeds,
    validate_landed_files,
)
from closebell.plans.quality.staging import FAILED_BARS, check_bar_values
from closebell.schemas import STG_PRICES
from tests.builders import bar, day, document, make_df, record, collect_sorted

CLOSE_TIME = "2026-02-13 21:00:00"
MONDAY = day("2026-02-16")

BAR_FILES = [
    document(
        "first.json",
        [
            record("A", CLOSE_TIME, 1),
            record("OLD", CLOSE_TIME),
            record(None, CLOSE_TIME),
        ],
        landed="2026-02-14",
    ),
    document(
        "corrected.json", [record("A", f"{CLOSE_TIME}.750", 2)], landed="2026-02-15"
    ),
    document("holiday.json", []),
    document("cut.json", '{"results": [{"T": "CUT", "t": 1000}'),
    document("blank.json", ""),
    document("upload.json.tmp", [record("EARLY", CLOSE_TIME)]),
]


def make_bar_file(trade_date: str, num_records: int = 1) -> dict:
    return document(
        f"daily_agg_{trade_date}_1.json", [record("A", trade_date)] * num_records
    )


@pytest.fixture
def bar_lake(spark, lake_of):
    lake = lake_of(stg_prices=[bar("OLD", CLOSE_TIME, 5.0)])
    lake.bar_landing.land(make_df(spark, "bar_files", BAR_FILES))
    return lake


def test_compaction_loses_no_rows_on_interruption_and_keeps_latest_records(
    lake_of, stop_at
):
    null_key_bars = [bar(None, CLOSE_TIME), bar(None, CLOSE_TIME), bar("A", None)]
    lake = lake_of(
        stg_prices=[
            bar("A", CLOSE_TIME, 9.0),
            bar("A", CLOSE_TIME, 2.0, loaded="2026-03-01"),
            *null_key_bars,
        ]
    )
    with stop_at("stg_prices"):
        compact_staging(lake)
    assert lake.stg_prices.read().count() == 5
    assert collect_sorted(compact_staging(lake).read(), "close", "copies") == [(2, 2)]
    assert collect_sorted(compact_staging(lake).read(), "close", "copies") == [(2, 1)]
    assert lake.table("keyless_staged_rows", STG_PRICES).read().count() == 3


def test_value_checks_quarantine_each_invalid_row_with_violated_rules(lake_of):
    lake = lake_of(
        stg_prices=[
            bar("OK", CLOSE_TIME),
            bar("BAD", CLOSE_TIME, high=1.0, volume=None),
            bar(None, CLOSE_TIME, open=None),
        ]
    )
    check_bar_values(lake)
    check_bar_values(lake)
    quarantined_bars = collect_sorted(
        lake.table("failed_bars", FAILED_BARS).read(), "ticker", "broken_rules"
    )
    assert quarantined_bars == [
        (None, ["missing_price"]),
        ("BAD", ["high_below_low", "bad_volume"]),
    ]


def test_validation_records_each_malformed_file_once(spark, lake_of):
    lake = lake_of()
    files_df = union_feeds(
        make_df(spark, "bar_files", BAR_FILES), make_df(spark, "ticker_files", [])
    )
    validate_landed_files(lake, files_df)
    validate_landed_files(lake, files_df)
    malformed_files = collect_sorted(
        lake.table("malformed_files", MALFORMED_FILES).read()
    )
    assert malformed_files == [
        ("bars", "blank.json", ""),
        ("bars", "cut.json", BAR_FILES[3]["body"]),
    ]
