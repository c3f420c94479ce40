"""Test dashboard metrics and audits against hand-calculated values, covering ties, nulls and first bars."""

import pytest

from closebell.plans.market.comovement import compute_market_beta
from closebell.plans.market.daily import latest_vs_prior_close, market_volume_trend
from closebell.plans.market.segments import build_turnover_cube
from closebell.plans.quality.loads import run_load_audit
from closebell.plans.quality.star import run_warehouse_integrity
from closebell.plans.series.changes import (
    close_trend,
    daily_price_range,
    ticker_volume_movement,
)
from closebell.plans.series.periods import period_bars, trend_kpi_rollup
from tests.builders import (
    bar,
    day,
    fact,
    make_df,
    listing,
    collect_sorted,
    series,
    write_data_dir,
)

# The first three dates fall in ISO week 2025-W01, which starts on 2024-12-30.
FIRST, SECOND, THIRD, FOURTH = map(
    day, ("2024-12-31", "2025-01-02", "2025-01-03", "2025-01-06")
)


@pytest.fixture(scope="module")
def facts(spark):
    """Return facts where A closes at 10, 15, 15 and 12 after filtering to positive closes and deduplicating."""
    rows = [
        fact("A", FIRST, 10.0, open=None, high=12.0, low=8.0),
        fact("A", FIRST, 9.0),
        fact("A", FIRST, 99.0, volume=None),
        *[fact("A", SECOND, 15.0, high=16.0, low=14.0, volume=300.0)] * 2,
        fact("A", SECOND, -1.0, volume=900.0),
        fact("A", THIRD, 15.0, low=None, volume=None),
        fact("A", FOURTH, 12.0, high=13.0, low=10.0, volume=0.0),
        fact("a", THIRD, 5.0, volume=-7.0),
        fact("B", FIRST, 4.0, volume=50.0),
        fact("B", FOURTH, 8.0, volume=60.0),
        fact("C", FOURTH, None),
    ]
    return make_df(spark, "fact_daily_price", rows)


def collect_ticker_a(df, *columns: str) -> list:
    return collect_sorted(df.filter("ticker = 'A'"), *columns)


def test_close_trend(facts):
    assert collect_sorted(
        close_trend(facts),
        "ticker",
        "date",
        "prior_date",
        "prior_close",
        "change",
        "pct_change",
    ) == [
        ("A", FIRST, None, None, None, None),
        ("A", SECOND, FIRST, 10, 5, 50),
        ("A", THIRD, SECOND, 15, 0, 0),
        ("A", FOURTH, THIRD, 15, -3, -20),
        ("B", FIRST, None, None, None, None),
        ("B", FOURTH, FIRST, 4, 4, 100),
        ("a", THIRD, None, None, None, None),
    ]


def test_missing_prior_close_is_not_forward_filled(facts):
    assert collect_sorted(latest_vs_prior_close(facts)) == [
        ("A", FOURTH, THIRD, 12, 15, -3, -20),
        ("B", FOURTH, THIRD, 8, None, None, None),
        ("a", FOURTH, THIRD, None, 5, None, None),
    ]
    assert collect_sorted(latest_vs_prior_close(facts.filter("ticker = 'a'"))) == [
        ("a", THIRD, None, 5, None, None, None)
    ]


def test_market_volume_treats_invalid_volumes_as_zero(facts):
    assert collect_sorted(
        market_volume_trend(facts),
        "date",
        "tickers",
        "volume",
        "change",
        "pct_change",
        "avg_volume_7",
    ) == [
        (FIRST, 2, 150, None, None, 150),
        (SECOND, 1, 300, 150, 100, 225),
        (THIRD, 2, 0, -300, -100, 150),
        (FOURTH, 2, 60, 60, None, 127.5),
    ]


def test_volume_movement_skips_bars_with_null_volume(facts):
    assert collect_ticker_a(
        ticker_volume_movement(facts),
        "date",
        "change",
        "usual_volume",
        "relative_volume",
        "spike",
    ) == [
        (FIRST, None, None, None, False),
        (SECOND, 200, 100, 3, False),
        (FOURTH, -300, 200, 0, False),
    ]


def test_spike_requires_thirty_prior_bars_and_more_than_twice_baseline_volume(spark):
    cases = {"SPIKE": (30, 201.0), "TWICE": (30, 200.0), "YOUNG": (29, 900.0)}
    rows = [
        row
        for ticker, (num_bars, _) in cases.items()
        for row in series(ticker, [1] * num_bars)
    ]
    rows += [
        fact(ticker, "2025-03-01", volume=volume)
        for ticker, (_, volume) in cases.items()
    ]
    assert collect_sorted(
        ticker_volume_movement(make_df(spark, "fact_daily_price", rows)).filter(
            "spike"
        ),
        "ticker",
    ) == ["SPIKE"]


def test_true_range_uses_close_of_previous_valid_bar(facts):
    assert collect_ticker_a(
        daily_price_range(facts),
        "date",
        "price_range",
        "range_pct",
        "true_range",
        "avg_true_range_7",
    ) == [
        (FIRST, 4, 50, 4, 4),
        (SECOND, 2, 200 / 14, 6, 5),
        (FOURTH, 3, 30, 5, 5),
    ]


def test_period_bars_span_year_boundary(facts):
    columns = (
        "grain",
        "period_start",
        "days",
        "open",
        "close",
        "price_range",
        "volume",
        "vwap",
    )
    assert collect_ticker_a(period_bars(facts), *columns) == [
        ("month", day("2024-12-01"), 1, None, 10, 4, 100, 10),
        ("month", day("2025-01-01"), 3, 15, 12, 6, 300, 15),
        ("week", day("2024-12-30"), 3, None, 15, 8, 400, 13.75),
        ("week", FOURTH, 1, 12, 12, 3, 0, None),
    ]


def test_trend_kpis_count_price_moves_across_period_boundaries(facts):
    assert collect_ticker_a(
        trend_kpi_rollup(facts),
        "period",
        "days",
        "return_pct",
        "avg_close",
        "up_days",
        "down_days",
    ) == [
        ("2024", 1, 0, 10, 0, 0),
        ("2024-12", 1, 0, 10, 0, 0),
        ("2025", 3, -20, 14, 1, 1),
        ("2025-01", 3, -20, 14, 1, 1),
        ("2025-W01", 3, 50, 40 / 3, 1, 0),
        ("2025-W02", 1, 0, 12, 0, 1),
        ("all", 4, 20, 13, 1, 1),
    ]


def test_turnover_cube_aggregates_bars_with_volume_and_labels_unknown_segments(
    spark, facts
):
    tickers_df = make_df(
        spark, "dim_ticker", [{"ticker": "A", "market": "Stocks", "type": "CS"}] * 2
    )
    totals_df = build_turnover_cube(facts, tickers_df).filter(
        "type = 'ALL' AND month = 'ALL'"
    )
    assert collect_sorted(
        totals_df, "market", "bars", "tickers", "volume", "turnover"
    ) == [
        ("ALL", 4, 2, 510, 6180),
        ("stocks", 2, 1, 400, 5500),
        ("unknown", 2, 1, 110, 680),
    ]


def test_market_beta_with_one_volatile_and_one_flat_ticker(spark):
    rows = (
        series("MOVER", [1, 2] * 16)
        + series("FLAT", [5] * 32)
        + series("YOUNG", [1, 3], start="2026-01-01")
    )
    betas = collect_sorted(
        compute_market_beta(make_df(spark, "fact_daily_price", rows))
    )
    assert betas == [
        ("FLAT", 31, None, None),
        ("MOVER", 31, pytest.approx(2), pytest.approx(1)),
    ]


def test_load_audit_accounts_for_every_row(spark, tmp_path):
    loadable_bars = [bar("A", f"{THIRD} 21:00")] * 2 + [bar("B", f"{THIRD} 21:00")]
    other_bars = [
        bar("a", f"{SECOND} 21:00"),
        bar("a", f"{THIRD} 21:00"),
        bar(None, f"{FOURTH} 21:00"),
        bar("A", None),
    ]
    data_dir = write_data_dir(
        tmp_path,
        stg_prices=loadable_bars + other_bars,
        stg_tickers=[listing("A"), listing("B"), listing("B"), listing(None)],
        dim_ticker=[{"ticker": "A"}, {"ticker": "A"}, {}],
        dim_date=[{"date": SECOND}, {}],
    )
    assert collect_sorted(run_load_audit(spark, data_dir)) == [
        ("dim_date", 7, 1, 3, 1, 0, 2),
        ("dim_ticker", 4, 1, 1, 1, 0, 1),
        ("fact_daily_price", 7, 2, 1, 1, 1, 2),
    ]


def test_counts_each_integrity_violation(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        fact_daily_price=[fact("A", FIRST)] * 3 + [fact("a", SECOND)],
        dim_ticker=[{"ticker": "A"}, {"ticker": "A"}, {}],
        dim_date=[{"date": FIRST}, {"date": THIRD}, {"date": THIRD}],
    )
    assert collect_sorted(run_warehouse_integrity(spark, data_dir)) == [
        ("date_without_facts", str(THIRD), 2),
        ("null_key", "dim_ticker", 1),
        ("orphan_date", str(SECOND), 1),
        ("orphan_ticker", "a", 1),
        ("repeated_date", str(THIRD), 2),
        ("repeated_ticker", "A", 2),
        ("surplus_facts", "A", 2),
    ]
