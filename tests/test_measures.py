"""Tests for measures on small, hand-computed series and for the tables that materialize them."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from closebell.plans.dashboard import CHARTS, refresh_charts
from closebell.plans.quality.days import find_stale_price_runs
from closebell.plans.quality.star import find_missing_bar_gaps
from closebell.plans.series import average_refresh
from closebell.plans.series.average_refresh import (
    AVERAGES,
    averages_table,
    refresh_averages,
    store_averages,
)
from closebell.plans.series.averages import (
    compute_exponential_averages,
    rolling_close_averages,
)
from closebell.plans.series.board import refresh_dashboard
from closebell.plans.series.extremes import max_drawdown, yearly_high_low
from closebell.plans.series.periods import period_to_date_measures
from closebell.plans.series.splits import split_adjusted_bars
from closebell.plans.series.trends import find_trend_swings
from closebell.session import fork_session
from closebell.sources.lake import Lake
from tests.builders import bar, day, fact, make_df, collect_sorted, series
from tests.comparison import assert_same_rows


@pytest.fixture
def facts(spark):
    return lambda rows: make_df(spark, "fact_daily_price", rows)


def january_date(day_of_month: int):
    return day(f"2025-01-{day_of_month:02d}")


def test_extreme_close_does_not_affect_averages_outside_its_window(facts):
    averages_df = rolling_close_averages(facts(series("A", [1e300, *[0.5] * 30])))
    assert collect_sorted(averages_df, "date", "avg_7", "avg_30")[-1] == (
        january_date(31),
        0.5,
        0.5,
    )


def test_exponential_averages_reset_per_ticker(facts):
    averages_df = compute_exponential_averages(
        facts(series("A", [8, 16, 2]) + series("B", [100]))
    )
    assert [
        average
        for *_, average in collect_sorted(averages_df, "ticker", "date", "ema_7")
    ] == [8, 10, 8, 100]


def test_52_week_lookback_is_exactly_364_days(facts):
    closes = [
        fact("A", "2024-01-02", 9.0),
        fact("A", "2024-12-31", 5.0),
        fact("A", "2025-01-01", 6.0),
    ]
    highs = [
        rest
        for _, *rest in collect_sorted(
            yearly_high_low(facts(closes)), "date", "high_52w", "new_high"
        )
    ]
    assert highs == [[9, False], [9, False], [6, True]]


def test_year_ago_close_handles_leap_day(facts):
    closes = {
        "2023-02-28": 1.0,
        "2023-03-01": 2.0,
        "2024-02-28": 3.0,
        "2024-02-29": 4.0,
        "2025-02-28": 5.0,
    }
    measures_df = period_to_date_measures(
        facts([fact("A", date, close) for date, close in closes.items()])
    )
    assert collect_sorted(measures_df, "close", "year_ago_close") == [
        (1, None),
        (2, None),
        (3, 1),
        (4, 1),
        (5, 3),
    ]


def test_drawdown_breaks_ties_by_earliest_peak_and_trough(facts):
    drawdowns = collect_sorted(
        max_drawdown(facts(series("A", [8, 8, 4, 8, 4]) + series("RISING", [1, 2])))
    )
    assert drawdowns == [
        ("A", 50, january_date(1), january_date(3), january_date(4)),
        ("RISING", 0, None, None, None),
    ]


def test_swings_alternate_and_exclude_unconfirmed_last_swing(facts):
    swings = collect_sorted(
        find_trend_swings(facts(series("A", [90, 100, 91, 90, 80, 87, 89, 85])))
    )
    assert swings == [
        ("A", january_date(2), 100, "peak", january_date(4)),
        ("A", january_date(5), 80, "trough", january_date(7)),
    ]


def with_constant_turnover(rows: list[dict]) -> list[dict]:
    return [row | {"volume": 4_000 / row["close"]} for row in rows]


def test_detects_round_ratio_splits_including_on_latest_bar(facts):
    ratios = [1 / 15, 1.5, 6, 7, 9, 50]
    history = [
        row
        for ratio in ratios
        for later_bars in (0, 3)
        for row in series(
            f"{ratio} {later_bars}", [100, 101, 100] + [101 / ratio] * (1 + later_bars)
        )
    ]
    splits_df = split_adjusted_bars(facts(with_constant_turnover(history))).dropna(
        subset="split_ratio"
    )
    assert collect_sorted(splits_df, "split_ratio") == pytest.approx(sorted(ratios * 2))


def test_level_shifts_are_not_adjusted_and_round_ratio_without_volume_change_is_only_suspected(
    facts,
):
    level_shifts = with_constant_turnover(
        series("FALL", [100] * 3 + [73] * 3) + series("RISE", [100] * 3 + [135] * 3)
    )
    adjusted_df = split_adjusted_bars(
        facts(level_shifts + series("HALVED", [100] * 3 + [50] * 3))
    )
    assert set(collect_sorted(adjusted_df, "factor")) == {1}
    assert collect_sorted(
        adjusted_df.dropna(subset="suspected_ratio"), "ticker", "suspected_ratio"
    ) == [("HALVED", 2)]


def test_earlier_bars_are_adjusted_for_splits_but_not_for_price_spikes(facts):
    history = with_constant_turnover(
        series("SPLIT", [40, 40, 20, 20, 200, 200])
        + series("SPIKE", [40, 40, 20, 40, 40])
    )
    adjusted_df = split_adjusted_bars(facts(history))
    split_df, spike_df = (
        adjusted_df.filter(adjusted_df.ticker == ticker)
        for ticker in ("SPLIT", "SPIKE")
    )
    assert collect_sorted(split_df, "close") == pytest.approx([200] * 6)
    assert collect_sorted(split_df, "volume") == pytest.approx([20] * 6)
    assert collect_sorted(
        split_df.dropna(subset="split_ratio"), "date", "split_ratio"
    ) == [(january_date(3), 2), (january_date(5), 0.1)]
    assert collect_sorted(spike_df, "factor") == [1] * 5


def test_stale_price_runs_require_min_bars(facts):
    runs_df = find_stale_price_runs(facts(series("A", [1, 1, 2, 2, 2])), min_bars=3)
    assert collect_sorted(runs_df) == [
        ("A", january_date(3), january_date(5), 2, 3, 3, True)
    ]


def test_weekend_fact_bounds_gap_only_at_start_or_end_of_ticker_history(spark, facts):
    calendar_df = make_df(
        spark, "dim_date", [{"date": january_date(n)} for n in (2, 3, 6, 7)]
    )
    fact_rows = [fact("A", january_date(n)) for n in (2, 4, 7)] + [
        fact("B", january_date(n)) for n in (4, 7)
    ]
    gaps = collect_sorted(find_missing_bar_gaps(facts(fact_rows), calendar_df))
    assert gaps == [
        ("A", january_date(3), january_date(6), 2),
        ("B", january_date(6), january_date(6), 1),
    ]


def test_incremental_refresh_matches_full_recomputation(lake_of, facts):
    rng = Random(23)
    history = series("A", [rng.randint(1, 99) for _ in range(130)])
    new_facts = [history[40], history[-1]]
    staged_bars = [bar("A", f"{row['date']} 21:00", row["close"]) for row in new_facts]
    ignored_bars = [
        bar("A", f"{history[5]['date']} 21:00", 500.0),
        bar("NO HISTORY", "2025-01-01 21:00"),
    ]
    lake = lake_of(
        fact_daily_price=[row for row in history if row not in new_facts],
        stg_prices=staged_bars + ignored_bars,
    )

    store_averages(lake)
    assert refresh_averages(lake).count() == 31
    assert refresh_averages(lake).count() == 0
    recomputed_df = rolling_close_averages(facts(history)).select(*AVERAGES.names)
    assert_same_rows(averages_table(lake).read().toArrow(), recomputed_df.toArrow())


def test_large_refresh_shuffles_once_for_averages_and_once_for_merge(
    spark, lake_of, monkeypatch
):
    seed = lake_of(
        fact_daily_price=series("A", [2] * 40),
        stg_prices=[bar("A", "2025-02-10 21:00", 32.0)],
    ).seed
    lake = Lake.sandbox(
        fork_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), seed
    )
    store_averages(lake)
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(average_refresh, "_FEW_TICKERS", 0)
    assert collect_sorted(refresh_averages(lake), "avg_30") == [3]
    assert [plan.count("Exchange") for plan in plans[1:]] == [1, 1]


@pytest.mark.parametrize("few_tickers", [0, 100])
def test_refresh_of_edge_case_and_sparse_series_matches_full_recomputation(
    lake_of, facts, monkeypatch, few_tickers
):
    monkeypatch.setattr(average_refresh, "_FEW_TICKERS", few_tickers)
    closes = list(range(1, 201))
    history = [
        *series("A", closes) * 2,
        *series("IDLE", closes),
        *series(None, closes),
        *series("", [4]),
    ]
    # The recent months are one bar short of a full window for this ticker's late-arriving bar.
    history += (
        series("LATE", [500])
        + series("LATE", closes[:28], "2025-06-22")
        + series("LATE", [7] * 5, "2025-07-21")
    )
    new_facts = [fact(ticker, "2025-07-20", 8.0) for ticker in ("A", "", "LATE")]
    staged_bars = [
        bar(ticker, "2025-07-20 21:00", 8.0)
        for ticker in ("A", "A", "", "LATE", "NO HISTORY", None)
    ]
    lake = lake_of(
        fact_daily_price=history,
        stg_prices=[*staged_bars, bar("A", None), bar("IDLE", "2025-07-20", None)],
    )

    store_averages(lake)
    assert collect_sorted(refresh_averages(lake), "ticker") == ["", "A", *["LATE"] * 6]
    recomputed_df = rolling_close_averages(facts(history + new_facts)).select(
        *AVERAGES.names
    )
    assert collect_sorted(averages_table(lake).read()) == collect_sorted(recomputed_df)


def test_refresh_reads_old_partitions_only_when_a_ticker_needs_them(spark, lake_of):
    lake = lake_of(fact_daily_price=series("A", [2] * 300) + series("THIN", [4]))
    store_averages(lake)
    lake.stg_prices.append(
        make_df(spark, "stg_prices", [bar("THIN", "2025-11-03 21:00", 8.0)])
    )
    assert collect_sorted(refresh_averages(lake), "ticker", "avg_30") == [("THIN", 6)]

    # Corrupt the earliest monthly partitions so that any read of them fails.
    for file in Path(averages_table(lake).path).glob(
        "*/month=2025-0[1-6]-01/*.parquet"
    ):
        file.write_bytes(b"unreadable")
    lake.stg_prices.append(
        make_df(spark, "stg_prices", [bar("A", "2025-11-04 21:00", 32.0)])
    )
    assert collect_sorted(refresh_averages(lake), "ticker", "avg_30") == [("A", 3)]


def test_refresh_overwrites_dashboard_table(lake_of, facts):
    lake = lake_of(fact_daily_price=series("A", [1, 2]))
    schema = refresh_dashboard(lake).read().schema
    lake.facts.append(facts([fact("A", january_date(3), 3.0)]))
    refresh_dashboard(lake)
    assert collect_sorted(
        lake.table("dashboard_board", schema).read(), "close", "pct_change", "type"
    ) == [(3, 50, "unknown")]


def test_chart_tables_match_their_measures(spark, folders):
    lake = Lake.sandbox(spark, folders["awkward"])
    for name, chart_table in refresh_charts(lake).items():
        assert_same_rows(
            chart_table.read().toArrow(), CHARTS[name](lake.facts.read()).toArrow()
        )
