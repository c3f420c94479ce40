"""Test that approximate results stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from closebell.plans.market.comovement import run_approx_closest_peer
from closebell.plans.market.sketches import (
    QUANTILES,
    estimate_active_tickers,
    estimate_heavy_hitters,
    run_approx_active_tickers,
    run_approx_heavy_tickers,
    run_approx_volume_quantiles,
)
from tests.builders import collect_sorted, series, write_data_dir
from tests.comparison import read_shared_relation

parametrize_folders = pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])


@parametrize_folders
def test_active_tickers(spark, folders, folder):
    traded_df = read_shared_relation("fact_daily_price", folders[folder]).query(
        "volume > 0"
    )
    estimates = collect_sorted(run_approx_active_tickers(spark, folders[folder]))
    assert [trade_date for trade_date, *_ in estimates] == sorted(
        set(traded_df.date.dt.date)
    )
    for trade_date, *counts in estimates:
        age_days = (np.datetime64(trade_date) - traded_df.date).dt.days
        exact_counts = [
            traded_df.ticker[age_days.between(0, days - 1)].nunique()
            for days in (1, 7, 30)
        ]
        assert counts == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_active_tickers_above_sketch_exact_count_threshold(spark):
    date_expr = "date_add(DATE '2025-01-01', int(id % 2)) AS date"
    facts_df = spark.range(200_000).selectExpr(
        "string(id) AS ticker", date_expr, "1.0 AS volume"
    )
    _, (_, *counts) = collect_sorted(estimate_active_tickers(facts_df))
    assert counts == pytest.approx([100_000, 200_000, 200_000], rel=0.05)


@parametrize_folders
def test_volume_quantiles(spark, folders, folder):
    bars_df = read_shared_relation("daily_bars", folders[folder]).query("volume >= 0")
    period_volumes = dict(
        list(bars_df.volume.groupby(bars_df.date.dt.strftime("%Y-%m")))
    )
    if period_volumes:
        period_volumes["all"] = bars_df.volume
    estimates = collect_sorted(run_approx_volume_quantiles(spark, folders[folder]))
    assert {period: count for period, count, *_ in estimates} == {
        period: len(v) for period, v in period_volumes.items()
    }
    for period, _, *quantiles in estimates:
        for probability, estimate in zip(QUANTILES.values(), quantiles, strict=True):
            assert (period_volumes[period] == estimate).any()
            assert (
                (period_volumes[period] < estimate).mean() - 0.002
                <= probability
                <= (period_volumes[period] <= estimate).mean() + 0.002
            )


@parametrize_folders
def test_heavy_hitters(spark, folders, folder):
    staged_df = read_shared_relation("stg_prices", folders[folder]).dropna(
        subset="ticker"
    )
    estimates = {
        (load_date, ticker): counts
        for load_date, ticker, *counts in collect_sorted(
            run_approx_heavy_tickers(spark, folders[folder])
        )
    }
    for load_date, tickers in staged_df.ticker.groupby(staged_df.loaded_at.dt.date):
        for ticker, row_count in tickers.value_counts().items():
            if reported_counts := estimates.pop((load_date, ticker), None):
                assert row_count >= 0.01 * len(tickers)
                assert reported_counts == [
                    len(tickers),
                    pytest.approx(row_count, abs=0.005 * len(tickers)),
                ]
            else:
                assert row_count < 0.02 * len(tickers)
    assert not estimates


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    ticker_expr = "CASE WHEN id % 50 = 0 THEN 'FLOOD' WHEN id % 102 = 1 THEN 'BUSY' ELSE string(id) END AS ticker"
    prices_df = spark.range(200_000).selectExpr(
        ticker_expr, "timestamp_seconds(0) AS loaded_at"
    )
    estimates = collect_sorted(
        estimate_heavy_hitters(prices_df), "ticker", "estimated_rows"
    )
    assert estimates == [("FLOOD", pytest.approx(4_000, abs=1_000))]


@parametrize_folders
def test_closest_peer(spark, folders, folder):
    returns_df = (
        read_shared_relation("bar_series", folders[folder])
        .dropna(subset="daily_return")
        .query("daily_return != 0")
    )
    vectors = returns_df.pivot(
        index="ticker", columns="date", values="daily_return"
    ).fillna(0)
    unit_vectors = vectors.to_numpy(float) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    cosine_similarities = pd.DataFrame(
        unit_vectors @ unit_vectors.T, vectors.index, vectors.index
    )
    peers = collect_sorted(run_approx_closest_peer(spark, folders[folder]))
    assert [ticker for ticker, _, _ in peers] == sorted(vectors.index)
    is_close = []
    for ticker, peer, similarity in peers:
        assert peer != ticker
        assert similarity == (
            peer
            if peer is None
            else pytest.approx(cosine_similarities[ticker][peer], abs=1e-6)
        )
        if (max_similarity := cosine_similarities[ticker].drop(ticker).max()) >= 0.8:
            is_close.append(similarity == pytest.approx(max_similarity, abs=0.02))
    assert sum(is_close) >= int(0.9 * len(is_close))


def test_closest_peer_has_90_percent_recall_near_similarity_threshold(spark, tmp_path):
    base_returns, noise = np.random.default_rng(5).standard_normal((2, 300, 60)) / 100
    daily_returns = np.vstack([base_returns, 0.82 * base_returns + 0.57 * noise])
    facts = [
        row
        for n, returns in enumerate(daily_returns)
        for row in series(f"{n:03d}", np.cumprod([100, *1 + returns]))
    ]
    unit_vectors = daily_returns / np.linalg.norm(daily_returns, axis=1, keepdims=True)
    max_similarity = (unit_vectors @ unit_vectors.T - np.eye(len(unit_vectors))).max(
        axis=1
    )
    peers = collect_sorted(
        run_approx_closest_peer(spark, write_data_dir(tmp_path, fact_daily_price=facts))
    )
    is_close = (
        np.array([similarity for _, _, similarity in peers]) >= max_similarity - 0.02
    )
    assert (
        np.sum(max_similarity >= 0.8) > 300
        and is_close[max_similarity >= 0.8].mean() >= 0.9
    )
