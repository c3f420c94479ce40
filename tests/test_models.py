"""Tests that models beat naive baselines on holdout data, avoid target leakage and are deterministic."""

from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.defaults import TRAINING_CUTOFF
from closebell.plans.models.anomalies import score_bar_anomalies, run_bar_anomaly_scores
from closebell.plans.models.clusters import (
    FEATURE_COLUMNS,
    run_ticker_behaviour_clusters,
    cluster_tickers,
)
from closebell.plans.models.forecasts import close_direction_model, volume_forecast
from closebell.plans.models.security_types import (
    run_ticker_type_prediction,
    predict_ticker_types,
)
from closebell.sources.tables import read_facts
from tests.builders import bar, make_df, listing, collect_sorted, series
from tests.comparison import read_shared_relation

parametrize_folders = pytest.mark.parametrize("folder", ["sample", "awkward", "empty"])
CUTOFF = np.datetime64(TRAINING_CUTOFF)


def to_sorted_pandas(df, *keys: str):
    return (
        df.toArrow()
        .to_pandas(date_as_object=False)
        .sort_values(list(keys), ignore_index=True)
    )


@parametrize_folders
def test_volume_forecast_beats_last_value_baseline(spark, folders, folder):
    bars = (
        read_shared_relation("daily_bars", folders[folder])
        .query("volume > 0")
        .sort_values(["ticker", "date"])
    )
    bars["prior_volume"] = bars.groupby("ticker").volume.shift()
    holdout = bars[(bars.date >= CUTOFF) & bars.prior_volume.notna()]
    scored = to_sorted_pandas(
        volume_forecast(read_facts(spark, folders[folder])), "ticker", "date"
    )

    columns = ["ticker", "date", "volume", "prior_volume"]
    assert scored[columns].values.tolist() == holdout[columns].values.tolist()
    assert np.isfinite(np.log(scored.forecast)).all()
    if folder == "sample":
        errors, baseline_errors = (
            np.log(prediction / scored.volume)
            for prediction in (scored.forecast, scored.prior_volume)
        )
        assert np.linalg.norm(errors) <= 0.95 * np.linalg.norm(baseline_errors)


@parametrize_folders
def test_direction_model_beats_base_rate_baseline(spark, folders, folder):
    bars = (
        read_shared_relation("bar_series", folders[folder])
        .query("bar_number > 1")
        .sort_values(["ticker", "date"])
    )
    bars["went_up"] = bars.close > bars.prior_close
    scored = to_sorted_pandas(
        close_direction_model(read_facts(spark, folders[folder])), "ticker", "date"
    )

    columns = ["ticker", "date", "went_up"]
    assert (
        scored[columns].values.tolist()
        == bars[bars.date >= CUTOFF][columns].values.tolist()
    )
    assert scored.probability.between(0, 1).all()
    if folder == "sample":
        base_rate = bars[bars.date < CUTOFF].went_up.mean()
        assert np.mean((scored.probability - scored.went_up) ** 2) < np.mean(
            (base_rate - scored.went_up) ** 2
        )


@pytest.mark.parametrize("model", [volume_forecast, close_direction_model])
def test_predictions_have_no_lookahead_and_are_independent_of_partitioning(
    spark, folders, model
):
    facts_df = read_facts(spark, folders["sample"])
    change_date = TRAINING_CUTOFF + timedelta(days=14)
    factor = F.when(F.col("date") >= change_date, 4).otherwise(1)
    modified_df = facts_df.withColumns(
        {name: F.col(name) * factor for name in ("close", "volume")}
    ).repartition(5)
    before_df, after_df = (
        model(df).where(F.col("date") <= change_date) for df in (facts_df, modified_df)
    )
    prediction_col = before_df.columns[-1]
    assert collect_sorted(
        before_df, "ticker", "date", prediction_col
    ) == collect_sorted(after_df, "ticker", "date", prediction_col)


@pytest.mark.parametrize("start", ["2025-06-28", "2025-06-30"])
@pytest.mark.parametrize("model", [volume_forecast, close_direction_model])
def test_models_handle_little_or_no_training_data(spark, model, start):
    fact_rows = [
        row | {"volume": 10.0 * row["close"]}
        for row in series("A", [1, 2, 1, 3, 2], start)
    ]
    predictions = [
        row[-1]
        for row in collect_sorted(model(make_df(spark, "fact_daily_price", fact_rows)))
    ]
    assert predictions and np.isfinite(predictions).all()


@parametrize_folders
def test_clusters_are_compact_around_centroids(spark, folders, folder):
    bars = read_shared_relation("bar_series", folders[folder])
    features = (
        np.log(bars.close),
        np.log1p(bars.volume.fillna(0).clip(0)),
        np.log(bars.close / bars.prior_close).abs(),
    )
    by_ticker = bars.assign(
        **dict(zip(FEATURE_COLUMNS, features, strict=True))
    ).groupby("ticker")
    expected = by_ticker[list(FEATURE_COLUMNS)].mean()[by_ticker.size() >= 30]
    actual = to_sorted_pandas(
        run_ticker_behaviour_clusters(spark, folders[folder]), "ticker"
    ).set_index("ticker")

    assert actual.index.tolist() == expected.index.tolist()
    assert np.allclose(actual[list(FEATURE_COLUMNS)], expected, rtol=1e-9)
    if folder == "sample":
        scaled = (expected - expected.mean()) / expected.std(ddof=0)
        centroids = scaled.groupby(actual.cluster).mean()
        squared_distances = ((scaled.values[:, None] - centroids.values) ** 2).sum(
            axis=2
        )
        assert centroids.index.tolist() == [0, 1, 2, 3, 4]
        assert np.mean(squared_distances.argmin(axis=1) == actual.cluster) >= 0.95
        assert (
            squared_distances[np.arange(len(actual)), actual.cluster].sum()
            <= 0.6 * (scaled.values**2).sum()
        )


def test_clusters_are_independent_of_partitioning(spark, folders):
    facts_df = read_facts(spark, folders["sample"])
    original_df, repartitioned_df = (
        cluster_tickers(df) for df in (facts_df, facts_df.repartition(5))
    )
    assert collect_sorted(original_df, "ticker", "cluster") == collect_sorted(
        repartitioned_df, "ticker", "cluster"
    )


def test_tickers_with_identical_features_share_one_cluster(spark):
    facts_df = make_df(
        spark, "fact_daily_price", series("A", [0.1] * 30) + series("B", [0.1] * 31)
    )
    assert collect_sorted(cluster_tickers(facts_df), "cluster") == [0, 0]


@parametrize_folders
def test_type_prediction_beats_majority_class_baseline(spark, folders, folder):
    listings = read_shared_relation("latest_listings", folders[folder]).sort_values(
        "ticker"
    )
    predictions = to_sorted_pandas(
        run_ticker_type_prediction(spark, folders[folder]), "ticker"
    )
    labelled = predictions.dropna(subset="known_type")

    assert predictions.ticker.tolist() == listings.ticker.tolist()
    assert predictions.known_type.tolist() == [
        (raw_type or "").lower().strip(" ") or None for raw_type in listings.type
    ]
    assert set(predictions.predicted_type) <= set(labelled.known_type)
    if folder == "sample":
        baseline_accuracy = labelled.known_type.value_counts(normalize=True).max()
        assert (
            np.mean(labelled.predicted_type == labelled.known_type)
            >= baseline_accuracy + 0.1
        )


def test_ticker_label_does_not_leak_into_its_prediction(spark):
    other_listings = [listing(f"F{n}", name="Bond Fund", type="ETF") for n in range(6)]
    other_listings += [listing(f"C{n}", name="Mining Corp") for n in range(6)]
    for own_type in (None, "CS", "ETF", "UNHEARD"):
        listings_df = make_df(
            spark,
            "stg_tickers",
            [listing("OWN", name="Unique Fund", type=own_type), *other_listings],
        )
        assert collect_sorted(
            predict_ticker_types(listings_df).where("ticker = 'OWN'"), "predicted_type"
        ) == ["etf"]


def test_classifies_injected_anomalies_without_flagging_following_days(spark):
    rng = Random(19)
    cases = {
        "QUIET": ([{}, {}, {}], "normal"),
        "SPIKE": ([{}, {"close": 700.0}, {}], "bad_price"),
        "WICK": ([{}, {"high": 700.0}, {}], "bad_price"),
        "SPLIT": ([{}, {"close": 50.0}, {"close": 50.5}], "likely_split"),
        "REVERSE": ([{}, {"close": 1_000.0}, {"close": 990.0}], "likely_split"),
        "NEGATIVE": ([{}, {"close": -100.0}, {}], "invalid_price"),
        "FLOOD": ([{}, {"volume": 1e9}, {}], "odd_volume"),
        "UNCOUNTED": ([{}, {"volume": None}, {}], "invalid_volume"),
    }
    fact_rows = [
        row
        for ticker in cases
        for row in series(ticker, [rng.gauss(100, 1) for _ in range(58)])
    ]
    prices = [bar("UNSEEN", "2025-03-01 21:00")]
    expected = [("UNSEEN", "no_history")]
    for ticker, (daily_overrides, finding) in cases.items():
        prices += [
            bar(ticker, f"2025-03-0{n + 1} 21:00", **{"close": 100.0} | overrides)
            for n, overrides in enumerate(daily_overrides)
        ]
        expected += [(ticker, "normal"), (ticker, finding), (ticker, "normal")]

    scored_df = score_bar_anomalies(
        make_df(spark, "stg_prices", prices),
        make_df(spark, "fact_daily_price", fact_rows),
    )
    actual = [
        (ticker, finding)
        for ticker, _, finding in collect_sorted(
            scored_df, "ticker", "timestamp", "finding"
        )
    ]
    assert actual == sorted(expected, key=lambda row: row[0])


def test_bad_price_does_not_mask_subsequent_bad_price(spark):
    closes = {
        "APART": [100, 10_000, 100, 10_000],
        "TWICE": [100, 10_000, 10_000, 100, 100],
        "SPLIT": [100] + [25] * 8,
    }
    facts_df = make_df(
        spark,
        "fact_daily_price",
        [row for ticker in closes for row in series(ticker, [100, 101] * 20)],
    )
    prices = [
        bar(t, f"2025-03-0{n + 1} 21:00", float(close))
        for t in closes
        for n, close in enumerate(closes[t])
    ]
    flagged_df = score_bar_anomalies(
        make_df(spark, "stg_prices", prices), facts_df
    ).where("finding != 'normal'")
    assert collect_sorted(flagged_df, "ticker", "close", "finding") == [
        *[("APART", 10_000, "bad_price")] * 2,
        ("SPLIT", 25, "likely_split"),
        *[("TWICE", 10_000, "bad_price")] * 2,
    ]


@parametrize_folders
def test_every_staged_bar_is_scored_once_and_few_sample_bars_are_flagged(
    spark, folders, folder
):
    scored = to_sorted_pandas(
        run_bar_anomaly_scores(spark, folders[folder]), "ticker", "timestamp"
    )
    bars = read_shared_relation("latest_deliveries", folders[folder]).sort_values(
        ["ticker", "timestamp"]
    )
    assert (
        scored[["ticker", "timestamp"]].values.tolist()
        == bars[["ticker", "timestamp"]].values.tolist()
    )
    assert np.isfinite(scored.score.dropna()).all()
    if folder == "sample":
        assert 0.95 < np.mean(scored.finding == "normal") < 1
