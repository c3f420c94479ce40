"""Tests for query plan properties that jobs rely on at data volumes too large to test directly."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.catalog import discover_reports
from closebell.defaults import UTC
from closebell.functions.dates import SECONDS_PER_DAY
from closebell.operators import bars as bar_operators
from closebell.operators.bars import (
    TIEBREAK_COLUMNS,
    DAY_KEY,
    daily_bars,
    rejected_bars,
)
from closebell.operators.components import contract_edges, find_min_neighbours
from closebell.operators.keys import build_ticker_lookup
from closebell.operators.skew import salted_join
from closebell.plans.listings.issuers import build_ticker_edges
from closebell.plans.market.daily import top_movers
from closebell.plans.models.anomalies import score_bar_anomalies
from closebell.plans.series.averages import rolling_close_averages
from closebell.plans.series.changes import close_trend
from closebell.plans.series.extremes import max_drawdown, yearly_high_low
from closebell.plans.series.periods import (
    period_bars,
    period_to_date_measures,
    trend_kpi_rollup,
)
from closebell.plans.series.splits import split_adjusted_bars
from closebell.plans.warehouse.repair import find_duplicate_facts
from closebell.session import fork_session
from closebell.sources.lake import Lake
from closebell.sources.scratch import bucketed
from closebell.sources.tables import read_facts
from tests.builders import bar, day, document, make_df, collect_sorted


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def facts(spark, folders):
    return read_facts(spark, folders["sample"])


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large data by disabling auto-broadcast and targeting 8 KB partitions."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        "spark.sql.shuffle.partitions": "32",
    }
    return fork_session(spark, settings)


@pytest.fixture(scope="module")
def unaided(large):
    """Return a fork of the `large` session with AQE disabled, so the query itself must handle key skew."""
    return fork_session(large, {"spark.sql.adaptive.enabled": "false"})


def rows_per_task(df: DataFrame) -> list[int]:
    return [
        count
        for _, count in df.select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


def generate_bars(spark: SparkSession, count: int) -> DataFrame:
    """Generate synthetic bars, 250 days per ticker, with both staging and fact table columns."""
    timestamp = F.timestamp_seconds(F.col("id") % 250 * SECONDS_PER_DAY)
    time_columns = {
        "timestamp": timestamp,
        "loaded_at": timestamp,
        "date": F.to_date(timestamp),
    }
    value_columns = dict.fromkeys(TIEBREAK_COLUMNS, F.col("id") + 1.0)
    return spark.range(count).withColumns(
        {"ticker": F.expr("string(id div 250)")} | time_columns | value_columns
    )


def count_ticker_shuffle_partitions(plan: str) -> int:
    """Return the partition count of the plan's only shuffle by ticker."""
    (num_partitions,) = re.findall(
        r"Exchange hashpartitioning\(ticker#\d+, (\d+)\)", plan
    )
    return int(num_partitions)


@pytest.mark.parametrize("name", discover_reports())
def test_reports_avoid_cartesian_joins_and_row_wise_python_udfs(
    large, folders, plan_of, name
):
    plan = plan_of(discover_reports()[name](Lake.sandbox(large, folders["awkward"])))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    "measure",
    [
        close_trend,
        max_drawdown,
        yearly_high_low,
        period_bars,
        period_to_date_measures,
        trend_kpi_rollup,
    ],
)
def test_series_measures_partially_aggregate_first_and_shuffle_only_twice(
    facts, plan_of, measure
):
    *_, scan_stage = stages = plan_of(measure(facts)).split("Exchange")
    assert len(stages) == 3
    assert "partial_max" in scan_stage


def test_series_scan_uses_column_pruning_and_predicate_pushdown(facts, plan_of):
    plan = plan_of(rolling_close_averages(facts), "formatted")
    assert (
        "ReadSchema: struct<ticker:string,date:date,close:double,volume:double>" in plan
    )
    assert "GreaterThan(close,0.0)" in plan


def test_measures_of_bucketed_bars_need_no_shuffle(facts, plan_of):
    with bucketed(daily_bars(facts), 4, *DAY_KEY) as bars_df:
        for measure in (close_trend, rolling_close_averages, trend_kpi_rollup):
            assert "Exchange" not in plan_of(measure(bars_df))


@pytest.mark.parametrize("staged, stored", [(10**7, 1_000), (1_000, 10**8)])
def test_scoring_partition_count_scales_with_staged_and_stored_bars(
    spark, plan_of, staged, stored
):
    plan = plan_of(
        score_bar_anomalies(generate_bars(spark, staged), generate_bars(spark, stored))
    )
    assert (staged + stored) / count_ticker_shuffle_partitions(plan) <= 250_000
    assert "REPARTITION_BY_NUM" in plan


@pytest.mark.parametrize("count", [10**7, 10**8])
@pytest.mark.parametrize(
    "measure",
    [split_adjusted_bars, period_to_date_measures, yearly_high_low, top_movers],
)
def test_sort_partition_count_scales_with_bar_count(spark, plan_of, measure, count):
    plan = plan_of(measure(generate_bars(spark, count)))
    assert count / count_ticker_shuffle_partitions(plan) <= 250_000
    assert "REPARTITION_BY_NUM" in plan
    assert plan.partition("Exchange")[0].count("Sort [") <= 3


def test_top_movers_applies_partial_window_limit_before_shuffle(facts, plan_of):
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan_of(top_movers(facts)))


def test_aqe_splits_skewed_partition_when_ticker_lookup_is_not_broadcast(
    large, plan_of
):
    prices_df = large.range(0, 90_000, 1, 8).select(
        "id", F.expr("if(id % 3 = 0, 'HOT', string(id))").alias("ticker")
    )
    matched_df = prices_df.join(build_ticker_lookup(prices_df), "ticker", "left_semi")
    assert matched_df.toArrow().num_rows == 90_000
    assert "skew=true" in plan_of(matched_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(unaided, how):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(
        F.col("id") % 3 == 1, F.col("id") % 7
    )
    left_df = unaided.range(0, 3000, 1, 8).withColumn("key", join_key)
    right_df = unaided.range(10).selectExpr("nullif(id % 5, 4) as key", "-id as value")
    actual_df = salted_join(left_df, right_df, left_df.groupBy("key").count(), how)
    assert Counter(actual_df.collect()) == Counter(
        left_df.join(right_df, "key", how).collect()
    )


def test_rejected_bars_avoids_skew_on_hot_and_null_tickers(unaided):
    ticker_expr = "case id % 3 when 0 then 'HOT' when 1 then string(id) end as ticker"
    prices_df = unaided.range(0, 30_000, 1, 32).selectExpr(
        ticker_expr, "timestamp_seconds(id) as timestamp"
    )
    counts = rows_per_task(
        rejected_bars(prices_df, unaided.range(1, 2).selectExpr("string(id) as ticker"))
    )
    assert sum(counts) == 29_999 and max(counts) < 4_000


def test_rejected_bars_scans_staging_twice_and_filters_before_shuffle(large, plan_of):
    rows_read = large.sparkContext.accumulator(0)

    def count_and_build_row(ticker: str) -> tuple:
        rows_read.add(1)
        return ticker, 0

    source_rdd = large.sparkContext.parallelize("A" * 199 + "X", 2).map(
        count_and_build_row
    )
    prices_df = large.createDataFrame(source_rdd, "ticker string, timestamp long")
    rejected_df = rejected_bars(
        prices_df, build_ticker_lookup(make_df(large, "dim_ticker", [{"ticker": "A"}]))
    )
    pre_shuffle_plan = re.split(
        r"Exchange hashpartitioning\(ticker#\d+, _salt", plan_of(rejected_df)
    )[1]
    assert collect_sorted(rejected_df, "ticker") == ["X"]
    assert rows_read.value == 2 * 200
    assert re.search(r"Filter .*isnull\(timestamp", pre_shuffle_plan)


@pytest.mark.parametrize("bits", [1, 18])
def test_rejected_bars_keeps_nulls_and_duplicates_despite_bucket_collisions(
    spark, monkeypatch, bits
):
    monkeypatch.setattr(bar_operators, "_BUCKET_BITS", bits)
    tickers_df = build_ticker_lookup(
        make_df(
            spark, "dim_ticker", [{"ticker": ticker} for ticker in [*"AABCDEFGH", None]]
        )
    )
    timestamped_bars = [
        bar(ticker, "2025-01-06 21:00") for ticker in [*"ABCDEFGHaXX", "", None, None]
    ]
    prices_df = make_df(
        spark,
        "stg_prices",
        [*timestamped_bars, bar("A", None), bar("X", None), bar(None, None)],
    )
    assert Counter(
        collect_sorted(rejected_bars(prices_df, tickers_df), "reason", "ticker")
    ) == {
        ("null_ticker", None): 3,
        ("null_timestamp", "A"): 1,
        ("null_timestamp", "X"): 1,
        ("unknown_ticker", ""): 1,
        ("unknown_ticker", "X"): 2,
        ("unknown_ticker", "a"): 1,
    }
    assert rejected_bars(prices_df, tickers_df.limit(0)).count() == 17
    assert rejected_bars(prices_df.limit(0), tickers_df).isEmpty()


def test_find_duplicate_facts_avoids_skew_on_hot_key(unaided):
    ticker_expr = "if(id % 3 = 0, 'HOT', string(id)) as ticker"
    facts_df = unaided.range(0, 30_000, 1, 32).selectExpr(
        ticker_expr, "date '2025-01-06' as date"
    )
    duplicate_keys_df = (
        facts_df.groupBy(*DAY_KEY)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    counts = rows_per_task(find_duplicate_facts(facts_df, duplicate_keys_df))
    assert sum(counts) == 10_000 and max(counts) < 2_000


def test_build_ticker_edges_avoids_skew_on_large_issuer(unaided):
    id_exprs = (
        "if(id % 3 = 0, 'large', string(id div 6)) as cik",
        "'' as composite_figi",
        "'' as share_class_figi",
    )
    counts = rows_per_task(
        build_ticker_edges(
            unaided.range(30_000).selectExpr("string(id) as ticker", *id_exprs)
        )
    )
    assert sum(counts) == 30_000 and max(counts) < 2_000


@pytest.mark.parametrize("hub, spoke", ["ab", "ba"])
def test_contract_edges_avoids_skew_on_high_degree_node(unaided, hub, spoke):
    edges_df = unaided.range(1, 30_001, 1, 32).selectExpr(
        f"if(id % 3 = 0, 0, -id) as {hub}", f"id as {spoke}"
    )
    counts = rows_per_task(
        contract_edges(edges_df, find_min_neighbours(edges_df)).filter("a = b")
    )
    assert sum(counts) == 30_000 and max(counts) < 3_000


def test_staging_read_prunes_partitions_by_date(spark, lake_of, plan_of):
    lake = lake_of(stg_prices=[bar("A", "2025-01-06 21:00")])
    lake.stg_prices.append(
        make_df(
            spark,
            "stg_prices",
            [bar("A", "2025-01-07 21:00"), bar("A", "2025-01-08 21:00")],
        )
    )
    staged_df = lake.staged_on([day("2025-01-08")], UTC)
    assert re.findall(r"utc_date=([\d-]+)", " ".join(staged_df.inputFiles())) == [
        "2025-01-08"
    ]
    assert "GreaterThanOrEqual(timestamp," in plan_of(staged_df, "formatted")


def test_landing_file_contents_are_never_shuffled(large, tmp_path, plan_of):
    lake = Lake(large, str(tmp_path))
    lake.bar_landing.land(make_df(large, "bar_files", [document("day.json", [])]))
    for documents_df in lake.bar_landing.documents(), lake.bar_landing.documents_not_in(
        lake.loaded_files.read()
    ):
        exchange_inputs = re.findall(
            r"\) \w*Exchange\nInput .*", plan_of(documents_df, "formatted")
        )
        assert exchange_inputs and not re.search(
            "body|content", " ".join(exchange_inputs)
        )
