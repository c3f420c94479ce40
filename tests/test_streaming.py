"""Tests that streams match their equivalent SQL regardless of batch size, arrival order and restarts."""

import time
from functools import partial
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from closebell.catalog import equivalent_sql, discover_jobs
from closebell.sources.lake import Lake
from closebell.streaming import bars, files, runner
from closebell.streaming.runner import TriggerConfig
from tests.builders import (
    make_arrow_table,
    utc_timestamp,
    bar,
    document,
    make_df,
    list_names,
    record,
    collect_sorted,
)
from tests.comparison import assert_same_rows, run_sql

STAGED_STREAMS = {
    "stream_fact_load": (bars.stream_facts, bars.live_facts_table),
    "stream_market_totals": (bars.stream_market_totals, bars.market_totals_table),
    "stream_ticker_board": (bars.stream_ticker_board, bars.ticker_board_table),
    "stream_trading_spells": (bars.stream_trading_spells, bars.trading_spells_table),
}


@pytest.fixture
def lake(spark, folders, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), seed=folders["awkward"])


def split_into_random_batches(
    lake: Lake, table_name: str, num_batches: int
) -> list[list[dict]]:
    rows = pq.read_table(f"{lake.seed}/{table_name}.parquet").to_pylist()
    Random(2).shuffle(rows)
    return [rows[offset::num_batches] for offset in range(num_batches)]


def assert_matches_job_result(job: str, lake: Lake, actual_df) -> None:
    expected = run_sql(equivalent_sql(discover_jobs()[job]), lake.seed)
    assert_same_rows(actual_df.select(*expected.column_names).toArrow(), expected)


@pytest.mark.parametrize("job", STAGED_STREAMS)
def test_staged_bar_stream_matches_sql_across_micro_batches_and_restart(
    lake, tmp_path, stop_at, job
):
    stream, get_table = STAGED_STREAMS[job]
    staging_dir = tmp_path / "staged"
    staging_dir.mkdir()
    start_stream = partial(
        stream, lake, str(staging_dir), pace=TriggerConfig(max_files=1)
    )
    first_batch, *later_batches = (
        make_arrow_table("stg_prices", rows)
        for rows in split_into_random_batches(lake, "stg_prices", 3)
    )

    pq.write_table(first_batch, staging_dir / "first.parquet")
    start_stream().awaitTermination()
    for index, batch in enumerate(later_batches):
        pq.write_table(batch, staging_dir / f"later-{index}.parquet")
    with stop_at(Path(get_table(lake).path).name):
        start_stream().awaitTermination()
    start_stream().awaitTermination()

    assert_matches_job_result(
        job, lake, get_table(lake).read().withColumnRenamed("timestamp", "as_of")
    )
    if job == "stream_fact_load":
        reject_condition = "timestamp IS NULL OR NOT coalesce(ticker IN (SELECT ticker FROM dim_ticker), false)"
        expected_rejects = run_sql(
            f"FROM stg_prices WHERE {reject_condition}", lake.seed
        )
        assert_same_rows(
            bars.live_rejects_table(lake).read().drop("reason").toArrow(),
            expected_rejects,
        )


def test_bar_file_stream_matches_sql_across_micro_batches_and_restart(
    spark, lake, stop_at
):
    first_batch, second_batch = split_into_random_batches(lake, "bar_files", 2)
    lake.bar_landing.land(make_df(spark, "bar_files", first_batch))
    files.stream_bar_files(lake).awaitTermination()
    lake.bar_landing.land(make_df(spark, "bar_files", second_batch))
    with stop_at("current_bars"):
        files.stream_bar_files(lake, TriggerConfig(max_files=15)).awaitTermination()
    files.stream_bar_files(lake, TriggerConfig(max_files=15)).awaitTermination()

    assert_matches_job_result(
        "stream_bar_file_load", lake, files.current_bars_table(lake).read()
    )
    processed_files = list_names(lake.bar_landing.archive) + list_names(
        lake.bar_landing.quarantine
    )
    assert len(processed_files) == sum(
        file["file_name"].endswith(".json") for file in first_batch + second_batch
    )


def test_files_with_special_character_names_stream_once_with_names_preserved(
    spark, lake
):
    names = sorted(
        [
            ".hidden.json",
            "_first.json",
            "a b+:c%3A@1@.json",
            "[*]{a,b}?\\.json",
            "plain.json",
            "ünï.json",
        ]
    )
    landing, streamed_names = lake.bar_landing, []
    landing.land(make_df(spark, "bar_files", [document(name, []) for name in names]))

    def collect_names(batch_df, _) -> None:
        streamed_names.extend(
            collect_sorted(landing.documents_of(batch_df), "file_name")
        )

    landing.claim()
    runner.start(
        lake,
        "names",
        landing.stream(runner.create_file_stream_reader(spark, TriggerConfig())),
        collect_names,
        TriggerConfig(),
    ).awaitTermination()
    assert streamed_names == names


def test_batch_replay_after_archiving_loses_no_data(spark, lake):
    (documents,) = split_into_random_batches(lake, "bar_files", 1)
    lake.bar_landing.land(make_df(spark, "bar_files", documents))
    files.stream_bar_files(lake).awaitTermination()
    for commit_file in Path(
        lake.root, "checkpoints", "landed_bars", "commits"
    ).iterdir():
        commit_file.unlink()
    files.stream_bar_files(lake).awaitTermination()
    assert_matches_job_result(
        "stream_bar_file_load", lake, files.current_bars_table(lake).read()
    )


def test_ticker_file_stream_matches_sql_across_micro_batches_and_restart(
    spark, lake, stop_at
):
    first_batch, second_batch = split_into_random_batches(lake, "ticker_files", 2)
    lake.ticker_landing.land(make_df(spark, "ticker_files", first_batch))
    files.stream_ticker_files(lake).awaitTermination()
    lake.ticker_landing.land(make_df(spark, "ticker_files", second_batch))
    with stop_at("current_listings"):
        files.stream_ticker_files(lake, TriggerConfig(max_files=15)).awaitTermination()
    files.stream_ticker_files(lake, TriggerConfig(max_files=15)).awaitTermination()

    assert_matches_job_result(
        "stream_ticker_upsert", lake, files.current_ticker_dimension(lake)
    )
    assert list_names(lake.ticker_landing.quarantine)


def test_late_bar_merges_two_sessions_at_exact_gap_boundary(spark, lake_of):
    lake, sessions_per_run = lake_of(), []
    for timestamps in (["2025-01-01", "2025-01-11"], ["2025-01-06"]):
        lake.stg_prices.append(
            make_df(
                spark, "stg_prices", [bar("A", timestamp) for timestamp in timestamps]
            )
        )
        bars.stream_trading_spells(lake, lake.stg_prices).awaitTermination()
        sessions_per_run.append(
            collect_sorted(
                bars.trading_spells_table(lake).read(), "first_bar", "deliveries"
            )
        )
    assert sessions_per_run == [
        [(utc_timestamp("2025-01-01"), 1), (utc_timestamp("2025-01-11"), 1)],
        [(utc_timestamp("2025-01-01"), 3)],
    ]


def test_staging_stream_reads_seed_and_ignores_uncommitted_writes(
    spark, lake_of, stop_at
):
    lake = lake_of(stg_prices=[bar("SEEDED", "2025-01-01")])
    new_bars_df = make_df(spark, "stg_prices", [bar("A", "2025-01-01")])
    with stop_at("stg_prices"):
        lake.stg_prices.append(new_bars_df)
    lake.stg_prices.append(new_bars_df)
    bars.stream_trading_spells(lake, lake.stg_prices).awaitTermination()
    for commit_file in Path(
        lake.root, "checkpoints", "trading_spells", "commits"
    ).iterdir():
        commit_file.unlink()
    bars.stream_trading_spells(lake, lake.stg_prices).awaitTermination()
    assert collect_sorted(
        bars.trading_spells_table(lake).read(), "ticker", "deliveries"
    ) == [("A", 1), ("SEEDED", 1)]


@pytest.mark.parametrize("job", ["stream_ticker_board", "stream_trading_spells"])
def test_single_ticker_batch_rewrites_one_bucket(spark, lake_of, job):
    stream, get_table = STAGED_STREAMS[job]
    lake = lake_of(stg_prices=[bar(ticker, "2025-01-01") for ticker in "ABCDEFGH"])
    stream(lake, lake.stg_prices).awaitTermination()
    files_before = set(get_table(lake).read().inputFiles())
    lake.stg_prices.append(make_df(spark, "stg_prices", [bar("A", "2025-01-02")]))
    stream(lake, lake.stg_prices).awaitTermination()
    assert (
        len(files_before) > 4
        and len(files_before - set(get_table(lake).read().inputFiles())) == 1
    )
    assert get_table(lake).read().count() == 8


def test_bar_and_ticker_streams_load_file_redelivered_with_same_name(lake_of):
    lake = lake_of()
    records = [
        [record(ticker, "2026-02-13 21:00") | {"ticker": ticker}] for ticker in "AB"
    ]
    # The empty and truncated payloads are synthetic cases for this test.
    payloads = [
        "",
        '{"results": [',
        *(document("", results)["body"] for results in records),
    ]
    for landing, stream, table in (
        (lake.bar_landing, files.stream_bar_files, files.current_bars_table(lake)),
        (
            lake.ticker_landing,
            files.stream_ticker_files,
            files.current_listings_table(lake),
        ),
    ):
        Path(landing.path).mkdir(parents=True)
        for payload in payloads:
            Path(landing.path, "same.json").write_text(payload)
            stream(lake).awaitTermination()
        assert collect_sorted(table.read(), "ticker") == ["A", "B"]
        assert (
            list_names(landing.archive)
            == list_names(landing.quarantine)
            == ["same.json", "same.json.2"]
        )


def test_long_running_stream_picks_up_new_files(spark, lake_of):
    lake = lake_of()
    query = files.stream_bar_files(lake, TriggerConfig(interval="1 second"))
    deadline = time.monotonic() + 90
    try:
        lake.bar_landing.land(
            make_df(
                spark,
                "bar_files",
                [document("late.json", [record("A", "2026-02-13 21:00")])],
            )
        )
        while not list_names(lake.bar_landing.archive) and time.monotonic() < deadline:
            query.awaitTermination(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(files.current_bars_table(lake).read(), "ticker") == ["A"]
