"""End-to-end CLI tests, from feed extraction to reporting."""

import json

import pyarrow.parquet as pq
import pytest

from closebell.catalog import discover_jobs
from closebell.cli import MAINTENANCE_TASKS, main
from closebell.sources.lake import Lake
from closebell.streaming.bars import ticker_board_table
from tests.builders import document, record, collect_sorted, write_data_dir


@pytest.fixture
def on_lake(spark, tmp_path):
    """Return CLI options for a lake with a landed ticker listing and one extracted daily file."""
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "tickers.json").write_text(
        json.dumps({"results": [{"ticker": "A"}]})
    )
    feed = [
        document("daily_agg_2026-02-13.json", [record("A", "2026-02-13 21:00", 42)])
    ]
    seed_dir = write_data_dir(tmp_path / "seed", bar_files=feed)
    options = [
        "--lake",
        f"{tmp_path}/lake",
        "--seed",
        seed_dir,
        "--ticker-landing",
        f"{tmp_path}/inbox",
    ]
    main(
        [
            "extract",
            *options,
            "--feed",
            f"{seed_dir}/bar_files.parquet",
            "--run-date",
            "2026-02-14",
        ]
    )
    return options


def test_list_prints_description_for_every_job(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_jobs().keys()


def test_run_prints_result_and_rejects_existing_output_dir(
    spark, folders, tmp_path, capsys
):
    main(["run", "load_audit", "--data", folders["sample"]])
    assert "fact_daily_price" in capsys.readouterr().out
    with pytest.raises(Exception, match="already exists"):
        main(
            [
                "run",
                "load_audit",
                "--data",
                folders["sample"],
                "--output",
                str(tmp_path),
            ]
        )


def test_nightly_stream_upkeep_and_report_commands(spark, on_lake, tmp_path, capsys):
    main(
        [
            "nightly",
            *on_lake,
            "--target",
            f"{tmp_path}/published",
            "--database",
            "from_cli",
        ]
    )
    main(["stream", "ticker_board", *on_lake])
    for task in MAINTENANCE_TASKS:
        main(["upkeep", task, *on_lake])
    main(["obsolete", *on_lake])
    assert (
        "/stg_prices/commit=00000001-append/utc_date=2026-02-13"
        in capsys.readouterr().out
    )
    main(["report", "close_trend", *on_lake, "--output", f"{tmp_path}/trend"])

    assert collect_sorted(spark.table("from_cli.fact_daily_price"), "close") == [42]
    assert collect_sorted(
        ticker_board_table(Lake(spark, f"{tmp_path}/lake")).read(), "close"
    ) == [42]
    assert pq.read_table(tmp_path / "trend")["close"].to_pylist() == [42]
