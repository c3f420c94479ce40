"""Builders for test rows, documents and data directories. All tickers, prices and URLs are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from closebell.schemas import TABLE_SCHEMAS


def utc_timestamp(text: str) -> datetime:
    """Parse an ISO datetime string as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def day(text: str) -> date:
    return date.fromisoformat(text)


def _bar_values(close: float | None) -> dict:
    return dict.fromkeys(("open", "close", "high", "low", "vwap"), close) | {
        "volume": 100.0,
        "transactions": 1,
    }


def bar(
    ticker: str | None,
    time: str | None,
    close: float | None = 10.0,
    loaded: str = "2026-01-01",
    **overrides,
) -> dict:
    """Build a staged bar row."""
    return (
        {
            "ticker": ticker,
            "timestamp": time and utc_timestamp(time),
            "loaded_at": utc_timestamp(loaded),
        }
        | _bar_values(close)
        | overrides
    )


def fact(
    ticker: str, trade_date: str | date, close: float | None = 10.0, **overrides
) -> dict:
    return (
        {"ticker": ticker, "date": day(str(trade_date))}
        | _bar_values(close)
        | overrides
    )


def series(ticker: str, closes: list[float], start: str = "2025-01-01") -> list[dict]:
    """Build one fact row per close, on consecutive days."""
    return [
        fact(ticker, day(start) + timedelta(days=n), float(close))
        for n, close in enumerate(closes)
    ]


def listing(
    ticker: str | None, updated: str | None = "2025-01-01", **overrides
) -> dict:
    """Build a staged listing row."""
    defaults = {
        "market": "Stocks",
        "type": "CS",
        "primary_exchange": "XNYS",
        "active": True,
    }
    return (
        {"ticker": ticker, "last_updated_utc": updated and utc_timestamp(updated)}
        | defaults
        | overrides
    )


def record(ticker: str | None, time: str, close: float = 10.0, **overrides) -> dict:
    """Build a bar record in the raw feed format."""
    return {
        "T": ticker,
        "t": round(utc_timestamp(time).timestamp() * 1000),
        "c": close,
        "v": 100,
    } | overrides


def document(
    name: str, body: str | list[dict], landed: str = "2026-01-01", **envelope
) -> dict:
    """Build a landing file row. ``body`` is either raw text or a list of records."""
    if not isinstance(body, str):
        counts = {"count": len(body), "resultsCount": len(body)}
        body = json.dumps(
            {"results": body, "status": "OK"} | counts | envelope, indent=1
        )
    return {
        "file_name": name,
        "landed_at": utc_timestamp(landed),
        "request_url": f"https://feed.invalid/{name}",
        "body": body,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing columns with null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_data_dir(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to a data directory and return its path. All other tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list:
    """Collect sorted values for one column, or sorted tuples for several. Timestamps are returned in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    return (
        [value for (value,) in sorted_rows] if table.num_columns == 1 else sorted_rows
    )


def list_names(folder: str) -> list[str]:
    """Return the sorted entry names in a local folder, or an empty list if it does not exist."""
    return sorted(path.name for path in Path(folder).glob("*"))


def get_file_mtimes(folder: str) -> dict[str, int]:
    """Map every file under a local folder to its modification time, so tests can detect writes."""
    return {
        str(path): path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
