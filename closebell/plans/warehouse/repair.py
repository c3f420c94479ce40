"""Restore key uniqueness and referential integrity in the star schema, so joins neither drop nor duplicate facts.

The repaired dimensions depend only on the fact table's distinct tickers and dates, which the repair does not change.
Each table can therefore be repaired independently, and rerunning an interrupted repair completes the remaining tables.
"""

import logging
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.dates import is_in_dates
from closebell.functions.measures import sum_or_zero
from closebell.operators.bars import TIEBREAK_COLUMNS, DAY_KEY
from closebell.operators.dedupe import deduplicate_by_max
from closebell.operators.keys import (
    anti_join,
    collect_distinct_dates,
    has_non_null_keys,
    union_layers,
)
from closebell.operators.listings import (
    SEGMENT_COLUMNS,
    deduplicate_tickers,
    lowercase_segment,
)
from closebell.operators.skew import salted_join
from closebell.plans.warehouse.dimensions import calendar_rows
from closebell.schemas import (
    DIM_DATE,
    DIM_TICKER,
    FACT_DAILY_PRICE,
    TABLE_SCHEMAS,
    STRING,
    struct,
)
from closebell.session import run_concurrently
from closebell.sources.lake import Lake
from closebell.sources.scratch import materialize, materialize_with_metrics
from closebell.sources.store import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairResult:
    """A table's kept, added and removed row counts, and its repaired ``rows`` with their audit columns."""

    kept: int
    added: int
    removed: int
    rows: DataFrame


@dataclass(frozen=True)
class _FactKeyStats:
    """The fact table's tickers, dates and duplicate keys (``repeated``), with its total and ``surplus`` row counts."""

    tickers: DataFrame
    days: list[date]
    repeated: DataFrame
    rows: int
    surplus: int


def removed_rows_table(lake: Lake, name: str) -> Table:
    """Return the quarantine table holding every row that a repair removed from the named table, with the reason."""
    return lake.table(
        f"removed_{name}", struct(TABLE_SCHEMAS[name], table_name=STRING, reason=STRING)
    )


def build_repaired_tickers(
    dim_ticker: DataFrame, facts: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return one row per dimension or fact ticker. ``ticker_added`` flags those added from their latest listing."""
    # Rows from the fact table are null except for the ticker, so any listing takes precedence.
    candidates = union_layers(
        listed=listings.filter(has_non_null_keys("ticker")),
        traded=facts.select("ticker"),
    )
    latest = deduplicate_by_max(
        candidates,
        ["ticker"],
        ("last_updated_utc", *SEGMENT_COLUMNS),
        traded=F.bool_or("traded"),
    )
    orphans = anti_join(latest.filter("traded"), dim_ticker, "ticker")
    added_tickers = lowercase_segment(orphans).select(*DIM_TICKER.names, F.lit(True))
    return (
        deduplicate_tickers(dim_ticker)
        .withColumn("ticker_added", F.lit(False))
        .union(added_tickers)
    )


def find_duplicate_facts(facts: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Return all facts matching ``duplicate_keys``, which must include each key's row count as ``copies``.

    The join is on the key hash, so it is null-safe, and a hash collision can also return all rows of another key.
    """
    key_hash = F.hash(*DAY_KEY).alias("_key")
    key_counts = duplicate_keys.select(key_hash, "copies")
    return salted_join(
        facts.select("*", key_hash), key_counts.select("_key"), key_counts, "left_semi"
    ).select(*facts.columns)


def repair_warehouse(lake: Lake) -> dict[str, RepairResult]:
    """Enforce one fact per ticker and date, one dimension row per ticker, and one calendar row per date with facts.

    Dates without facts are removed from ``dim_date`` so the next load reprocesses them. Valid tables are not rewritten.
    """
    facts = lake.facts.read()
    key_stats = _count_keys(facts)
    steps = {
        "fact_daily_price": partial(_repair_facts, facts=facts, keys=key_stats),
        "dim_ticker": partial(_repair_tickers, traded=key_stats.tickers),
        "dim_date": partial(_repair_dates, days=key_stats.days),
    }
    results = run_concurrently(
        lake.spark, *(partial(step, lake, name) for name, step in steps.items())
    )
    return dict(zip(steps, results, strict=True))


def _count_keys(facts: DataFrame) -> _FactKeyStats:
    """Count rows per ticker, per date and per (ticker, date) in a single pass over those two columns."""
    counts = facts.groupingSets([DAY_KEY, ["ticker"], ["date"]], *DAY_KEY).agg(
        F.count("*").alias("copies"),
        (F.grouping("date") == 1).alias("per_ticker"),
        (F.grouping("ticker") == 1).alias("per_date"),
    )
    copies = F.col("copies")
    per_ticker = F.col("per_ticker")
    per_date = F.col("per_date")
    per_ticker_date = ~per_ticker & ~per_date
    counts, metrics = materialize_with_metrics(
        counts.filter(~per_ticker_date | (copies > 1)),
        rows=sum_or_zero(F.when(per_date, copies)),
        surplus=sum_or_zero(F.when(per_ticker_date, copies - 1)),
    )
    days = collect_distinct_dates(counts.filter(per_date), F.col("date"))
    return _FactKeyStats(
        counts.filter(per_ticker), days, counts.filter(per_ticker_date), **metrics
    )


def _keep_most_complete(facts: DataFrame) -> DataFrame:
    return deduplicate_by_max(facts, DAY_KEY, TIEBREAK_COLUMNS, copies=F.count("*"))


def _repair_facts(
    lake: Lake, name: str, facts: DataFrame, keys: _FactKeyStats
) -> RepairResult:
    """Deduplicate the fact table. Only rows with duplicate keys can be removed, so only those are diffed."""
    if keys.surplus:
        duplicates = materialize(find_duplicate_facts(facts, keys.repeated))
        rows_to_remove = duplicates.exceptAll(
            _keep_most_complete(duplicates).select(*duplicates.columns)
        )
        _quarantine_removed_rows(
            lake, name, lake.facts, rows_to_remove, F.lit("surplus_fact")
        )
    return _apply_repair(
        name,
        lake.facts,
        RepairResult(
            keys.rows - keys.surplus, 0, keys.surplus, _keep_most_complete(facts)
        ),
    )


def _repair_tickers(lake: Lake, name: str, traded: DataFrame) -> RepairResult:
    tickers = build_repaired_tickers(
        lake.dim_ticker.read(), traded, lake.stg_tickers.read()
    )
    tickers, metrics = materialize_with_metrics(tickers, rows=F.count("*"))
    reason = F.when(F.isnull("ticker"), "null_key").otherwise("repeated_ticker")
    return _repair_dimension(
        lake, name, lake.dim_ticker, tickers, metrics["rows"], reason
    )


def _repair_dates(lake: Lake, name: str, days: list[date]) -> RepairResult:
    reason = F.when(F.isnull("date"), "null_key").when(
        ~is_in_dates("date", days), "date_without_facts"
    )
    dates = calendar_rows(lake.spark, days)
    return _repair_dimension(
        lake,
        name,
        lake.dim_date,
        dates,
        len(days),
        reason.otherwise("repeated_or_wrong_date"),
    )


def _repair_dimension(
    lake: Lake,
    name: str,
    table: Table,
    repaired: DataFrame,
    row_count: int,
    reason: Column,
) -> RepairResult:
    """Repair a table that may gain or lose rows by diffing all existing rows against the ``row_count`` repaired ones."""
    existing = table.read()
    removed_count = _quarantine_removed_rows(
        lake,
        name,
        table,
        existing.exceptAll(repaired.select(*table.schema.names)),
        reason,
    )
    kept_count = existing.count() - removed_count
    return _apply_repair(
        name,
        table,
        RepairResult(kept_count, row_count - kept_count, removed_count, repaired),
    )


def _quarantine_removed_rows(
    lake: Lake, name: str, table: Table, rows_to_remove: DataFrame, reason: Column
) -> int:
    """Quarantine rows before their removal, once per table version, and return the row count."""
    quarantine = removed_rows_table(lake, name)
    version = str(table.version())
    if version in quarantine.labels():
        return quarantine.read_labelled(version).count()
    return quarantine.append(
        rows_to_remove.withColumns({"table_name": F.lit(name), "reason": reason}),
        version,
    ).count


def _apply_repair(name: str, table: Table, repair: RepairResult) -> RepairResult:
    if repair.added or repair.removed:
        repair = replace(repair, rows=table.replace(repair.rows).read())
    log.info(
        "%s: kept %d rows, added %d, removed %d",
        name,
        repair.kept,
        repair.added,
        repair.removed,
    )
    return repair


def run_warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the star schema's keys and references, and return the repaired facts joined to both dimensions."""
    facts, tickers, dates = (
        repair.rows
        for repair in repair_warehouse(Lake.sandbox(spark, data_dir)).values()
    )
    # The date dimension has one row per date, so it is small enough to broadcast.
    joined = facts.join(tickers, "ticker").join(F.broadcast(dates), "date")
    return joined.select(
        *FACT_DAILY_PRICE.names,
        *SEGMENT_COLUMNS,
        *DIM_DATE.names[1:],
        "copies",
        "ticker_added",
    )
