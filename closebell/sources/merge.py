"""Merge rows into tables, reading and rewriting only the affected partitions."""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closebell.operators.keys import as_lookup, has_non_null_keys
from closebell.sources.scratch import materialize_with_metrics
from closebell.sources.store import Partitioning, Table, WriteResult

# Each task sorts all of its rows once; this many rows take about 40 MB.
_ROWS_PER_TASK = 250_000


def upsert(
    table: Table,
    changes: DataFrame,
    keys: Sequence[str],
    label: str = "",
    *,
    hot_keys: bool = True,
) -> DataFrame:
    """Upsert ``changes``, replacing all existing rows with the same key, and return the applied changes.

    With ``hot_keys``, a join can split skewed keys across tasks, but the write needs another shuffle. Without key skew,
    disable it to use one shuffle for both the merge and the write. The resulting rows are the same either way.
    """
    partitioning = table.partitioning
    changes, metrics = materialize_with_metrics(
        changes, partitions=F.collect_set(partitioning.value), rows=F.count("*")
    )
    if not metrics["partitions"]:
        return changes
    existing = table.read(metrics["partitions"])
    incoming = changes.select(*table.schema.names)
    if hot_keys:
        table.replace_partitions(
            existing.join(incoming, list(keys), "left_anti").unionByName(incoming),
            label,
        )
    else:
        merged = _merge_sorted(
            existing, incoming, keys, partitioning, existing.count() + metrics["rows"]
        )
        replace(table, partitioning=partitioning.as_arranged()).replace_partitions(
            merged, label
        )
    return changes


def _merge_sorted(
    existing: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    partitioning: Partitioning,
    row_count: int,
) -> DataFrame:
    """Return the changes and the existing rows they do not replace, sorted by partition and key.

    The ``row_count`` input rows are range-partitioned into fixed-size tasks, so large partitions are split and small
    ones are not spread across many files.
    """
    combined = existing.withColumn("_is_change", F.lit(False)).unionByName(
        changes.withColumn("_is_change", F.lit(True))
    )
    key_changed = F.bool_or("_is_change").over(
        Window.partitionBy(partitioning.column, *keys)
    ) & has_non_null_keys(*keys)
    return (
        combined.repartitionByRange(
            math.ceil(row_count / _ROWS_PER_TASK), partitioning.value, *keys
        )
        .withColumn(partitioning.column, partitioning.value)
        .withColumn("_stays", F.col("_is_change") | ~key_changed)
        .filter("_stays")
        .drop("_is_change", "_stays")
    )


def read_affected_partitions(table: Table, incoming: DataFrame) -> DataFrame:
    """Read the partitions that the incoming rows belong to. The collect is bounded by the number of dates or buckets."""
    return table.read(
        [
            row[0]
            for row in incoming.select(table.partitioning.value)
            .dropna()
            .distinct()
            .collect()
        ]
    )


def merge_into_partitions(
    table: Table,
    incoming: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    label: str = "",
) -> WriteResult:
    """Overwrite the affected partitions with ``merge_fn`` applied to the union of their existing and incoming rows.

    If ``merge_fn`` keeps the maximum row per key, the merge is idempotent and independent of arrival order.
    """
    combined = read_affected_partitions(table, incoming).unionByName(
        incoming.select(*table.schema.names)
    )
    return table.replace_partitions(merge_fn(combined), label)


def append_missing(table: Table, incoming: DataFrame) -> WriteResult:
    """Append rows not already in the table, using a null-safe comparison of all columns so replays are idempotent."""
    row_struct = F.struct(*table.schema.names)
    existing = as_lookup(table.read().select(row_struct.alias("stored_row")).distinct())
    return table.append(
        incoming.join(existing, row_struct == F.col("stored_row"), "left_anti")
    )
