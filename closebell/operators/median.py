"""Exact medians of groups too large for one task.

Spark's built-in median collects all of a group's values in one task. This module instead tracks a value range
containing each group's middle ranks, and narrows it with progressively finer logarithmic histograms until few
enough values remain to sort. Every pass uses partial aggregation before its shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.measures import cumulative_window
from closebell.sources.scratch import materialize, materialize_with_metrics

# Bins per factor of e in each pass. A bin in the last pass holds at most a few thousand distinct doubles.
_RESOLUTIONS = (2**8, 2**24, 2**40)
# Broadcasting the ranges of this many groups takes a few megabytes. Above this limit, fall back to a shuffle join.
_MAX_BROADCAST_GROUPS = 100_000


def count_sum_median(
    df: DataFrame, keys: Sequence[str], value_col: str, rows_per_task: int = 100_000
) -> DataFrame:
    """Compute the ``count``, ``sum`` and exact ``median`` of each group. Keys and values must not be null."""
    values = materialize(df.select(*keys, F.col(value_col).alias("value")))
    totals = (
        F.count("*").alias("count"),
        F.sum("value").alias("sum"),
        F.lit(0).alias("below"),
    )
    ranges = values.groupBy(*keys).agg(*totals, *_range_aggregates())
    is_oversized = (F.col("rows") > rows_per_task) & (F.col("low") < F.col("high"))
    for resolution in (*_RESOLUTIONS, None):
        ranges, metrics = materialize_with_metrics(
            ranges, groups=F.count("*"), crowded=F.count_if(is_oversized)
        )
        if metrics["groups"] <= _MAX_BROADCAST_GROUPS:
            ranges = F.broadcast(ranges)
        if not metrics["crowded"] or resolution is None:
            break
        bin_key = F.struct(
            F.signum("value"), F.floor(F.log(F.abs("value")) * resolution)
        )
        ranges = _narrow_ranges(ranges, values, keys, bin_key)
    median = ((F.col("low") + F.col("high")) / 2).alias("median")
    return _narrow_ranges(ranges, values, keys, F.col("value")).select(
        *keys, "count", "sum", median
    )


def _range_aggregates() -> list[Column]:
    return [
        F.count("*").alias("rows"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    ]


def _narrow_ranges(
    ranges: DataFrame, values: DataFrame, keys: Sequence[str], bin_key: Column
) -> DataFrame:
    """Narrow each group's range to the one or two bins holding its middle ranks; ``below`` counts smaller values."""
    cumulative_count = F.col("below") + F.sum("rows").over(
        cumulative_window(Window.partitionBy(*keys).orderBy("low"))
    )
    preceding_count = F.col("through") - F.col("rows")
    # Grouping directly by the join keys would prevent adaptive query execution from splitting skewed join partitions.
    group_key = F.struct(*keys, "count", "sum", "below").alias("group")
    return (
        values.join(ranges, list(keys))
        .filter(F.col("value").between(F.col("low"), F.col("high")))
        .groupBy(group_key, bin_key.alias("bin"))
        .agg(*_range_aggregates())
        .select("group.*", "rows", "low", "high")
        .withColumn("through", cumulative_count)
        .filter(F.col("count").between(2 * preceding_count, 2 * F.col("through")))
        .groupBy(*keys, "count", "sum")
        .agg(
            F.min(preceding_count).alias("below"),
            F.sum("rows").alias("rows"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
    )
