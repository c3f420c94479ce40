"""Key matching and lookup helpers. Null keys never match, and duplicate keys cause no join fan-out."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def has_non_null_keys(*keys: str) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return reduce(operator.and_, map(F.isnotnull, keys))


def anti_join(df: DataFrame, existing: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose key is not in ``existing``. Deduplicate ``df`` first if it may have hot keys."""
    return df.join(existing.select(*keys).distinct(), list(keys), "left_anti").select(
        *df.columns
    )


def as_lookup(aggregated: DataFrame) -> DataFrame:
    """Rebalance a DataFrame with one row per key for use as the lookup side of a potentially skewed join.

    Spark broadcasts the lookup if it is small enough. Otherwise, adaptive query execution splits the skewed
    partitions across tasks, but only if both sides come directly from a shuffle rather than an aggregate.
    """
    return aggregated.hint("rebalance")


def build_ticker_lookup(*tables: DataFrame) -> DataFrame:
    """Build a lookup of the distinct tickers across all tables."""
    return as_lookup(
        reduce(DataFrame.union, (table.select("ticker") for table in tables)).distinct()
    )


def union_layers(**layers: DataFrame) -> DataFrame:
    """Union the layers, adding a flag column named after each layer that is true for its rows and null otherwise.

    Grouping the result by key gives per-layer row counts in one shuffle, whereas outer joins would need several.
    """
    flagged = (df.withColumn(name, F.lit(True)) for name, df in layers.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), flagged
    )


def flag_matching_keys(
    df: DataFrame, distinct_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key is in ``distinct_keys``, which must have only key columns."""
    flagged = df.join(
        distinct_keys.withColumn(flag_col, F.lit(True)), distinct_keys.columns, "left"
    )
    return flagged.fillna(False, [flag_col])


def collect_distinct_dates(df: DataFrame, date_col: Column) -> list[date]:
    """Collect the sorted, distinct non-null dates. The result is bounded by the date range, not the data volume."""
    return sorted(row[0] for row in df.select(date_col).dropna().distinct().collect())
