"""Deterministic deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_max(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Keep the row with the highest ``order_by`` values per key. Nulls sort lowest and strings sort by code point.

    The result has the key and ordering columns plus ``extra_aggs``, which are computed over all of a key's
    rows. Partial aggregation before the shuffle keeps a hot key's duplicates from landing in a single task.
    """
    max_row = F.max(F.struct(*order_by)).alias("winner")
    aggregates = [aggregate.alias(name) for name, aggregate in extra_aggs.items()]
    return (
        rows.groupBy(*keys)
        .agg(max_row, *aggregates)
        .select(*keys, "winner.*", *extra_aggs)
    )
