"""Mergeable quantile sketches of non-negative values, stored as rows (DDSketch: Masson, Rim and Lee, 2019).

A sketch is the ``count`` of values in each logarithmic ``bucket``. Merging sums the counts, so merging task, source or
crawl sketches in any order is equivalent to sketching all their values. Sketch size is bounded by the value range.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values up to about 1e-6 are treated as zero.
_ZERO_BUCKET = math.ceil(math.log(1e-6, _BUCKET_GROWTH_FACTOR))


def sketch(rows: DataFrame, value: Column, *keys: str) -> DataFrame:
    """Build a quantile sketch of the non-null values for each key."""
    bucket = F.greatest(
        F.ceil(F.log(_BUCKET_GROWTH_FACTOR, value)), F.lit(_ZERO_BUCKET)
    )
    return rows.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()


def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    """Merge sketches with the same keys by summing their bucket counts."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, *keys: str, **probabilities: float
) -> DataFrame:
    """Merge sketches by key and return the value ``count`` and each named quantile, within ``RELATIVE_ERROR``."""
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    value = F.when(
        F.col("bucket") > _ZERO_BUCKET,
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (1 + _BUCKET_GROWTH_FACTOR),
    ).otherwise(0.0)
    quantiles = [
        F.min(F.when(F.col("seen") >= probability, value)).alias(name)
        for name, probability in probabilities.items()
    ]
    return (
        merge_sketches(sketches, *keys)
        .withColumn("seen", cumulative_fraction)
        .groupBy(*keys)
        .agg(F.sum("count").alias("count"), *quantiles)
    )
