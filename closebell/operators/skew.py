"""Salted join between a skewed DataFrame and a lookup table with few rows per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it holds more than 1/N of the rows, so there can be at most N hot keys.
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 100


def salted_join(
    df: DataFrame, lookup: DataFrame, key_counts: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting hot keys and null keys to spread their rows across tasks.

    ``key_counts`` has two columns: the join key, named as on both sides, and its approximate row count in ``df``.
    It affects only the salting. Salts are derived from the partition ID, so they are stable across task retries.
    ``how`` can be any join type except right or full outer.
    """
    key, count_col = key_counts.columns
    rows_per_salt = F.greatest(
        key_counts.agg(F.sum(count_col)).scalar() / _MAX_HOT_KEYS, F.lit(_ROWS_PER_SALT)
    )
    hot_keys = key_counts.select(
        key, F.ceil(F.col(count_col) / rows_per_salt).cast("int").alias("_salts")
    )
    hot_keys = F.broadcast(hot_keys.filter(F.col("_salts") > 1))
    num_salts = F.coalesce("_salts", F.lit(1))
    salt = F.spark_partition_id() % F.when(F.isnull(key), _MAX_HOT_KEYS).otherwise(
        num_salts
    )
    salted = df.join(hot_keys, key, "left").withColumn("_salt", salt)
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"], how)
        .drop("_salt")
    )
