"""Skew-resistant window operations for keys with an unbounded number of rows.

A window partitioned by such a key would put all its rows in one task. These operators split each key's rows into
consecutive slices, process each slice separately, and propagate only one summary row per slice within the key.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.functions.measures import preceding_window, cumulative_window
from closebell.operators.keys import has_non_null_keys
from closebell.sources.scratch import materialize

# A slice holds at most 3,600 bars per ticker, and the number of slices per key is bounded by the date range.
SLICE_LENGTH = timedelta(hours=1)


def _time_slice_id(time_col: str, slice_length: timedelta) -> Column:
    return F.floor(F.unix_seconds(time_col) / slice_length.total_seconds())


def assign_range_slices(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a ``slice`` ID that increases with ``order_by``, with about one partition's worth of rows per slice.

    Only the ordering columns are shuffled, to find one range boundary per partition. Full rows are not shuffled.
    """
    sort_key = F.struct(*order_by)
    ranges = (
        df.select(*order_by)
        .repartitionByRange(*order_by)
        .withColumn("slice", F.spark_partition_id())
    )
    boundaries = materialize(
        ranges.groupBy("slice")
        .agg(F.min(sort_key).alias("border"))
        .agg(F.collect_list("border"))
    )
    slice_id = F.size(F.filter("borders", lambda boundary: boundary <= sort_key))
    return (
        df.withColumn("borders", boundaries.scalar())
        .withColumn("slice", slice_id)
        .drop("borders")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per non-null key. ``df`` must have a ``slice`` that increases with ``order_by``."""
    slice_keys = [*keys, "slice"]
    preceding_count = F.sum("count").over(
        preceding_window(Window.partitionBy(*keys).orderBy("slice"))
    )
    offsets = (
        df.groupBy(*slice_keys)
        .count()
        .select(*slice_keys, preceding_count.alias("earlier_rows"))
        .dropna()
    )
    row_number = F.when(
        has_non_null_keys(*keys),
        F.col(output_col) + F.coalesce("earlier_rows", F.lit(0)),
    )
    return (
        df.withColumn(
            output_col,
            F.row_number().over(Window.partitionBy(*slice_keys).orderBy(*order_by)),
        )
        .join(offsets, slice_keys, "left")
        .select(*df.columns, row_number.alias(output_col))
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    slice_length: timedelta,
) -> DataFrame:
    """Add ``previous``, the lag of ``value_col`` per key in time order. Keys, times and values must not be null."""
    sliced = df.withColumn("slice", _time_slice_id(time_col, slice_length))
    carried_forward = (
        sliced.groupBy(*keys, "slice")
        .agg(F.max_by(value_col, time_col).alias(value_col))
        .withColumn(
            value_col, F.lag(value_col).over(Window.partitionBy(*keys).orderBy("slice"))
        )
        .dropna()
    )
    # A carried-forward value has a null timestamp, so it sorts first in its slice.
    timeline = sliced.unionByName(carried_forward, allowMissingColumns=True)
    previous = F.lag(value_col).over(
        Window.partitionBy(*keys, "slice").orderBy(time_col)
    )
    return (
        timeline.withColumn("previous", previous)
        .filter(F.isnotnull(time_col))
        .drop("slice")
    )


def as_of(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    slice_length: timedelta,
) -> DataFrame:
    """As-of join each distinct key and time in ``events`` to the effective ``version``, or null if none exists yet.

    ``versions`` has one row per key and time, with a non-null ``version`` column. Neither side may have a null key
    or time. The inputs are unioned and forward-filled, so cost scales with the sum of their sizes, not the product.
    """
    events = events.select(
        key, time_col, _time_slice_id(time_col, slice_length).alias("slice")
    )
    versions = versions.select(
        key, time_col, _time_slice_id(time_col, slice_length).alias("slice"), "version"
    )
    is_event = F.isnull("version")

    def forward_fill_version(
        timeline: DataFrame, partition_by: list[str], *order_by: Column | str
    ) -> DataFrame:
        window = cumulative_window(Window.partitionBy(*partition_by).orderBy(*order_by))
        filled = timeline.withColumn(
            "found", F.last("version", ignorenulls=True).over(window)
        )
        return (
            filled.filter(is_event)
            .drop("version")
            .withColumnRenamed("found", "version")
        )

    slice_starts = events.select(key, "slice").distinct()
    slice_ends = versions.groupBy(key, "slice").agg(
        F.max_by("version", time_col).alias("version")
    )
    boundaries = slice_starts.unionByName(slice_ends, allowMissingColumns=True)
    carried_forward = forward_fill_version(
        boundaries, [key], "slice", is_event.desc()
    ).dropna(subset="version")
    timeline = (
        events.distinct()
        .unionByName(versions, allowMissingColumns=True)
        .unionByName(carried_forward, allowMissingColumns=True)
    )
    return forward_fill_version(
        timeline, [key, "slice"], F.asc_nulls_first(time_col), is_event
    ).drop("slice")


def build_validity_periods(
    versions: DataFrame,
    key: str,
    time_col: str,
    tracked_cols: Sequence[str],
    slice_length: timedelta,
) -> DataFrame:
    """Collapse consecutive versions with unchanged ``tracked_cols`` into SCD Type 2 validity periods.

    ``versions`` must have one row per non-null key and time. Each period has a ``version`` number, ``valid_from``
    and ``valid_to``, which is null for the current period.
    """
    within_slice = Window.partitionBy(key, "slice").orderBy(time_col)
    across_slices = Window.partitionBy(key).orderBy("slice")
    later_slices = preceding_window(Window.partitionBy(key).orderBy(F.desc("slice")))

    prev_values = F.lag("values").over(within_slice)
    candidates = (
        versions.select(
            key,
            time_col,
            _time_slice_id(time_col, slice_length).alias("slice"),
            F.struct(*tracked_cols).alias("values"),
        )
        .withColumns(
            {
                "is_head": prev_values.isNull(),
                "differs": ~prev_values.eqNullSafe(F.col("values")),
            }
        )
        .filter("differs")
    )
    # A slice's first version starts a period only if it differs from the previous slice's last version.
    head_starts_period = (
        ~F.lag("last_values").over(across_slices).eqNullSafe(F.col("head_values"))
    )
    first_period_start = F.when(F.col("head_starts"), F.col("head_time")).otherwise(
        F.col("first_change")
    )
    period_count = F.col("changes") + F.col("head_starts").cast("long")
    slice_summaries = (
        candidates.groupBy(key, "slice")
        .agg(
            F.min(time_col).alias("head_time"),
            F.min_by("values", time_col).alias("head_values"),
            F.max_by("values", time_col).alias("last_values"),
            F.count_if(~F.col("is_head")).alias("changes"),
            F.min(F.when(~F.col("is_head"), F.col(time_col))).alias("first_change"),
        )
        .withColumn("head_starts", head_starts_period)
        .select(
            key,
            "slice",
            "head_starts",
            F.coalesce(
                F.sum(period_count).over(preceding_window(across_slices)), F.lit(0)
            ).alias("earlier_periods"),
            F.min(first_period_start).over(later_slices).alias("next_start"),
        )
    )
    return (
        candidates.join(slice_summaries, [key, "slice"])
        .filter(F.col("head_starts") | ~F.col("is_head"))
        .select(
            key,
            (F.col("earlier_periods") + F.row_number().over(within_slice))
            .cast("int")
            .alias("version"),
            "values.*",
            F.col(time_col).alias("valid_from"),
            F.coalesce(F.lead(time_col).over(within_slice), "next_start").alias(
                "valid_to"
            ),
        )
    )
