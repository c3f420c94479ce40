"""Archive staged bars that reconcile with the warehouse, to keep staging from growing indefinitely."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.defaults import UTC
from closebell.functions.dates import to_local_date, is_in_dates, overlapping_days
from closebell.operators.bars import BAR_KEY, DAY_KEY, get_closing_versions
from closebell.operators.keys import (
    as_lookup,
    collect_distinct_dates,
    has_non_null_keys,
)
from closebell.plans.warehouse.dimensions import loaded_dates
from closebell.schemas import BAR_VALUE_COLUMNS, STG_PRICES
from closebell.sources.lake import Lake
from closebell.sources.scratch import materialize

RETENTION_STATES = ("archived", "null_key", "pending", "missing", "differing")


def classify_staged_days(
    prices: DataFrame, facts: DataFrame, zone: str = UTC
) -> DataFrame:
    """Return a ``state`` per staged ticker and date: archived if a fact matches every value of its latest version."""
    closing_bars = get_closing_versions(prices, zone).select(
        *DAY_KEY, F.struct(*BAR_VALUE_COLUMNS).alias("staged")
    )
    fact_bars = facts.select(*DAY_KEY, F.struct(*BAR_VALUE_COLUMNS).alias("stored"))
    has_match = F.bool_or(F.col("staged") == F.col("stored"))
    state = (
        F.when(has_match, "archived").when(~has_match, "differing").otherwise("missing")
    )
    return (
        fact_bars.join(as_lookup(closing_bars), list(DAY_KEY), "right")
        .groupBy(*DAY_KEY)
        .agg(state.alias("state"))
    )


def with_retention_state(
    prices: DataFrame,
    day_states: DataFrame,
    loaded_days: Collection[date],
    zone: str = UTC,
) -> DataFrame:
    """Add a ``state`` column with the first of the ``RETENTION_STATES`` that applies to each staged row."""
    state = (
        F.when(~has_non_null_keys(*BAR_KEY), "null_key")
        .when(~is_in_dates("date", loaded_days), "pending")
        .otherwise(F.col("state"))
    )
    joined = prices.withColumn("date", to_local_date("timestamp", zone)).join(
        day_states, list(DAY_KEY), "left"
    )
    return joined.select(*STG_PRICES.names, state.alias("state"))


def archive_loaded_bars(lake: Lake, zone: str = UTC) -> DataFrame:
    """Archive rows of loaded dates whose latest version is in the fact table, and return the rest with their state.

    Rows are appended to the archive first. The delete from staging reuses the append's label, so a rerun after an
    interruption can find the outstanding deletes. Only the partitions of loaded dates are read and rewritten.
    """
    staging = lake.stg_prices
    archive = lake.archived_prices
    _delete_archived_from_staging(lake)
    loaded_days = loaded_dates(lake.dim_date.read()).intersection(
        lake.staged_days(zone)
    )
    day_states = materialize(
        classify_staged_days(
            lake.staged_on(loaded_days, zone), lake.facts.read(loaded_days), zone
        )
    )
    candidates = staging.read(
        {
            partition_date
            for day in loaded_days
            for partition_date in overlapping_days(day, zone)
        }
    )
    to_archive = with_retention_state(candidates, day_states, loaded_days, zone).filter(
        F.col("state") == "archived"
    )
    archive.append(to_archive.drop("state"), f"retention.{archive.version() + 1}")
    _delete_archived_from_staging(lake)
    return with_retention_state(staging.read(), day_states, loaded_days, zone)


def _delete_archived_from_staging(lake: Lake) -> None:
    staging = lake.stg_prices
    archive = lake.archived_prices
    for label in sorted(archive.labels() - staging.labels()):
        archived_rows = archive.read_labelled(label)
        days = collect_distinct_dates(archived_rows, to_local_date("timestamp"))
        staging.replace_partitions(
            staging.read(days).exceptAll(archived_rows), label, also=days
        )


def run_staging_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the staged bars already in the warehouse, and count rows by load date and retention state."""
    lake = Lake.sandbox(spark, data_dir)
    remaining_rows = archive_loaded_bars(lake)
    all_rows = remaining_rows.union(
        lake.archived_prices.read().withColumn("state", F.lit("archived"))
    )
    state_counts = (
        F.count_if(F.col("state") == state).alias(state) for state in RETENTION_STATES
    )
    return all_rows.groupBy(to_local_date("loaded_at").alias("load_date")).agg(
        *state_counts
    )
