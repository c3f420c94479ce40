"""Data quality checks on staged bars: value validation, revisions and late arrivals."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from closebell.functions.dates import to_local_date
from closebell.functions.measures import cumulative_window
from closebell.operators.bars import BAR_KEY, filter_keyed_bars
from closebell.schemas import BAR_VALUE_COLUMNS, STG_PRICES, STRING, struct
from closebell.sources.lake import Lake
from closebell.sources.tables import read_table

FAILED_BARS = struct(STG_PRICES, broken_rules=ArrayType(STRING))

# A bar staged the morning after its trading date is considered on time.
ON_TIME_DAYS = 1


def value_rules() -> dict[str, Column]:
    """Map each validation rule's name to its violation predicate. Null comparisons do not count as violations."""
    price_columns = ("open", "close", "high", "low")
    high, low = F.col("high"), F.col("low")
    is_out_of_range = (F.least("open", "close", "vwap") < low) | (
        F.greatest("open", "close", "vwap") > high
    )
    rules = {
        "missing_price": F.greatest(*map(F.isnull, price_columns)),
        "nonpositive_price": F.least(*price_columns) <= 0,
        "high_below_low": high < low,
        "outside_range": (high >= low) & is_out_of_range,
        "bad_volume": F.isnull("volume") | (F.col("volume") < 0),
    }
    return {name: is_violated.eqNullSafe(True) for name, is_violated in rules.items()}


def check_bar_values(lake: Lake) -> DataFrame:
    """Quarantine staged rows that fail validation, and return violation counts per rule and UTC date."""
    rules = value_rules()
    is_invalid = F.greatest(*rules.values())
    violations = F.array_compact(
        F.array(*(F.when(is_violated, name) for name, is_violated in rules.items()))
    )
    prices = lake.stg_prices.read().filter(F.isnotnull("timestamp"))
    lake.table("failed_bars", FAILED_BARS).replace(
        prices.filter(is_invalid).withColumn("broken_rules", violations)
    )
    return prices.groupBy(to_local_date("timestamp").alias("date")).agg(
        F.count("*").alias("checked"),
        *(F.count_if(is_violated).alias(name) for name, is_violated in rules.items()),
        F.count_if(is_invalid).alias("failed"),
    )


def find_bar_revisions(prices: DataFrame) -> DataFrame:
    """Find bars staged with conflicting values, and return the close and volume of their first and last deliveries."""
    first_delivery = F.max(
        F.struct(-F.unix_micros("first_loaded_at"), "volume", "close")
    )
    last_delivery = F.max(F.struct("last_loaded_at", "volume", "close"))
    return (
        filter_keyed_bars(prices)
        .groupBy(*BAR_KEY, *BAR_VALUE_COLUMNS)
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .groupBy(*BAR_KEY)
        .agg(
            F.count("*").alias("variants"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
            first_delivery["close"].alias("first_close"),
            last_delivery["close"].alias("last_close"),
            first_delivery["volume"].alias("first_volume"),
            last_delivery["volume"].alias("last_volume"),
        )
        .filter(F.col("variants") > 1)
    )


def profile_late_arrivals(prices: DataFrame) -> DataFrame:
    """Summarize, per date, the delay in days between a bar's date and its first arrival in staging.

    The exact 99th percentile is computed from a histogram of whole-day delays, which avoids shuffling all of
    a date's bars into a single task.
    """
    date_window = Window.partitionBy("date")
    bar_count, delay = F.col("count"), F.col("delay")
    reaches_p99 = 100 * F.sum(bar_count).over(
        cumulative_window(date_window.orderBy(delay))
    ) >= 99 * F.sum(bar_count).over(date_window)
    return (
        filter_keyed_bars(prices)
        .groupBy(*BAR_KEY)
        .agg(F.min("loaded_at").alias("arrived_at"))
        .withColumn("date", to_local_date("timestamp"))
        .groupBy("date", F.datediff(to_local_date("arrived_at"), "date").alias("delay"))
        .count()
        .withColumn("covers_99", reaches_p99)
        .groupBy("date")
        .agg(
            F.sum(bar_count).alias("bars"),
            F.sum(F.when(delay > ON_TIME_DAYS, bar_count).otherwise(0)).alias(
                "late_bars"
            ),
            (F.sum(bar_count * delay) / F.sum(bar_count)).alias("mean_delay"),
            F.max(delay).alias("max_delay"),
            F.min(F.when(F.col("covers_99"), delay)).alias("p99_delay"),
        )
    )


def run_bar_value_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate staged prices and volumes, quarantine invalid rows, and count rule violations per day."""
    return check_bar_values(Lake.sandbox(spark, data_dir))


def run_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_bar_revisions(read_table(spark, data_dir, "stg_prices"))


def run_late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_late_arrivals(read_table(spark, data_dir, "stg_prices"))
