"""Calendar period rollups and period-to-date metrics for each ticker."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.functions.dates import iso_week_label
from closebell.functions.measures import (
    pct_change,
    previous,
    cumulative_window,
    traded_volume,
)
from closebell.operators.bars import (
    DAY_KEY,
    daily_bars,
    get_daily_closes,
    repartition_by_ticker,
)
from closebell.sources.tables import read_facts


def _explode_periods(grains: list[str], grain_col: str) -> Column:
    """Explode each bar into one row per grain with the period's start date, which is null for the 'all' grain.

    Unlike grouping sets, this preserves partitioning, so the aggregation that follows needs no extra shuffle.
    """
    starts = {
        grain: F.lit(None) if grain == "all" else F.trunc("date", grain)
        for grain in grains
    }
    periods = [
        F.struct(F.lit(grain).alias(grain_col), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    return F.inline(F.array(*periods))


def period_bars(facts: DataFrame) -> DataFrame:
    """Build weekly and monthly bars with their high-low ranges. Weeks start on Monday and can span year boundaries."""
    vwap_weight = F.when(F.isnotnull("vwap") & (F.col("volume") > 0), F.col("volume"))
    return (
        daily_bars(facts)
        .repartition("ticker")
        .select("*", _explode_periods(["week", "month"], "grain"))
        .groupBy("ticker", "grain", "period_start")
        .agg(
            F.count("*").alias("days"),
            F.min_by("open", "date").alias("open"),
            F.max_by("close", "date").alias("close"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            (F.max("high") - F.min("low")).alias("price_range"),
            F.sum("volume").alias("volume"),
            (F.sum(vwap_weight * F.col("vwap")) / F.sum(vwap_weight)).alias("vwap"),
            F.try_sum("transactions").alias("transactions"),
        )
    )


def trend_kpi_rollup(facts: DataFrame) -> DataFrame:
    """Compute each ticker's return, up days and down days by ISO week, month and year, and over its full history."""
    level = F.col("level")
    period_start = F.col("period_start")
    period_label = (
        F.when(level == "week", iso_week_label(period_start))
        .when(level == "month", F.date_format(period_start, "yyyy-MM"))
        .when(level == "year", F.date_format(period_start, "yyyy"))
        .otherwise("all")
    )
    first_close = F.min_by("close", "date")
    last_close = F.max_by("close", "date")
    return (
        get_daily_closes(facts)
        .withColumn("prior_close", previous("close"))
        .select("*", _explode_periods(["week", "month", "year", "all"], "level"))
        .groupBy("ticker", level, period_start)
        .agg(
            F.count("*").alias("days"),
            first_close.alias("first_close"),
            last_close.alias("last_close"),
            pct_change(last_close, first_close).alias("return_pct"),
            F.avg("close").alias("avg_close"),
            F.count_if(F.col("close") > F.col("prior_close")).alias("up_days"),
            F.count_if(F.col("close") < F.col("prior_close")).alias("down_days"),
        )
        .withColumn("period_start", period_label)
        .withColumnRenamed("period_start", "period")
    )


def period_to_date_measures(facts: DataFrame) -> DataFrame:
    """Compute each bar's month-to-date volume, month- and year-to-date returns, and the close as of a year earlier."""
    # With dates encoded as yyyymmdd integers, subtracting 10,000 always goes back one year, even from 29 February.
    year_offset = 10_000
    day_code = (
        F.year("date") * year_offset + F.month("date") * 100 + F.dayofmonth("date")
    )
    ticker_window = Window.partitionBy("ticker").orderBy("day_code")
    year_ago_close = F.last("close").over(
        ticker_window.rangeBetween(Window.unboundedPreceding, -year_offset)
    )
    mtd_window = cumulative_window(
        Window.partitionBy("ticker", "month").orderBy("date")
    )
    ytd_window = cumulative_window(Window.partitionBy("ticker", "year").orderBy("date"))
    return (
        repartition_by_ticker(get_daily_closes(facts), facts.count())
        .withColumn("day_code", day_code)
        .withColumns(
            {
                "prior_close": F.lag("close").over(ticker_window),
                "year_ago_close": year_ago_close,
            }
        )
        .withColumns({"month": F.trunc("date", "month"), "year": F.year("date")})
        .select(
            *DAY_KEY,
            "close",
            F.sum(traded_volume()).over(mtd_window).alias("mtd_volume"),
            pct_change(F.col("close"), F.first("prior_close").over(mtd_window)).alias(
                "mtd_return_pct"
            ),
            pct_change(F.col("close"), F.first("prior_close").over(ytd_window)).alias(
                "ytd_return_pct"
            ),
            "year_ago_close",
        )
    )


def build_monthly_return_matrix(facts: DataFrame) -> DataFrame:
    """Pivot month-over-month returns, based on month-end closes, into one row per ticker and year."""
    month_window = Window.partitionBy("ticker").orderBy("month")
    is_consecutive = F.add_months(F.lag("month").over(month_window), 1) == F.col(
        "month"
    )
    monthly_return = F.when(
        is_consecutive, pct_change(F.col("close"), F.lag("close").over(month_window))
    )
    columns = [
        F.max(F.when(F.month("month") == m, F.col("return_pct"))).alias(f"m{m:02d}")
        for m in range(1, 13)
    ]
    return (
        get_daily_closes(facts)
        .repartition("ticker")
        .groupBy("ticker", F.trunc("date", "month").alias("month"))
        .agg(F.max_by("close", "date").alias("close"))
        .withColumn("return_pct", monthly_return)
        .groupBy("ticker", F.year("month").alias("year"))
        .agg(*columns)
    )


def run_period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_bars(read_facts(spark, data_dir))


def run_trend_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_kpi_rollup(read_facts(spark, data_dir))


def run_period_to_date_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return period_to_date_measures(read_facts(spark, data_dir))


def run_monthly_return_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_monthly_return_matrix(read_facts(spark, data_dir))
