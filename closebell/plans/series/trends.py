"""Trend analysis of closing prices: streaks, reversals and linear regression."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.measures import (
    next_bar_value,
    pct_change,
    previous,
    cumulative_window,
    ticker_date_window,
    has_multiple_values,
)
from closebell.operators.bars import build_close_series, get_daily_closes
from closebell.sources.tables import read_facts

MIN_FIT_BARS = 3
PROJECTION_DAYS = 30

_EPSILON = 1e-12
_SWINGS_SCHEMA = "array<struct<date:date,close:double,kind:string,confirmed_on:date>>"


def find_close_streaks(facts: DataFrame, min_bars: int = 3) -> DataFrame:
    """Find streaks of at least ``min_bars`` consecutive rising or falling closes. An unchanged close ends a streak."""
    close = F.col("close")
    prior_close = F.col("prior_close")
    direction_changed = ~F.col("direction").eqNullSafe(previous("direction"))
    return (
        get_daily_closes(facts)
        .withColumns(
            {
                "prior_close": previous("close"),
                "is_last": next_bar_value("date").isNull(),
            }
        )
        .withColumn(
            "direction",
            F.when(close > prior_close, "up").when(close < prior_close, "down"),
        )
        .withColumn("turns", direction_changed)
        .withColumn(
            "streak", F.count_if("turns").over(cumulative_window(ticker_date_window()))
        )
        .filter(F.isnotnull("direction"))
        .groupBy("ticker", "streak", "direction")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("bars"),
            pct_change(F.max_by(close, "date"), F.min_by(prior_close, "date")).alias(
                "return_pct"
            ),
            F.bool_or("is_last").alias("ongoing"),
        )
        .filter(F.col("bars") >= min_bars)
        .select(
            "ticker",
            "start_date",
            "end_date",
            "direction",
            "bars",
            "return_pct",
            "ongoing",
        )
    )


def find_trend_swings(
    facts: DataFrame, fall_ratio: float = 0.9, rise_ratio: float = 1.1
) -> DataFrame:
    """Find the peaks and troughs where each ticker's trend reversed, with the date each reversal was confirmed.

    A peak is confirmed by a close at or below ``fall_ratio`` times the peak, and a trough by a close at or above
    ``rise_ratio`` times the trough. Each swing depends on the previous one, so the series is folded sequentially
    from its first bar.
    """

    def build_state(rising: Column, candidate: Column, swings: Column) -> Column:
        return F.struct(
            rising.alias("rising"), candidate.alias("candidate"), swings.alias("swings")
        )

    def update_state(state: Column, bar: Column) -> Column:
        rising = state["rising"]
        candidate = state["candidate"]
        swings = state["swings"]
        close, extreme = bar["close"], candidate["close"]
        is_new_extreme = F.when(rising, close > extreme).otherwise(close < extreme)
        is_reversal = F.when(rising, close <= fall_ratio * extreme).otherwise(
            close >= rise_ratio * extreme
        )
        swing = F.struct(
            candidate["date"].alias("date"),
            extreme.alias("close"),
            F.when(rising, "peak").otherwise("trough").alias("kind"),
            bar["date"].alias("confirmed_on"),
        )
        return (
            F.when(is_new_extreme, build_state(rising, bar, swings))
            .when(is_reversal, build_state(~rising, bar, F.array_append(swings, swing)))
            .otherwise(state)
        )

    initial = build_state(
        F.lit(True), F.col("series")[0], F.array().cast(_SWINGS_SCHEMA)
    )
    return build_close_series(facts).select(
        "ticker", F.inline(F.aggregate("series", initial, update_state)["swings"])
    )


def fit_close_trend(facts: DataFrame) -> DataFrame:
    """Fit a least-squares line to each ticker's closes against calendar days and project it 30 days ahead."""

    def snap_to_zero(value: Column) -> Column:
        return F.when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)

    day = F.unix_date("date").cast("double")
    slope = F.regr_slope("close", day)
    fitted_last = F.avg("close") + slope * (F.max(day) - F.avg(day))
    return (
        get_daily_closes(facts)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("days"),
            F.max("date").alias("last_date"),
            snap_to_zero(slope).alias("slope"),
            fitted_last.alias("fitted_last"),
            (fitted_last + PROJECTION_DAYS * slope).alias("projected_30"),
            F.when(
                has_multiple_values("close"), snap_to_zero(F.regr_r2("close", day))
            ).alias("r_squared"),
        )
        .filter(F.col("days") >= MIN_FIT_BARS)
    )


def run_close_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_close_streaks(read_facts(spark, data_dir))


def run_trend_swings(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_trend_swings(read_facts(spark, data_dir))


def run_close_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_close_trend(read_facts(spark, data_dir))
