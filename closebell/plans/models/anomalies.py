"""Anomaly detection for staged bars, using per-ticker baselines from the price history."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.defaults import UTC
from closebell.functions.dates import to_local_date
from closebell.functions.measures import preceding_window, previous, ticker_date_window
from closebell.functions.splits import nearest_split_ratio
from closebell.operators.bars import (
    DAY_KEY,
    get_daily_closes,
    with_bar_date,
    repartition_by_ticker,
    latest_deliveries,
)
from closebell.sources.tables import read_tables

# Per-ticker standard deviations are shrunk toward these priors, weighted as _PRIOR_WEIGHT_DAYS days of history.
_PRIOR_RETURN_STDDEV = 0.03
_PRIOR_LOG_VOLUME_STDDEV = 0.7
_PRIOR_WEIGHT_DAYS = 10
# Interquartile range (IQR) of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# A price change matches a split if it is within this many standard deviations of the split ratio.
_SPLIT_TOLERANCE_STDDEVS = 3
# Each close is compared with the median of this many preceding closes, which is robust to a few outliers.
_RECENT_DAYS = 7


def _build_daily_closes(prices: DataFrame, facts: DataFrame, zone: str) -> DataFrame:
    """Merge stored and staged closes into one row per ticker and date; only staged dates have a ``last_timestamp``."""
    valid_close = F.when(
        F.col("close") > 0, F.struct("timestamp", "loaded_at", "close")
    )
    staged = (
        with_bar_date(prices, zone)
        .groupBy(*DAY_KEY)
        .agg(
            F.max("timestamp").alias("last_timestamp"),
            F.max(valid_close)["close"].alias("staged_close"),
        )
    )
    stored = get_daily_closes(facts).withColumnsRenamed(
        {"close": "stored_close", "volume": "stored_volume"}
    )
    value_columns = ("last_timestamp", "staged_close", "stored_close", "stored_volume")
    return (
        repartition_by_ticker(
            staged.unionByName(stored, allowMissingColumns=True),
            prices.count() + facts.count(),
        )
        .groupBy(*DAY_KEY)
        .agg(*(F.max(name).alias(name) for name in value_columns))
        .withColumn("close", F.coalesce("staged_close", "stored_close"))
    )


def _compute_baselines(days: DataFrame, threshold: float) -> DataFrame:
    """Compute ``expected_close`` and historical return and volume statistics for each ticker and staged date.

    Standard deviations are estimated from the IQR so that outliers and splits in the stored history do not inflate
    them. ``shifts`` flags a level shift: the close departs from a stable level and the next two closes, if available,
    stay near it. Earlier closes are adjusted for these shifts before taking the median, so dates after a split are
    compared with the new level.
    """
    ticker_window = Window.partitionBy("ticker")

    def close_at_offset(function_name: str, offset: int) -> Column:
        return F.expr(
            f"{function_name}(close, {offset}) IGNORE NULLS OVER (PARTITION BY ticker ORDER BY date)"
        )

    def trailing_median(closes: Column) -> Column:
        sorted_closes = F.sort_array(
            F.collect_list(closes).over(
                ticker_date_window().rowsBetween(-_RECENT_DAYS, -1)
            )
        )
        return F.get(sorted_closes, (F.size(sorted_closes) / 2).cast("int"))

    def summarize(values: Column | str) -> Column:
        quartiles = F.percentile(values, [0.25, 0.5, 0.75]).over(ticker_window)
        return F.struct(
            quartiles.alias("quartiles"),
            F.count(values).over(ticker_window).alias("days"),
        )

    def estimate_stddev(summary_column: str, prior_stddev: float) -> Column:
        quartiles = F.col(summary_column)["quartiles"]
        day_count = F.col(summary_column)["days"]
        robust_stddev = F.coalesce(
            (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(prior_stddev)
        )
        return (day_count * robust_stddev + _PRIOR_WEIGHT_DAYS * prior_stddev) / (
            day_count + _PRIOR_WEIGHT_DAYS
        )

    offset_closes = {
        "prior_close": close_at_offset("lag", 1),
        "earlier": close_at_offset("lag", 2),
    }
    offset_closes |= {
        "next": close_at_offset("lead", 1),
        "later": close_at_offset("lead", 2),
    }
    stability_pairs = [
        ("prior_close", "level"),
        ("prior_close", "earlier"),
        ("close", "next"),
        ("close", "later"),
    ]
    is_stable = (
        F.greatest(*(_price_z_score(*pair) for pair in stability_pairs)) < threshold
    )
    shift_ratio = F.when(F.col("shifts"), F.col("prior_close") / F.col("close"))
    expected_close = F.try_divide(
        trailing_median(F.col("close") * F.col("factor")), "factor"
    )
    return (
        days.withColumns(offset_closes | {"level": trailing_median(F.col("close"))})
        .withColumn(
            "log_return", F.log(F.col("stored_close") / previous("stored_close"))
        )
        .withColumns(
            {
                "returns": summarize("log_return"),
                "volumes": summarize(F.log("stored_volume")),
            }
        )
        .withColumn("return_spread", estimate_stddev("returns", _PRIOR_RETURN_STDDEV))
        .withColumn(
            "shifts", is_stable & (_price_z_score("close", "prior_close") >= threshold)
        )
        .withColumn(
            "factor",
            F.coalesce(
                F.product(shift_ratio).over(preceding_window(ticker_date_window())),
                F.lit(1.0),
            ),
        )
        .withColumn("expected_close", F.coalesce(expected_close, "prior_close"))
        .filter(F.isnotnull("last_timestamp"))
        .select(
            *DAY_KEY,
            "last_timestamp",
            "prior_close",
            "expected_close",
            "shifts",
            "return_spread",
            estimate_stddev("volumes", _PRIOR_LOG_VOLUME_STDDEV).alias(
                "log_volume_spread"
            ),
            F.col("volumes.quartiles")[1].alias("usual_log_volume"),
        )
    )


def _price_z_score(price: str | Column, reference: str | Column) -> Column:
    return F.abs(F.log(price) - F.log(reference)) / F.col("return_spread")


def score_bar_anomalies(
    prices: DataFrame, facts: DataFrame, threshold: float = 8.0, zone: str = UTC
) -> DataFrame:
    """Compute price and volume z-scores for each staged bar against its ticker's baseline, and classify the bar.

    ``price_score`` compares the close with the trailing median, so that one bad price cannot mask another, and
    compares the other prices with the nearer of the close and that median.
    ``volume_score`` penalizes low volume only on a day's final bar. Scores are null when there is no history.
    ``finding`` is the first match among: invalid_price, likely_split, bad_price, invalid_volume,
    odd_volume, no_history and normal.
    """
    close = F.col("close")
    prior_close = F.col("prior_close")
    volume = F.col("volume")

    close_z_score = _price_z_score(close, "expected_close")
    extremes = (func("open", "high", "low", "vwap") for func in (F.least, F.greatest))
    extreme_z_scores = [
        F.least(_price_z_score(price, close), _price_z_score(price, "expected_close"))
        for price in extremes
    ]
    volume_z_score = (F.log1p(volume) - F.col("usual_log_volume")) / F.col(
        "log_volume_spread"
    )
    is_final = F.col("timestamp") == F.col("last_timestamp")
    scores = {
        "price_score": F.when(
            F.isnotnull("jump"), F.greatest("jump", *extreme_z_scores)
        ),
        "volume_score": F.when(
            is_final | (volume_z_score > 0), F.abs(volume_z_score)
        ).when(volume_z_score.isNotNull(), 0.0),
    }

    split_ratio = nearest_split_ratio(
        prior_close, close, _SPLIT_TOLERANCE_STDDEVS * F.col("return_spread")
    )
    is_split = (
        F.col("shifts")
        & split_ratio.isNotNull()
        & (_price_z_score(close, "open") < threshold)
    )
    is_valid = F.least(
        *(
            (F.col(price) > 0).eqNullSafe(True)
            for price in ("open", "close", "high", "low")
        )
    )
    finding = (
        F.when(~is_valid | (F.col("high") < F.col("low")), "invalid_price")
        .when((F.col("jump") >= threshold) & is_split, "likely_split")
        .when(F.col("price_score") >= threshold, "bad_price")
        .when(volume.isNull() | (volume < 0), "invalid_volume")
        .when(F.col("volume_score") >= threshold, "odd_volume")
        .when(F.isnull("score"), "no_history")
        .otherwise("normal")
    )
    return (
        latest_deliveries(prices)
        .withColumn("date", to_local_date("timestamp", zone))
        .join(
            _compute_baselines(_build_daily_closes(prices, facts, zone), threshold),
            list(DAY_KEY),
        )
        .withColumn("jump", close_z_score)
        .withColumns(scores)
        .withColumn("score", F.greatest(*scores))
        .select(
            "ticker",
            "timestamp",
            close,
            volume,
            prior_close,
            *scores,
            "score",
            finding.alias("finding"),
        )
    )


def run_bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_bar_anomalies(
        *read_tables(spark, data_dir, "stg_prices", "fact_daily_price")
    )
