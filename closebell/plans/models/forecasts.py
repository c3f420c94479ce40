"""Next-day forecasting models, trained on bars before a cutoff date and applied to bars on or after it.

Features use only a bar's date and its ticker's earlier bars, which prevents target leakage.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.defaults import TRAINING_CUTOFF
from closebell.functions.measures import (
    preceding_window,
    clip,
    pct_change,
    previous,
    ticker_date_window,
    has_multiple_values,
)
from closebell.operators.bars import DAY_KEY, get_daily_closes
from closebell.sources.scratch import materialize, materialize_with_metrics
from closebell.sources.tables import read_facts

# Task completion order adds floating-point noise to the coefficients. Round them for reproducibility.
_WEIGHT_DECIMALS = 6
# Just enough regularization to stabilize the fit when features are collinear.
_REG_PARAM = 1e-4
# Bound on log values that safely keeps exp() a finite, positive double.
_LOG_LIMIT = 700.0
# Clip returns to this percentage so that bad prices and splits carry no extra weight.
_MAX_MOVE = 5.0

FitFunction = Callable[[DataFrame, VectorAssembler], Model]


def _trailing_mean(column: str | Column, window_size: int) -> Column:
    return F.avg(column).over(ticker_date_window().rowsBetween(-window_size, -1))


def _fit_and_score(
    cases: DataFrame, feature_columns: Sequence[str], fit: FitFunction, cutoff: date
) -> DataFrame:
    """Fit a linear model of ``label`` on rows before the cutoff and return the remaining rows with their ``score``.

    If the training set has fewer than two distinct labels, every score is 0.
    """
    is_training = F.col("date") < cutoff
    cases, metrics = materialize_with_metrics(
        cases, learnable=has_multiple_values(F.when(is_training, F.col("label")))
    )
    score = F.lit(0.0)
    if metrics["learnable"]:
        model = fit(
            cases.filter(is_training),
            VectorAssembler(inputCols=list(feature_columns), outputCol="features"),
        )
        score += round(model.intercept, _WEIGHT_DECIMALS)
        for feature, weight in zip(
            feature_columns, model.coefficients.toArray().tolist(), strict=True
        ):
            score += round(weight, _WEIGHT_DECIMALS) * F.col(feature)
    return cases.filter(~is_training).withColumn("score", score)


def _fit_linear(cases: DataFrame, assembler: VectorAssembler) -> Model:
    return LinearRegression(solver="normal", regParam=_REG_PARAM).fit(
        assembler.transform(cases)
    )


def _fit_logistic(cases: DataFrame, assembler: VectorAssembler) -> Model:
    """Fit a logistic regression on distinct rows weighted by count, to avoid rescanning the history on each iteration.

    Features must have low cardinality: those used here yield a few thousand combinations regardless of data size.
    """
    case_counts = cases.groupBy(*assembler.getInputCols(), "label").count()
    return LogisticRegression(regParam=_REG_PARAM, weightCol="count").fit(
        assembler.transform(materialize(case_counts))
    )


def volume_forecast(facts: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Return the actual, previous and forecast volume for each traded bar on or after the cutoff.

    A single regression across all tickers predicts the change in log volume from the previous volume's deviation
    from the ticker's trailing and long-run means, and from the weekdays of the current and previous bars.
    """
    prior_log_volume = previous("log_volume")
    features = {
        "to_week_level": _trailing_mean("log_volume", 5) - prior_log_volume,
        "to_month_level": _trailing_mean("log_volume", 20) - prior_log_volume,
        "to_long_run_level": F.avg("log_volume").over(
            preceding_window(ticker_date_window())
        )
        - prior_log_volume,
    }
    for weekday in range(1, 5):
        current_matches, prior_matches = (
            F.weekday(day) == weekday for day in (F.col("date"), previous("date"))
        )
        features[f"into_weekday_{weekday}"] = current_matches.cast(
            "int"
        ) - prior_matches.cast("int")
    cases = (
        get_daily_closes(facts)
        .filter(F.col("volume") > 0)
        .withColumn("log_volume", F.log("volume"))
        .withColumns(
            features
            | {
                "label": F.col("log_volume") - prior_log_volume,
                "prior_volume": previous("volume"),
            }
        )
        .filter(F.isnotnull("prior_volume"))
        .drop("close", "log_volume")
    )
    scored = _fit_and_score(cases, list(features), _fit_linear, cutoff)
    log_forecast = clip(F.log("prior_volume") + F.col("score"), _LOG_LIMIT)
    return scored.select(
        *DAY_KEY, "volume", "prior_volume", F.exp(log_forecast).alias("forecast")
    )


def close_direction_model(
    facts: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return whether each close on or after the cutoff rose, with the probability predicted by logistic regression.

    Features are the direction and size of the previous return, and how often recent closes were unchanged.
    """
    is_unchanged = (F.col("move") == 0).cast("double")
    prior_return = F.coalesce(previous("move"), F.lit(0.0))
    features = {
        "last_direction": F.signum(prior_return),
        "last_whole_percent": F.rint(clip(prior_return, _MAX_MOVE)),
        "last_stood_still": (previous("move") == 0).cast("double"),
        "lately_stood_still": _trailing_mean(is_unchanged, 20),
    }
    cases = (
        get_daily_closes(facts)
        .select(*DAY_KEY, pct_change(F.col("close"), previous("close")).alias("move"))
        .filter(F.isnotnull("move"))
        .withColumns(features | {"label": (F.col("move") > 0).cast("double")})
        .fillna(0.0, list(features))
        .drop("move")
    )
    probability = 1 / (1 + F.exp(-F.col("score")))
    scored = _fit_and_score(cases, list(features), _fit_logistic, cutoff)
    return scored.select(
        *DAY_KEY,
        (F.col("label") == 1).alias("went_up"),
        probability.alias("probability"),
    )


def run_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return volume_forecast(read_facts(spark, data_dir))


def run_close_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return close_direction_model(read_facts(spark, data_dir))
