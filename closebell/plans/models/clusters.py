"""K-means clustering of tickers by trading behaviour, used as a dashboard filter."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.measures import LONG_WINDOW, previous, traded_volume
from closebell.operators.bars import get_daily_closes
from closebell.sources.scratch import materialize_with_metrics
from closebell.sources.tables import read_facts

FEATURE_COLUMNS = ("log_price", "log_volume", "mean_move")

_TICKERS_PER_TASK = 20_000
# A standard deviation this small is floating-point error, so the feature is treated as constant.
_MIN_STDDEV = 1e-12
# Floating-point sums vary slightly between runs. Round the scaled features for reproducibility.
_SCALED_DECIMALS = 7


def compute_ticker_features(facts: DataFrame) -> DataFrame:
    """Compute the mean log price, log volume and absolute log return for each ticker with at least 30 bars."""
    return (
        get_daily_closes(facts)
        .withColumn("move", F.abs(F.log(F.col("close") / previous("close"))))
        .groupBy("ticker")
        .agg(
            F.count("*").alias("bars"),
            F.avg(F.log("close")).alias("log_price"),
            F.avg(F.log1p(traded_volume())).alias("log_volume"),
            F.avg("move").alias("mean_move"),
        )
        .filter(F.col("bars") >= LONG_WINDOW)
        .drop("bars")
    )


def cluster_tickers(
    facts: DataFrame, num_clusters: int = 5, seed: int = 7
) -> DataFrame:
    """Run k-means on standardized features and return each eligible ticker's unscaled features and ``cluster``."""
    moments = {
        feature: F.array(F.avg(feature), F.stddev_pop(feature))
        for feature in FEATURE_COLUMNS
    }
    ticker_features, metrics = materialize_with_metrics(
        compute_ticker_features(facts), tickers=F.count("*"), **moments
    )
    # Spark's k-means fails with fewer than two distinct points.
    if metrics["tickers"] == 0 or all(
        metrics[feature][1] <= _MIN_STDDEV for feature in FEATURE_COLUMNS
    ):
        return ticker_features.withColumn("cluster", F.lit(0))

    def standardize(feature: str) -> Column:
        mean, stddev = metrics[feature]
        return (
            F.round((F.col(feature) - mean) / stddev, _SCALED_DECIMALS)
            if stddev > _MIN_STDDEV
            else F.lit(0.0)
        )

    # Centroid initialization depends on partitioning and row order, so both must be determined by the data alone.
    points = (
        ticker_features.repartition(
            math.ceil(metrics["tickers"] / _TICKERS_PER_TASK), "ticker"
        )
        .sortWithinPartitions("ticker")
        .withColumn(
            "features", array_to_vector(F.array(*map(standardize, FEATURE_COLUMNS)))
        )
    )
    model = KMeans(
        k=num_clusters, seed=seed, maxIter=100, tol=0.01, predictionCol="cluster"
    ).fit(points)
    return model.transform(points).drop("features")


def run_ticker_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_tickers(read_facts(spark, data_dir))
