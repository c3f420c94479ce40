"""Co-movement of daily returns: market beta, pairwise correlations and nearest peers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.functions.measures import correlation, traded_volume, has_multiple_values
from closebell.operators.bars import get_daily_closes, compute_daily_returns
from closebell.operators.neighbours import find_nearest_by_cosine
from closebell.sources.tables import read_facts

MIN_COMMON_DAYS = 30


def compute_market_beta(facts: DataFrame) -> DataFrame:
    """Compute each ticker's beta and correlation against the equal-weighted mean return of all tickers."""
    returns = compute_daily_returns(facts)
    # Safe to broadcast: there is only one row per date.
    market_returns = F.broadcast(
        returns.groupBy("date").agg(F.avg("daily_return").alias("market_return"))
    )
    both_have_variance = has_multiple_values("daily_return") & has_multiple_values(
        "market_return"
    )
    return (
        returns.join(market_returns, "date", "left")
        .groupBy("ticker")
        .agg(
            F.count("*").alias("days"),
            F.when(
                both_have_variance, F.regr_slope("daily_return", "market_return")
            ).alias("beta"),
            correlation("daily_return", "market_return").alias("correlation"),
        )
        .filter(F.col("days") >= MIN_COMMON_DAYS)
    )


def compute_top_ticker_correlations(facts: DataFrame, top_n: int = 50) -> DataFrame:
    """Compute pairwise return correlations for the ``top_n`` tickers by volume, over each pair's common dates.

    The tickers are selected first and only their rows are re-read, so each side of the self-join has at most
    ``top_n`` rows per date.
    """
    volumes = (
        get_daily_closes(facts)
        .groupBy("ticker")
        .agg(F.sum(traded_volume()).alias("volume"))
    )
    top_tickers = [
        row.ticker for row in volumes.orderBy(F.desc("volume"), "ticker").take(top_n)
    ]
    returns = compute_daily_returns(facts.filter(F.col("ticker").isin(top_tickers)))
    returns_a, returns_b = (
        returns.toDF(f"ticker_{side}", "date", f"return_{side}") for side in "ab"
    )
    return (
        returns_a.join(returns_b, "date")
        .filter(F.col("ticker_a") < F.col("ticker_b"))
        .groupBy("ticker_a", "ticker_b")
        .agg(
            F.count("*").alias("days"),
            correlation("return_a", "return_b").alias("correlation"),
        )
        .filter(F.col("days") >= MIN_COMMON_DAYS)
    )


def find_approx_nearest_peers(facts: DataFrame) -> DataFrame:
    """Find the nearest peer by cosine similarity of daily returns for each ticker with a non-zero return.

    A peer with a similarity of 0.8 or more is almost always found; a weaker best match may be missed.
    """
    vectors = (
        compute_daily_returns(facts)
        .filter(F.col("daily_return") != 0)
        .groupBy(F.col("ticker").alias("id"))
        .agg(
            F.collect_list(
                F.struct(F.unix_date("date").alias("day"), "daily_return")
            ).alias("moves")
        )
        .select(
            "id",
            F.col("moves.day").alias("indices"),
            F.col("moves.daily_return").alias("values"),
        )
    )
    return find_nearest_by_cosine(vectors).toDF("ticker", "peer", "similarity")


def run_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_market_beta(read_facts(spark, data_dir))


def run_top_ticker_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return compute_top_ticker_correlations(read_facts(spark, data_dir))


def run_approx_closest_peer(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_approx_nearest_peers(read_facts(spark, data_dir))
