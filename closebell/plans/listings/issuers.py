"""Group share classes and renamed symbols by issuer."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closebell.operators.components import connected_components
from closebell.sources.tables import read_table

ID_COLUMNS = ("cik", "composite_figi", "share_class_figi")

# To limit skew, the tickers of each ID or group are salted into this many buckets, which shuffle one summary row each.
_NUM_SALT_BUCKETS = 1024


def _salt_bucket() -> Column:
    return F.pmod(F.xxhash64("ticker"), F.lit(_NUM_SALT_BUCKETS))


def build_ticker_edges(listings: DataFrame) -> DataFrame:
    """Build an edge from each ticker ``b`` with a shared ID to that ID's minimum ticker ``a``: n edges for n tickers."""
    ticker_ids = (
        listings.filter(F.isnotnull("ticker"))
        .unpivot("ticker", list(ID_COLUMNS), "id_column", "id")
        .filter(F.trim("id") != "")
        .withColumn("slice", _salt_bucket())
        .distinct()
    )
    id_window = Window.partitionBy("id_column", "id")
    shared_ids = (
        ticker_ids.groupBy("id_column", "id", "slice")
        .agg(
            F.min(F.min("ticker")).over(id_window).alias("a"),
            F.sum(F.count("*")).over(id_window).alias("holders"),
        )
        .filter(F.col("holders") > 1)
    )
    return ticker_ids.join(shared_ids, ["id_column", "id", "slice"]).select(
        "a", F.col("ticker").alias("b")
    )


def group_tickers_by_issuer(listings: DataFrame) -> DataFrame:
    """Group tickers that are linked, directly or transitively, by issuer or security IDs."""
    members = connected_components(build_ticker_edges(listings)).withColumnRenamed(
        "node", "ticker"
    )
    members = members.withColumn("slice", _salt_bucket())
    group_window = Window.partitionBy("component")
    group_stats = members.groupBy("component", "slice").agg(
        F.min(F.min("ticker")).over(group_window).alias("least"),
        F.sum(F.count("*")).over(group_window).alias("size"),
    )
    return (
        listings.select("ticker")
        .dropna()
        .distinct()
        .join(members.join(group_stats, ["component", "slice"]), "ticker", "left")
        .select(
            "ticker",
            F.coalesce("least", "ticker").alias("group_ticker"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def run_ticker_issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_tickers_by_issuer(read_table(spark, data_dir, "stg_tickers"))
