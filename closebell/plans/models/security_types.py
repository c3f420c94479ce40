"""Security type classification from listing data, used to impute missing types and flag suspect ones."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.dedupe import deduplicate_by_max
from closebell.operators.keys import as_lookup
from closebell.operators.listings import latest_listings
from closebell.operators.skew import salted_join
from closebell.sources.scratch import materialize_with_metrics
from closebell.sources.tables import read_table

# Every listing has this feature, so its counts give the class priors.
_ANY_LISTING = "*"
# Smoothing strength: a feature's counts outweigh the class priors only beyond this many listings.
_PRIOR_WEIGHT = 20.0
# Log scores are summed as integer millionths so that summation order cannot change a prediction.
_EVIDENCE_UNIT = 1e-6


def extract_listing_features() -> Column:
    """Extract a listing's distinct features: name tokens, ticker suffix, exchange, market and whether it has a CIK."""
    tokens = F.regexp_extract_all(F.lower("name"), F.lit(r"\p{L}+|%"), 0)
    fields = {
        "last_word": F.try_element_at(tokens, F.lit(-1)),
        "suffix": F.regexp_replace("ticker", r"^[A-Z]+|\d", ""),
        "exchange": F.col("primary_exchange"),
        "market": F.lower("market"),
        "has_issuer": F.isnotnull("cik").cast("string"),
    }
    field_features = [
        F.concat_ws("=", F.lit(name), F.coalesce(value, F.lit("")))
        for name, value in fields.items()
    ]
    return F.array_union(
        F.coalesce(tokens, F.array()), F.array(F.lit(_ANY_LISTING), *field_features)
    )


def predict_ticker_types(listings: DataFrame) -> DataFrame:
    """Return each ticker's known type and its leave-one-out naive Bayes prediction.

    The model is a table of counts, so a ticker is left out by subtracting its contribution. Its own type never
    affects its prediction, so a mismatch between the two indicates a listing worth reviewing.
    """
    known_type = F.nullif(F.trim(F.lower("type")), F.lit("")).alias("known_type")
    tickers, metrics = materialize_with_metrics(
        latest_listings(listings).select(
            "ticker", known_type, extract_listing_features().alias("clues")
        ),
        typed=F.count("known_type"),
    )
    features = tickers.select("ticker", "known_type", F.explode("clues").alias("clue"))
    candidate_type = F.col("known_type").alias("predicted_type")
    class_counts = tickers.groupBy(candidate_type).agg(F.count("*").alias("of_type"))
    feature_counts = features.groupBy("clue", candidate_type).agg(
        F.count("*").alias("with_clue")
    )
    model = feature_counts.join(as_lookup(class_counts), "predicted_type")

    own_count = F.col("known_type").eqNullSafe(F.col("predicted_type")).cast("int")
    leave_one_out_count = F.col("with_clue") - own_count
    class_prior = (F.col("of_type") - own_count) / (
        metrics["typed"] - F.isnotnull("known_type").cast("int")
    )
    log_score = F.when(F.col("clue") == _ANY_LISTING, F.log(class_prior)).otherwise(
        F.log1p(leave_one_out_count / (_PRIOR_WEIGHT * class_prior))
    )
    scores = (
        salted_join(
            features,
            model,
            feature_counts.groupBy("clue").agg(F.sum("with_clue").alias("listings")),
            "inner",
        )
        .filter(leave_one_out_count > 0)
        .groupBy("ticker", "predicted_type")
        .agg(F.sum(F.floor(log_score / _EVIDENCE_UNIT)).alias("score"))
    )
    predictions = deduplicate_by_max(scores, ["ticker"], ["score", "predicted_type"])
    return tickers.join(predictions, "ticker", "left").select(
        "ticker", "known_type", "predicted_type"
    )


def run_ticker_type_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_ticker_types(read_table(spark, data_dir, "stg_tickers"))
