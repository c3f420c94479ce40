"""Shared helpers for document operators. A document is a row with an integer ``doc_id`` and a ``text``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.operators.skew import salted_join
from closebell.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's columns."""
    return F.struct("*").alias("row")


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Expand the ``row`` struct and add the result columns, replacing any input columns of the same name."""
    columns = [
        results.pop(name.lower(), F.col("row")[name]).alias(name)
        for name in rows.schema["row"].dataType.names
    ]
    return rows.select(
        *columns, *(value.alias(name) for name, value in results.items())
    )


def rewritten(rows: DataFrame, text: Column) -> DataFrame:
    """Expand the ``row`` struct and replace non-null text. Update ``n_chars``, if present, where the text changed."""
    rows = rows.select("row", F.when(F.col("row.text").isNotNull(), text).alias("text"))
    if "n_chars" not in rows.schema["row"].dataType.names:
        return unpack_row(rows, text=F.col("text"))
    n_chars = F.when(F.col("text") != F.col("row.text"), F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    return unpack_row(rows, text=F.col("text"), n_chars=n_chars)


def deduplicate_texts(documents: DataFrame) -> DataFrame:
    """Return one row per distinct ``text``, with its ``text_id``, ``digest``, ``copies`` and ``first_id``.

    ``copies`` counts the documents with that text, and ``first_id`` is their minimum ``doc_id``.
    ``text_id`` is nondeterministic, so materialise the result before reusing it.
    """
    grouped = documents.select(document_id(), text_or_empty()).groupBy("text")
    text_counts = grouped.agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return text_counts.select(
        F.monotonically_increasing_id().alias("text_id"), text_digest(), "*"
    )


def join_text_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Pack each document into ``row`` and join it to ``results`` on ``digest``, salting based on ``copies``."""
    return salted_join(
        documents.select(pack_row(), text_digest()),
        results,
        results.select("digest", "copies"),
    )
