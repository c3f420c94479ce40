"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
Every stage except the last preserves the document schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from closebell.llm.documents import read_corpus
from closebell.llm.jaccard import drop_near_duplicates
from closebell.llm.privacy import sanitise
from closebell.llm.quality import filter_quality
from closebell.llm.queries import packed_pieces
from closebell.llm.repeats import remove_repeats
from closebell.llm.storage import load_or_compute
from closebell.sources.scratch import create_scratch_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, highly repetitive, or outliers for their language and source."""
    return filter_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including duplicate rows, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every remaining duplicated 200-byte passage and drop documents left empty."""
    return remove_repeats(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and generalize or suppress terms that could reveal them. No documents are dropped."""
    return sanitise(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return the position of each chunk."""
    return packed_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's output is written to ``work_dir`` and read back.

    ``work_dir`` defaults to a new scratch directory on shared storage. Pass a shared directory, one per corpus,
    to let an interrupted run resume after the last completed stage.
    """
    docs = read_corpus(spark, sf_dir)
    work_dir = work_dir or create_scratch_folder(spark)
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{work_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs
