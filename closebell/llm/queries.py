"""Queries that run each operator on a full table in a data directory, reducing large outputs to counts and hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closebell.llm.bpe import WordBpeTokenizer
from closebell.llm.documents import read_corpus, text_or_empty
from closebell.llm.identifiers import IDENTIFIERS
from closebell.llm.jaccard import near_duplicates
from closebell.llm.licences import scan_licences
from closebell.llm.nearest import find_nearest_neighbours
from closebell.llm.packing import pack_documents
from closebell.llm.privacy import TERM_KIND, find_pii_spans
from closebell.llm.quality import evaluate_quality
from closebell.llm.repeats import find_repeats
from closebell.llm.sharding import ShardTree, assign_shards
from closebell.llm.tokens import compile_lexicon, round_trip, token_count

NUM_NEIGHBOURS = 20
QUERY_STRIDE = 20
NUM_SHARDS = 24
ROW_HEADER_BYTES = 8


def run_private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and its PII spans, formatted as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_pii_spans(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(_array_length(filter_spans(kind)).alias(f"n_{kind}") for kind in IDENTIFIERS),
        F.sha2(format_spans(filter_spans(*IDENTIFIERS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        _array_length(filter_spans(TERM_KIND)).alias("n_terms"),
        F.sha2("sanitised", 256).alias("sanitised_sha256"),
    )


def run_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the hashes of its token ids and decoded text."""
    documents = read_corpus(spark, data_dir)
    tokenizer = WordBpeTokenizer()
    return round_trip(
        documents, tokenizer, compile_lexicon(documents, tokenizer)
    ).select(
        "doc_id",
        token_count(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding self-matches."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents and return each piece's position in the training sequences and a checksum of its token ids."""
    pieces = pack_documents(documents, WordBpeTokenizer())
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "loss_tokens",
    )


def run_packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return packed_pieces(read_corpus(spark, data_dir))


def run_licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence phrase positions, licence labels and best match score."""

    def format_labels(*label_columns: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.concat(*label_columns))), ","
        )

    return scan_licences(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_length(F.col("phrases")).alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        format_labels("phrases.label").alias("base_labels"),
        format_labels("phrases.label", "matches.label").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, pass/fail status and failed adaptive rules."""
    signals = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluate_quality(read_corpus(spark, data_dir)).select(
        "doc_id", *signals, "base_failed", "kept", failed_rules
    )


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents linked to it."""
    return near_duplicates(read_corpus(spark, data_dir)).select(
        "doc_id", "n_shingles", "component_id", "n_links"
    )


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is in passages repeated in the corpus, and a hash of the remaining text."""
    num_bytes = F.octet_length(text_or_empty()).cast("long")
    return find_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        _array_length(F.col("spans")).alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def run_shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard assignment after adding one more shard."""
    tree = ShardTree.regular(NUM_SHARDS)
    text_bytes = text_or_empty().cast("binary")
    size = (F.length(text_bytes).cast("long") + ROW_HEADER_BYTES).alias("size")
    manifest = read_corpus(spark, data_dir).select(
        "doc_id", size, F.crc32(text_bytes).alias("text_crc32")
    )
    rebalanced_shard = tree.grown(tree.shards[-1].region, tree.shards[-1].rack).place(
        F.col("doc_id")
    )["shard"]
    return assign_shards(manifest, tree).select(
        *manifest.columns,
        F.lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def _array_length(array: Column) -> Column:
    return F.size(array).cast("long")
