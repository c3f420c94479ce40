"""Byte-pair encoding (BPE) and decoding of a corpus, using a precompiled lexicon of its frequent words.

A text's token IDs are packed into one binary value of little-endian uint32s, matching the training file format.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType

from closebell.llm.batches import (
    Batches,
    Ragged,
    interleave_rows,
    slice_batches,
    split_words,
)
from closebell.llm.bpe import MAX_COMMON_WORD_LENGTH, TOKEN_ID, WordBpeTokenizer
from closebell.llm.documents import text_or_empty
from closebell.llm.storage import workspace
from closebell.llm.transducer import Transducer
from closebell.schemas import STRING, struct
from closebell.sources.filesystem import qualify_path, write_file
from closebell.sources.scratch import create_scratch_folder

MAX_LEXICON_WORDS = 2**17

# Each distinct word is encoded once per slice, so larger slices reduce redundant work.
_SLICE_BYTES = 8 * 2**20


def count_words(documents: DataFrame, tokenizer: WordBpeTokenizer) -> DataFrame:
    """Return the ``count`` of each ``word`` across all texts, as normalized and split by the tokenizer."""
    counts = documents.select(text_or_empty()).mapInArrow(
        partial(_count_words, tokenizer), "word binary, count long"
    )
    return counts.groupBy("word").agg(F.sum("count").alias("count"))


def compile_lexicon(
    documents: DataFrame,
    tokenizer: WordBpeTokenizer,
    words: int = MAX_LEXICON_WORDS,
    folder: str | None = None,
) -> str:
    """Compile up to ``words`` of the corpus's most frequent words into a transducer file, and return its path.

    The file is written to the shared ``folder``, or to scratch space by default. Words tied on frequency are all
    included or all excluded. A corpus with no words produces an empty lexicon.
    """
    spark = documents.sparkSession
    with workspace(spark) as store:
        counts = store(
            count_words(documents, tokenizer).filter(
                F.length("word") <= MAX_COMMON_WORD_LENGTH
            )
        )
        # Derive the cutoff from a frequency histogram; a top-k sort would send every partition's top words to one task.
        histogram = (
            counts.groupBy("count")
            .agg(F.count("*"))
            .orderBy(F.desc("count"))
            .take(words + 1)
        )
        totals = accumulate(num_words for _, num_words in histogram)
        cutoff = next(
            (
                count
                for (count, _), total in zip(histogram, totals, strict=True)
                if total > words
            ),
            0,
        )
        frequent_words = (
            counts.filter(F.col("count") > cutoff).toArrow()["word"].combine_chunks()
        )
    ids = [tuple(row.tolist()) for row in tokenizer.merge(frequent_words).rows()]
    contents = Transducer.compile(
        zip(frequent_words.to_pylist(), ids, strict=True)
    ).to_bytes()

    # Use a unique name: Spark distributes files by name and rejects a different path with the same name.
    path = f"{folder or create_scratch_folder(spark)}/lexicon-{uuid.uuid4().hex}"
    write_file(spark, path, contents)
    return qualify_path(spark, path)


def encode(
    documents: DataFrame,
    tokenizer: WordBpeTokenizer,
    lexicon: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and each text's token ``ids``, exactly matching the ``tokenizers`` library.

    ``lexicon`` is a path from ``compile_lexicon``, which each executor fetches once and memory-maps. Missing words
    fall back to BPE merges, so the lexicon affects only performance. No tokens are added, and special tokens in a text
    keep their IDs. Returns one row per input row, regardless of text length or other columns.
    Null or empty text has no IDs, and invalid UTF-8 bytes are encoded as U+FFFD.
    """
    encode_fn = partial(
        encode_batches, tokenizer, _distribute_lexicon(documents, lexicon)
    )
    return _map_in_arrow(documents, text_or_empty(), encode_fn, keep, ids=BinaryType())


def decode(
    encoded: DataFrame, tokenizer: WordBpeTokenizer, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the ``text`` decoded from ``ids``, exactly matching the ``tokenizers`` library.

    Every token, including special tokens, decodes to its vocabulary entry. Null or empty IDs decode to an empty string.
    """
    return _map_in_arrow(
        encoded, F.col("ids"), partial(_decode, tokenizer), keep, text=STRING
    )


def round_trip(
    documents: DataFrame,
    tokenizer: WordBpeTokenizer,
    lexicon: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Encode and decode each document in one pass, returning its ``ids`` and the ``decoded`` text a model would see."""
    lexicon_name = _distribute_lexicon(documents, lexicon)

    def encode_and_decode(batches: Batches) -> Batches:
        for batch in slice_batches(
            encode_batches(tokenizer, lexicon_name, batches), "ids"
        ):
            yield batch.append_column(
                "decoded", tokenizer.spell(unpack_token_ids(batch["ids"]))
            )

    return _map_in_arrow(
        documents,
        text_or_empty(),
        encode_and_decode,
        keep,
        ids=BinaryType(),
        decoded=STRING,
    )


def token_count(ids: Column) -> Column:
    return (F.length(ids) / TOKEN_ID.itemsize).cast("long")


def token_ids_literal(*ids: int) -> Column:
    """Pack token IDs into a binary literal that can be combined with encoded IDs using ``concat``."""
    return F.lit(np.array(ids, TOKEN_ID).tobytes())


def unpack_token_ids(ids: pa.Array) -> Ragged:
    """Unpack a binary column of token IDs into a ragged integer array."""
    packed = Ragged.of_bytes(ids)
    return Ragged(packed.values.view(TOKEN_ID), packed.offsets // TOKEN_ID.itemsize)


def encode_batches(
    tokenizer: WordBpeTokenizer, lexicon_name: str | None, batches: Batches
) -> Batches:
    """Map batches of ``row`` and ``text`` to ``row`` and ``ids``. This is the reusable executor side of ``encode``."""
    lexicon = (
        Transducer.mapped(SparkFiles.get(lexicon_name))
        if lexicon_name
        else Transducer.compile([])
    )
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        chunks, distinct_chunks = split_words(Ragged.of_bytes(batch["text"]))
        words, distinct_words = tokenizer.words(distinct_chunks)
        is_known, known_ids = lexicon.look_up(Ragged.of_bytes(distinct_words))
        ids = interleave_rows(
            is_known, known_ids, tokenizer.merge(distinct_words.filter(~is_known))
        )
        for level in words, chunks:
            ids = ids.take(level.values).joined(level.offsets)
        yield pa.record_batch({"row": batch["row"], "ids": ids.to_binary()})


def _distribute_lexicon(df: DataFrame, lexicon: str | None) -> str | None:
    """Distribute the lexicon file to every executor and return its ``SparkFiles`` name."""
    if lexicon:
        df.sparkSession.sparkContext.addFile(lexicon)
    return lexicon and lexicon.rpartition("/")[2]


def _map_in_arrow(
    df: DataFrame,
    input_col: Column,
    func: Callable[[Batches], Batches],
    keep: Sequence[str],
    **output_types: DataType,
) -> DataFrame:
    df = df.select(F.struct(*keep).alias("row"), input_col)
    return df.mapInArrow(func, struct(df.select("row").schema, **output_types)).select(
        "row.*", *output_types
    )


def _count_words(tokenizer: WordBpeTokenizer, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", _SLICE_BYTES):
        chunks, distinct_chunks = split_words(Ragged.of_bytes(batch["text"]))
        words, distinct_words = tokenizer.words(distinct_chunks)
        counts = np.bincount(words.values, np.bincount(chunks.values)[words.owners()])
        yield pa.record_batch(
            {"word": distinct_words, "count": counts.astype(np.int64)}
        )


def _decode(tokenizer: WordBpeTokenizer, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "ids"):
        yield pa.record_batch(
            {
                "row": batch["row"],
                "text": tokenizer.spell(unpack_token_ids(batch["ids"])),
            }
        )
