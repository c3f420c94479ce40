"""Vector bin packing of examples into training sequences, using the dot-product heuristic (Panigrahy et al., 2011)."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.llm.batches import Batches, Ragged, slice_batches
from closebell.llm.bpe import TOKEN_ID, WordBpeTokenizer
from closebell.llm.documents import document_id, text_or_empty
from closebell.llm.tokens import (
    encode,
    encode_batches,
    unpack_token_ids,
    token_ids_literal,
    token_count,
)

EOS_TOKEN_ID = 1
MAX_POOL_PIECES = 1024
# Plain text can be split anywhere, but smaller gaps are not worth splitting a document for.
MIN_GAP_TOKENS = 16

_NUMERIC_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "loss_tokens",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_SEQUENCES_PER_BATCH = 256


class SequenceLimits(NamedTuple):
    """Maximum number of tokens, segments (example pieces) and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


def build_instruction_examples(
    pairs: DataFrame, tokenizer: WordBpeTokenizer, end_id: int = EOS_TOKEN_ID
) -> DataFrame:
    """Build an example from each row's ``prompt``, ``response`` and ``end_id``, masking the prompt from the loss."""
    prompts = encode(
        pairs.withColumn("text", F.col("prompt")),
        tokenizer,
        keep=("doc_id", "response"),
    )
    encoded = encode(
        prompts.toDF("doc_id", "text", "prompt"), tokenizer, keep=("doc_id", "prompt")
    )
    mask = F.repeat(F.lit("\0"), token_count(F.col("prompt")).cast("int")).cast(
        "binary"
    )
    return encoded.select(
        "doc_id",
        F.concat("prompt", "ids", token_ids_literal(end_id)).alias("ids"),
        mask.alias("loss_mask"),
    )


def pack_examples(
    examples: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    min_gap_tokens: int | None = None,
    pool_pieces: int = MAX_POOL_PIECES,
) -> DataFrame:
    """Pack examples into sequences that satisfy all ``limits``, assigning each token to exactly one piece.

    An example has a ``doc_id``, binary ``ids`` and a ``loss_mask`` with a zero byte for each token excluded from the
    loss; tokens not covered by a short or null mask count towards the loss. An example is split only if it exceeds a
    limit on its own or, when ``min_gap_tokens`` is set, to fill a gap of at least that size that no whole piece fits.

    Each task buffers up to ``pool_pieces`` pieces and fills one sequence at a time. Among the pieces that fit, it picks
    the one whose demand has the largest dot product with the remaining capacity, both normalised by the limits. There
    is no shuffle, and each task sorts its examples first, so tie-breaking is deterministic across retries.

    Returns one row per piece, with ``doc_id``, ``start``, ``length``, ``loss_tokens``, ``doc_tokens``, ``sequence_id``,
    ``offset``, ``ids`` and ``loss_mask``. Sequence ids are unique but not consecutive. Each input row is a separate
    example, even with a null or duplicate ``doc_id``. Null or empty ``ids`` yield no pieces. Other columns are ignored.
    """
    rows = examples.select(document_id(), "ids", "loss_mask")
    return _packed(rows, _read_examples, limits, min_gap_tokens, pool_pieces)


def pack_documents(
    documents: DataFrame,
    tokenizer: WordBpeTokenizer,
    limits: SequenceLimits = SequenceLimits(),
    min_gap_tokens: int | None = MIN_GAP_TOKENS,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and pack as in ``pack_examples``, with no loss masking.

    Tokenization matches ``encode`` and runs in the same pass. A null or empty text becomes a one-token example.
    """
    rows = documents.select(document_id(), text_or_empty())
    return _packed(
        rows,
        partial(_encode_examples, tokenizer, end_id),
        limits,
        min_gap_tokens,
        MAX_POOL_PIECES,
    )


def assemble_sequences(
    pieces: DataFrame,
    sequence_length: int = SequenceLimits().tokens,
    padding_id: int = 0,
) -> DataFrame:
    """Return each sequence's ``ids`` and ``loss_mask``, padded to ``sequence_length``, and its piece ``lengths``."""

    def concat_and_pad(name: str, bytes_per_token: int, padding: Column) -> Column:
        concatenated = F.aggregate(
            f"pieces.{name}", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
        )
        return F.rpad(concatenated, sequence_length * bytes_per_token, padding).alias(
            name
        )

    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "ids", "loss_mask"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            concat_and_pad("ids", TOKEN_ID.itemsize, token_ids_literal(padding_id)),
            concat_and_pad("loss_mask", 1, F.lit(b"\0")),
            F.col("pieces.length").alias("lengths"),
        )
    )


class _Piece(NamedTuple):
    partition: int
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray
    bears_loss: np.ndarray

    @classmethod
    def whole(
        cls, ids: np.ndarray, mask: Sequence[int], partition: int, doc_id: int | None
    ) -> "_Piece":
        loss_mask = np.ones(len(ids), bool)
        loss_mask[: len(mask)] = mask[: len(ids)]
        return cls(partition, doc_id, len(ids), 0, ids, loss_mask)

    def demand(self) -> tuple[int, int, int]:
        return len(self.ids), 1, int(np.count_nonzero(self.bears_loss))

    def cut(self, capacity: SequenceLimits) -> tuple["_Piece", "_Piece"]:
        """Split into a copy of the longest prefix that fits ``capacity``, and the remainder."""
        end = int(
            np.searchsorted(
                np.cumsum(self.bears_loss[: capacity.tokens]),
                capacity.loss_tokens,
                side="right",
            )
        )
        head = self._replace(
            ids=self.ids[:end].copy(), bears_loss=self.bears_loss[:end].copy()
        )
        return head, self._replace(
            start=self.start + end, ids=self.ids[end:], bears_loss=self.bears_loss[end:]
        )


class _PiecePool:
    """Buffer of pieces waiting to be packed, with their demand vectors stored as matrix columns."""

    def __init__(self, limits: SequenceLimits, size: int) -> None:
        self.pieces: list[_Piece] = []
        self._demands = np.empty((len(limits), size))
        self._scale = 1 / np.square(limits, dtype=float)

    def add(self, piece: _Piece) -> None:
        self._demands[:, len(self.pieces)] = piece.demand()
        self.pieces.append(piece)

    def take_best(self, capacity: SequenceLimits) -> _Piece:
        """Pop the piece with the largest dot product among those that fit, or with the smallest if none fits."""
        demands = self._demands[:, : len(self.pieces)]
        dot_products = (self._scale * capacity) @ demands
        fits = (demands[0] <= capacity.tokens) & (demands[2] <= capacity.loss_tokens)
        best_index = np.argmax(np.where(fits, dot_products, -dot_products))
        demands[:, best_index] = demands[:, -1]
        self.pieces[best_index], self.pieces[-1] = (
            self.pieces[-1],
            self.pieces[best_index],
        )
        return self.pieces.pop()


_ExampleReader = Callable[[Batches], Iterator[_Piece]]


def _packed(
    rows: DataFrame,
    reader: _ExampleReader,
    limits: SequenceLimits,
    min_gap_tokens: int | None,
    pool_pieces: int,
) -> DataFrame:
    if min(*limits, pool_pieces) < 1:
        raise ValueError("Every limit and the pool must be at least 1")
    metadata = F.struct(F.spark_partition_id().alias("partition"), "doc_id")
    rows = (
        rows.sortWithinPartitions(*rows.columns)
        .withColumn("row", metadata)
        .drop("doc_id")
    )
    schema = ", ".join(
        [
            *(f"{name} long" for name in _NUMERIC_COLUMNS),
            "ids binary",
            "loss_mask binary",
        ]
    )
    return rows.mapInArrow(
        lambda batches: _pack_partition(
            reader(batches), limits, min_gap_tokens, pool_pieces
        ),
        schema,
    )


def _read_examples(batches: Batches) -> Iterator[_Piece]:
    for batch in slice_batches(batches, "ids"):
        masks = Ragged.of_bytes(batch["loss_mask"]).rows()
        for metadata, ids, mask in zip(
            batch["row"].to_pylist(),
            unpack_token_ids(batch["ids"]).rows(),
            masks,
            strict=True,
        ):
            yield _Piece.whole(ids, mask, **metadata)


def _encode_examples(
    tokenizer: WordBpeTokenizer, end_id: int, batches: Batches
) -> Iterator[_Piece]:
    for batch in encode_batches(tokenizer, None, batches):
        for metadata, ids in zip(
            batch["row"].to_pylist(), unpack_token_ids(batch["ids"]).rows(), strict=True
        ):
            yield _Piece.whole(np.append(ids, TOKEN_ID.type(end_id)), [], **metadata)


def _split_to_limits(
    examples: Iterator[_Piece], limits: SequenceLimits
) -> Iterator[_Piece]:
    for remainder in examples:
        while len(remainder.ids):
            head, remainder = remainder.cut(limits)
            yield head


def _fill_sequence(
    pool: _PiecePool, capacity: SequenceLimits, min_gap_tokens: int | None
) -> Iterator[_Piece]:
    while pool.pieces and capacity.tokens and capacity.segments:
        piece = pool.take_best(capacity)
        head, remainder = piece.cut(capacity)
        if len(remainder.ids):
            if min_gap_tokens is None or len(head.ids) < max(min_gap_tokens, 1):
                pool.add(piece)
                return
            pool.add(remainder)
        yield head
        capacity = SequenceLimits(
            *(
                available - used
                for available, used in zip(capacity, head.demand(), strict=True)
            )
        )


def _pack_partition(
    examples: Iterator[_Piece],
    limits: SequenceLimits,
    min_gap_tokens: int | None,
    pool_pieces: int,
) -> Batches:
    pending = _split_to_limits(examples, limits)
    pool = _PiecePool(limits, pool_pieces)
    rows = []
    for sequence_index in count():
        for piece in islice(pending, pool_pieces - len(pool.pieces)):
            pool.add(piece)
        if rows and (not pool.pieces or sequence_index % _SEQUENCES_PER_BATCH == 0):
            types = [pa.int64()] * len(_NUMERIC_COLUMNS) + [pa.binary()] * 2
            yield pa.record_batch(
                list(map(pa.array, zip(*rows, strict=True), types)),
                [*_NUMERIC_COLUMNS, "ids", "loss_mask"],
            )
            rows = []
        if not pool.pieces:
            return
        offset = 0
        for piece in _fill_sequence(pool, limits, min_gap_tokens):
            length, _, loss_tokens = piece.demand()
            numeric_values = (
                piece.doc_id,
                piece.start,
                length,
                loss_tokens,
                piece.doc_tokens,
                piece.partition << 32 | sequence_index,
            )
            rows.append(
                (
                    *numeric_values,
                    offset,
                    piece.ids.tobytes(),
                    piece.bears_loss.tobytes(),
                )
            )
            offset += length
