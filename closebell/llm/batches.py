"""Represent Arrow batches as flat NumPy arrays for vectorized text processing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

WHITESPACE = b" \t\n\v\f\r"


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[Sequence[int]], dtype: np.dtype) -> "Ragged":
        return cls.of_lengths(
            np.fromiter(chain.from_iterable(rows), dtype), [len(row) for row in rows]
        )

    @classmethod
    def of_bytes(cls, column: pa.Array) -> "Ragged":
        """Build a ragged byte array from a string or binary column. Nulls become empty rows."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        lengths = self.lengths()[row_indices]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        value_indices = np.repeat(self.offsets[row_indices] - offsets[:-1], lengths)
        value_indices += np.arange(len(value_indices))
        return Ragged(self.values[value_indices], offsets)

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate rows ``group_offsets[i]:group_offsets[i + 1]`` into output row ``i``."""
        return Ragged(self.values, self.offsets[group_offsets])

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array with the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def interleave_rows(mask: np.ndarray, first: Ragged, second: Ragged) -> Ragged:
    """Interleave rows, taking the next row from ``first`` where ``mask`` is true and from ``second`` otherwise."""
    combined = Ragged.of_lengths(
        np.append(first.values, second.values),
        np.append(first.lengths(), second.lengths()),
    )
    return combined.take(
        np.where(mask, np.cumsum(mask), mask.sum() + np.cumsum(~mask)) - 1
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 2**20
) -> Batches:
    """Yield batch slices with about ``size`` bytes of ``column`` each, to bound a task's memory usage."""
    for batch in batches:
        bounds = (
            np.flatnonzero(
                np.diff(np.cumsum(pc.binary_length(batch[column]).fill_null(0)) // size)
            )
            + 1
        )
        yield from (
            batch.slice(start, end - start)
            for start, end in pairwise([0, *bounds, len(batch)])
            if end > start
        )
    # The Python worker is reused across tasks, and Arrow's pool would otherwise retain freed memory.
    pa.default_memory_pool().release_unused()


def lower_ascii(texts: Ragged) -> Ragged:
    return Ragged(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.offsets
    )


def is_in_bytes(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_set``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def split_words(
    texts: Ragged, separators: bytes = WHITESPACE
) -> tuple[Ragged, pa.Array]:
    """Split texts on ``separators``. Return each text's word indices and the dictionary of distinct words."""
    is_word_byte = ~is_in_bytes(texts.values, separators)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = texts.offsets[:-1][texts.lengths() > 0]
    is_word_start[text_starts] = is_word_byte[text_starts]
    word_bytes = np.compress(is_word_byte, texts.values)
    words = Ragged(
        word_bytes,
        np.append(
            np.flatnonzero(np.compress(is_word_byte, is_word_start)), len(word_bytes)
        ),
    )
    encoded = words.to_binary().dictionary_encode()
    return (
        Ragged.of_lengths(encoded.indices.to_numpy(), texts.count_where(is_word_start)),
        encoded.dictionary,
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view of every 8-byte sliding window as a little-endian uint64."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=1)
