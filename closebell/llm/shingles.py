"""Convert texts to sets of shingles (hashed word n-grams)."""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from closebell.llm.batches import (
    Batches,
    Ragged,
    lower_ascii,
    slice_batches,
    split_words,
)

_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5BB)


def build_shingle_sets(texts: DataFrame, width: int, share: float = 1.0) -> DataFrame:
    """Return ``text_id``, ``copies``, the full set ``size`` and the ``shingles`` in the lowest ``share`` of hash space.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``width`` words has one
    shingle, and a text with no words has none. Hashes are 64-bit, and collisions matter only within a pair of texts.
    """
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    hash_batches = partial(_hash_shingles, width, max_hash)
    schema = "text_id long, copies long, size long, shingles array<long>"
    return texts.select("text_id", "copies", "text").mapInArrow(hash_batches, schema)


def _hash_shingles(width: int, greatest: np.uint64, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", 4 * 2**20):
        words, vocabulary = split_words(lower_ascii(Ragged.of_bytes(batch["text"])))
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)),
            np.uint64,
        )
        sets = [
            _distinct_shingles(hashes[word_ids], width) for word_ids in words.rows()
        ]
        sets = Ragged.of_lengths(
            np.concatenate(sets), [len(shingles) for shingles in sets]
        )
        in_sample = sets.values <= greatest
        sampled = Ragged.of_lengths(
            np.compress(in_sample, sets.values).view(np.int64),
            sets.count_where(in_sample),
        )
        shingles = pa.ListArray.from_arrays(
            sampled.offsets.astype(np.int32), sampled.values
        )
        passthrough_cols = {name: batch[name] for name in ("text_id", "copies")}
        yield pa.record_batch(
            {**passthrough_cols, "size": sets.lengths(), "shingles": shingles}
        )


def _distinct_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(len(word_hashes) - width + 1, 1)
    shingles = word_hashes[:count]
    for shift in range(1, min(width, len(word_hashes))):
        shingles = shingles * _HASH_MULTIPLIER + word_hashes[shift : shift + count]
    shingles = np.sort(shingles)
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
