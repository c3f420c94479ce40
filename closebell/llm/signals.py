"""Count-based text quality signals. Words are split on ASCII whitespace, and lines on line feeds."""

import string

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from closebell.llm.batches import (
    WHITESPACE,
    Ragged,
    is_in_bytes,
    slice_batches,
    split_words,
)

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_non_letters",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_REPEAT_NGRAM_SIZE = 3


def text_signals(text: Column) -> Column:
    """Return a struct of ``SIGNALS`` computed over the whole text. All counts are 0 for null or empty text.

    ``word_chars`` counts code points in words. ``n_capitals`` counts A-Z, and ``n_non_letters`` counts ASCII digits and
    punctuation. Blank lines are ignored, and a line is a duplicate if it equals an earlier one. ``n_repeat_words``
    counts the words covered by trigrams that occur more than once in the text, including the first occurrence.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in SIGNALS))
    def signals_udf(texts: pa.Array) -> pa.Array:
        batches = slice_batches([pa.record_batch({"text": texts})], "text")
        return pa.concat_arrays(
            [_compute_signals(Ragged.of_bytes(batch["text"])) for batch in batches]
        )

    # Mark the UDF nondeterministic so Spark does not duplicate the call in every filter on its result.
    return signals_udf.asNondeterministic()(text)


def _compute_signals(texts: Ragged) -> pa.StructArray:
    def count_bytes(byte_set: bytes) -> np.ndarray:
        return texts.count_where(is_in_bytes(texts.values, byte_set))

    words, _ = split_words(texts)
    lines_by_text = [
        [line for line in text.tobytes().split(b"\n") if line.strip()]
        for text in texts.rows()
    ]
    signals = {
        "n_words": words.lengths(),
        "word_chars": texts.lengths() - count_bytes(WHITESPACE + _CONTINUATION_BYTES),
        "n_symbols": count_bytes(_SYMBOLS),
        "n_capitals": count_bytes(string.ascii_uppercase.encode()),
        "n_non_letters": count_bytes((string.digits + string.punctuation).encode()),
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_repeat_words": words.count_where(_repeated_ngram_mask(words)),
    }
    return pa.StructArray.from_arrays(
        [pa.array(signals[name], pa.int64()) for name in SIGNALS], SIGNALS
    )


def _repeated_ngram_mask(words: Ragged) -> np.ndarray:
    row_ids = words.owners()
    starts = np.flatnonzero(
        row_ids[_REPEAT_NGRAM_SIZE - 1 :] == row_ids[: 1 - _REPEAT_NGRAM_SIZE]
    )
    ngram_ids = row_ids[starts]
    for shift in range(_REPEAT_NGRAM_SIZE):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(row_ids) + words.values[starts + shift],
            size_hint=len(starts),
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    mask = np.zeros(len(row_ids), bool)
    mask[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return mask
