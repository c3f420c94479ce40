"""A byte-pair encoding (BPE) tokenizer with end-of-word suffixes and exact, vectorized merging."""

import heapq
import json
import os
import re
import string
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from closebell.llm.batches import Ragged, interleave_rows

TOKEN_ID = np.dtype("<u4")
DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
MAX_COMMON_WORD_LENGTH = 64

# Preprocessing a tokenizer file must specify: NFC normalization, lowercasing, and word splitting that drops whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin, Greek and Cyrillic letters whose NFC and lowercase forms are the same in every Unicode version.
PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-Ωα-ωЀ-џ"
_PLAIN_CHUNK_PATTERN = f"^[{PLAIN_LETTERS}]*[[:punct:]]*$"


class WordBpeTokenizer:
    """A BPE tokenizer loaded from a ``tokenizers`` file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

    The file is read on the driver, and the tokenizer is serialized with the tasks.
    """

    def __init__(self, path: str | os.PathLike | None = None) -> None:
        spec = json.loads(
            Path(
                path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
            ).read_bytes()
        )
        if not _is_supported(spec):
            raise ValueError(
                f"{path} is not a lower-casing byte-pair tokenizer with marked word ends"
            )
        vocab = spec["model"]["vocab"]
        word_suffix = spec["model"]["end_of_word_suffix"]
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | special_tokens).items()
        }
        merges = np.array(
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in spec["model"]["merges"]
            ]
        )

        self._spellings = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )
        self._byte_ids = np.array(
            [
                [vocab[char + suffix] for char in _bytes_to_unicode()]
                for suffix in ("", word_suffix)
            ]
        )
        self._ranks = pd.Index(merges[:, 0] << 32 | merges[:, 1])
        self._merged = merges[:, 2]
        self._special_ids = {
            token.encode(): token_id for token, token_id in special_tokens.items()
        }
        self._special = re.compile(
            f"({'|'.join(map(re.escape, sorted(special_tokens, key=len, reverse=True))) or '(?!)'})"
        )
        # Delegate uncommon characters to the tokenizers library, whose Unicode tables differ from Python's.
        self._normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self._splitter = pre_tokenizers.Split(
            Regex(_WORD_PATTERN), "removed", invert=True
        )

    def words(self, chunks: pa.Array) -> tuple[Ragged, pa.Array]:
        """Normalize and pre-tokenize whitespace-delimited chunks of text.

        Return each chunk's word indices and the dictionary of distinct words.
        """
        chunks = _decode_utf8(chunks)
        is_plain = pc.match_substring_regex(chunks, _PLAIN_CHUNK_PATTERN).to_numpy(
            zero_copy_only=False
        )
        lowered = pc.utf8_lower(chunks.filter(is_plain))
        letter_lengths = pc.binary_length(pc.ascii_rtrim(lowered, string.punctuation))
        lowered = Ragged.of_bytes(lowered)
        part_lengths = np.column_stack(
            [letter_lengths, lowered.lengths() - letter_lengths]
        )
        fallback_rows = [
            self._words_of(chunk) for chunk in chunks.filter(~is_plain).to_pylist()
        ]

        plain_words = Ragged.of_lengths(
            lowered.values, part_lengths[part_lengths > 0]
        ).to_binary()
        fallback_words = pa.array(
            [word for words in fallback_rows for word in words], pa.binary()
        )
        encoded = pa.concat_arrays([plain_words, fallback_words]).dictionary_encode()
        word_indices = np.split(encoded.indices.to_numpy(), [len(plain_words)])
        word_counts = np.count_nonzero(part_lengths, axis=1), [
            len(words) for words in fallback_rows
        ]
        return (
            interleave_rows(
                is_plain, *map(Ragged.of_lengths, word_indices, word_counts)
            ),
            encoded.dictionary,
        )

    def merge(self, words: pa.Array) -> Ragged:
        """Encode each word's bytes as token IDs by repeatedly merging the leftmost lowest-ranked pair."""
        is_special = pc.is_in(words, pa.array(self._special_ids.keys(), pa.binary()))
        use_fallback = pc.or_(
            is_special, pc.greater(pc.binary_length(words), MAX_COMMON_WORD_LENGTH)
        )
        use_fallback = use_fallback.to_numpy(zero_copy_only=False)
        fallback_ids = Ragged.of_rows(
            [self._merge_one(word) for word in words.filter(use_fallback).to_pylist()],
            TOKEN_ID,
        )
        return interleave_rows(
            use_fallback,
            fallback_ids,
            self._merge_together(Ragged.of_bytes(words.filter(~use_fallback))),
        )

    def spell(self, ids: Ragged) -> pa.Array:
        """Decode each row of IDs to space-separated tokens, skipping unknown IDs."""
        in_vocab = ids.values < len(self._spellings)
        ids = (
            ids
            if in_vocab.all()
            else Ragged.of_lengths(ids.values[in_vocab], ids.count_where(in_vocab))
        )
        return pc.binary_join(
            pa.LargeListArray.from_arrays(
                ids.offsets, self._spellings.take(ids.values)
            ),
            " ",
        )

    def _words_of(self, chunk: str) -> list[str]:
        words = []
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                words.append(part)
            else:
                words += [
                    word
                    for word, _ in self._splitter.pre_tokenize_str(
                        self._normalizer.normalize_str(part)
                    )
                ]
        return words

    def _merge_together(self, words: Ragged) -> Ragged:
        """Run vectorized BPE. Each iteration applies one merge to every word that still has a mergeable pair."""
        is_last = np.zeros(len(words.values), bool)
        is_last[words.offsets[1:] - 1] = True
        ids = self._byte_ids[is_last.view(np.uint8), words.values]
        keep_mask = np.ones(len(is_last), bool)
        indices = np.arange(len(ids))
        ranks = self._pair_ranks(ids, np.roll(ids, -1), is_last)
        while len(indices):
            starts = np.flatnonzero(np.roll(is_last[indices], 1))
            min_ranks, left = np.divmod(
                np.minimum.reduceat(ranks << 32 | np.arange(len(indices)), starts),
                1 << 32,
            )
            can_merge = min_ranks < len(self._merged)
            left, right = left[can_merge], left[can_merge] + 1
            ids[indices[right]], keep_mask[indices[left]] = (
                self._merged[min_ranks[can_merge]],
                False,
            )
            for first, second in (left - 1, right), (right, (right + 1) % len(indices)):
                ranks[first] = self._pair_ranks(
                    ids[indices[first]], ids[indices[second]], is_last[indices[first]]
                )
            active_mask = np.repeat(can_merge, np.diff(starts, append=len(indices)))
            active_mask[left] = False
            indices = np.compress(active_mask, indices)
            ranks = np.compress(active_mask, ranks)
        return Ragged.of_lengths(
            ids[keep_mask].astype(TOKEN_ID), words.count_where(keep_mask)
        )

    def _pair_ranks(
        self, left: np.ndarray, right: np.ndarray, crosses_word_boundary: np.ndarray
    ) -> np.ndarray:
        ranks = self._ranks.get_indexer(left << 32 | right)
        return np.where((ranks < 0) | crosses_word_boundary, len(self._merged), ranks)

    def _merge_one(self, word: bytes) -> list[int]:
        """Run BPE on one word, using a heap of pairs over a linked list for near-linear time on very long words."""
        if word in self._special_ids:
            return [self._special_ids[word]]
        ids = [
            *self._byte_ids[0, list(word[:-1])].tolist(),
            int(self._byte_ids[1, word[-1]]),
            None,
        ]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))
        heap = []

        def push_pair(pos: int) -> None:
            if ids[pos] is not None and ids[next_pos[pos]] is not None:
                if (pair := ids[pos] << 32 | ids[next_pos[pos]]) in self._ranks:
                    heapq.heappush(
                        heap,
                        (self._ranks.get_loc(pair), pos, ids[pos], ids[next_pos[pos]]),
                    )

        for pos in range(len(word)):
            push_pair(pos)
        while heap:
            rank, pos, left, right = heapq.heappop(heap)
            if ids[pos] == left and ids[right_pos := next_pos[pos]] == right:
                ids[pos], ids[right_pos] = int(self._merged[rank]), None
                next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
                push_pair(prev_pos[pos])
                push_pair(pos)
        return [token_id for token_id in ids if token_id is not None]


def _decode_utf8(chunks: pa.Array) -> pa.Array:
    """Decode UTF-8, replacing invalid bytes with U+FFFD, since Spark strings can hold arbitrary bytes."""
    try:
        return chunks.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [chunk.decode(errors="replace") for chunk in chunks.to_pylist()]
        )


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    special_options = ("normalized", "single_word", "lstrip", "rstrip")
    return (
        (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _PRE_TOKENIZERS
        and spec["decoder"] is None
        and bool(model.get("end_of_word_suffix"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in special_options
        )
    )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable, otherwise the next code point from U+0100."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return [
        chr(0x100 + non_printable.index(byte) if byte in non_printable else byte)
        for byte in range(256)
    ]
