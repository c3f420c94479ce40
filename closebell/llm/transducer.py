"""A memory-mappable minimal acyclic finite-state transducer from words to token IDs (Mihov and Maurel, 2000)."""

import os
from collections.abc import Iterable, Sequence
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from closebell.llm.batches import Ragged

Entry = tuple[bytes, tuple[int, ...]]

# Every word is terminated by this byte, which never occurs in UTF-8, so the transducer has a single final state.
_END_OF_WORD = 0xFF
_FIELD_TYPES = ("<u8", "<i8", "<u4", "<u4", "<u4")


class Transducer(NamedTuple):
    """Maps a word to token IDs by concatenating the arc outputs along its byte path. The start state is stored last.

    Each state has four 64-bit ``labels`` bitmaps, with a bit set for each byte that has an outgoing arc. Arcs are
    numbered in bit order, and ``first_arcs`` holds the index of each bitmap's first arc.
    """

    labels: np.ndarray
    output_offsets: np.ndarray
    outputs: np.ndarray
    first_arcs: np.ndarray
    targets: np.ndarray

    @classmethod
    def compile(cls, entries: Iterable[Entry]) -> "Transducer":
        """Build a transducer that emits IDs as early as possible and merges equivalent states to share suffixes."""
        states: dict[tuple, int] = {(): 0}

        def build_state(
            subtree_entries: Sequence[Entry], depth: int, num_emitted: int
        ) -> int:
            arcs = []
            for byte, branch in groupby(subtree_entries, lambda entry: entry[0][depth]):
                branch = list(branch)
                output_prefix = (
                    commonprefix([ids for _, ids in branch])
                    if len(branch) > 1
                    else branch[0][1]
                )
                target = (
                    0
                    if byte == _END_OF_WORD
                    else build_state(branch, depth + 1, len(output_prefix))
                )
                arcs.append((byte, output_prefix[num_emitted:], target))
            return states.setdefault(tuple(arcs), len(states))

        build_state(
            sorted((word + bytes([_END_OF_WORD]), ids) for word, ids in entries), 0, 0
        )
        has_arc = np.zeros(256 * len(states), bool)
        has_arc[
            [
                256 * state_id + byte
                for arcs, state_id in states.items()
                for byte, _, _ in arcs
            ]
        ] = True
        labels = np.packbits(has_arc, bitorder="little").view("<u8")
        outputs = Ragged.of_rows(
            [output for arcs in states for _, output, _ in arcs], np.uint32
        )
        first_arcs = np.cumsum(
            np.bitwise_count(labels), dtype=np.uint32
        ) - np.bitwise_count(labels)
        targets = np.array(
            [target for arcs in states for _, _, target in arcs], np.uint32
        )
        return cls(labels, outputs.offsets, outputs.values, first_arcs, targets)

    @classmethod
    def mapped(cls, path: str | os.PathLike) -> "Transducer":
        """Memory-map a local file serialized with ``to_bytes``. All tasks on a machine share its pages."""
        contents = np.memmap(path, mode="r")
        lengths = np.frombuffer(contents, "<i8", len(_FIELD_TYPES))
        fields, offset = [], lengths.nbytes
        for dtype, length in zip(_FIELD_TYPES, lengths, strict=True):
            fields.append(np.frombuffer(contents, dtype, length, offset))
            offset += fields[-1].nbytes
        return cls(*fields)

    def to_bytes(self) -> bytes:
        fields = [
            field.astype(dtype) for field, dtype in zip(self, _FIELD_TYPES, strict=True)
        ]
        return b"".join(
            part.tobytes()
            for part in [np.array([len(field) for field in fields], "<i8"), *fields]
        )

    def state_count(self) -> int:
        return len(self.labels) // 4

    def look_up(self, words: Ragged) -> tuple[np.ndarray, Ragged]:
        """Return a mask of known words and their token IDs. Lookup is vectorized across words, one byte per step."""
        words = Ragged.of_lengths(
            np.insert(words.values, words.offsets[1:], _END_OF_WORD),
            words.lengths() + 1,
        )
        arc_by_position = np.full(len(words.values), -1)
        positions = words.offsets[:-1]
        states = np.full(len(positions), self.state_count() - 1)
        while len(positions):
            input_bytes = words.values[positions]
            bitmap_indices = 4 * states + (input_bytes >> 6)
            bits = np.uint64(1) << (input_bytes & 63)
            labels = self.labels[bitmap_indices]
            has_arc = (labels & bits) != 0
            arcs = self.first_arcs[bitmap_indices] + np.bitwise_count(
                labels & (bits - 1)
            )
            arc_by_position[positions[has_arc]] = arcs[has_arc]
            is_active = has_arc & (input_bytes != _END_OF_WORD)
            positions = positions[is_active] + 1
            states = self.targets[arcs[is_active]]
        is_known = arc_by_position[words.offsets[1:] - 1] >= 0
        paths = Ragged(arc_by_position, words.offsets).take(np.flatnonzero(is_known))
        return is_known, Ragged(self.outputs, self.output_offsets).take(
            paths.values
        ).joined(paths.offsets)
