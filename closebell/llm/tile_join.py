"""Per-task Jaccard similarity join. A tile pairs two blocks of a bucket's texts, or one block with itself."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from closebell.llm.batches import Batches, Ragged
from closebell.llm.prefix_tree import PrefixTree


class _TileMember(NamedTuple):
    """A text in a tile. Each row of ``elements`` holds a document frequency, an element ID and a weight.

    Two texts are compared only in the first shared bucket where either is a host. ``visited`` and ``hosted`` list
    the earlier buckets, including the text's cluster, in which it was a member and a host respectively.
    """

    tile: list[int]
    block: int
    text_id: int
    size: int
    copies: int
    is_host: bool
    visited: list[int]
    hosted: list[int]
    elements: np.ndarray


def join_tiles(percent: int, batches: Batches) -> Batches:
    """Yield each matched ``text_id`` with its match count (``links``) and minimum connected text ID (``reach``).

    Results are per tile, and the input must be sorted by tile.
    """
    for (_, left_block, right_block), members in groupby(
        _read_members(batches), lambda member: member.tile
    ):
        members = sorted(members, key=lambda member: member.block)
        left_count = sum(member.block == left_block for member in members)
        if left_block == right_block and left_count > 1:
            yield _join_members(members, slice(None), slice(None), percent)
        elif 0 < left_count < len(members):
            yield _join_members(
                members, slice(left_count), slice(left_count, None), percent
            )


def _read_members(batches: Batches) -> Iterator[_TileMember]:
    for batch in batches:
        elements = np.column_stack(batch["elements"].flatten().flatten())
        elements = Ragged.of_lengths(elements, batch["elements"].value_lengths())
        yield from map(
            _TileMember,
            *(batch[name].to_pylist() for name in _TileMember._fields[:-1]),
            elements.rows()
        )


def _join_members(
    members: Sequence[_TileMember], build: slice, probe: slice, percent: int
) -> pa.RecordBatch:
    text_ids, sizes, copies = np.array(
        [(member.text_id, member.size, member.copies) for member in members]
    ).T
    paths, weights = _rank_elements(members)
    tree = PrefixTree(paths[build], sizes[build], weights)
    mask = _unresolved_mask(members[build], members[probe])
    if build == probe:
        leaf_ranks = np.argsort(tree.order)
        mask &= leaf_ranks[:, None] < leaf_ranks

    match_counts = np.zeros(len(members), np.int64)
    component_ids = text_ids.copy()
    for build_rows, probe_offsets in tree.similar(
        Ragged.of_rows(paths[probe], np.int64), sizes[probe], percent, mask
    ):
        probe_rows = probe_offsets + (probe.start or 0)
        match_counts[build_rows] += copies[probe_rows].sum()
        match_counts[probe_rows] += copies[build_rows].sum()
        ids_to_merge = np.append(component_ids[build_rows], component_ids[probe_rows])
        if ids_to_merge.min() != ids_to_merge.max():
            component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
    return pa.record_batch(
        {"text_id": text_ids, "links": match_counts, "reach": component_ids}
    ).filter(match_counts > 0)


def _rank_elements(
    members: Sequence[_TileMember],
) -> tuple[list[list[int]], np.ndarray]:
    """Return each member's sorted element ranks (global order, most frequent first) and the weight of each rank."""
    doc_freqs, element_ids, weights = np.concatenate(
        [member.elements for member in members]
    ).T
    _, first_indices, inverse = np.unique(
        element_ids, return_index=True, return_inverse=True
    )
    by_rank = np.argsort(-doc_freqs[first_indices], kind="stable")
    ranks = Ragged.of_lengths(
        np.argsort(by_rank)[inverse], [len(member.elements) for member in members]
    )
    return [np.sort(path).tolist() for path in ranks.rows()], weights[
        first_indices[by_rank]
    ]


def _unresolved_mask(
    build: Sequence[_TileMember], probe: Sequence[_TileMember]
) -> np.ndarray:
    mask = np.logical_or.outer(
        *([member.is_host for member in side] for side in (build, probe))
    )
    for mask_view, host_side, other_side in (mask, build, probe), (
        mask.T,
        probe,
        build,
    ):
        members_by_bucket = _index_members_by_bucket(
            member.visited for member in other_side
        )
        for bucket, host_indices in _index_members_by_bucket(
            member.hosted for member in host_side
        ).items():
            mask_view[np.ix_(host_indices, members_by_bucket[bucket])] = False
    return mask


def _index_members_by_bucket(
    member_buckets: Iterable[list[int]],
) -> dict[int, list[int]]:
    members_by_bucket = defaultdict(list)
    for member_index, buckets in enumerate(member_buckets):
        for bucket in buckets:
            members_by_bucket[bucket].append(member_index)
    return members_by_bucket
