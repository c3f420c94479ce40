"""Jaccard similarity join of two bounded blocks of sets: one is indexed in a prefix tree and the other probes it."""

from collections.abc import Iterator, Sequence
from itertools import groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np

from closebell.llm.batches import Ragged


class _Node(NamedTuple):
    """Tree node covering the indexed sets in ``[first, last)``, whose common prefix ends with ``edge``."""

    first: int
    last: int
    edge: list[int]
    next_rank: int
    smallest: int
    largest: int
    longest_rest: int
    children: list["_Node"]


class PrefixTree:
    """Path-compressed prefix tree over sets of weighted elements, each stored as a path of ascending ranks.

    A set's size may exceed its path weight because of elements unique to that set. ``order`` lists the sets
    in leaf order, so the sets under any node form a contiguous range of it.
    """

    def __init__(
        self, paths: Sequence[list[int]], sizes: np.ndarray, weights: np.ndarray
    ) -> None:
        self.order = np.array(sorted(range(len(paths)), key=paths.__getitem__))
        self._weights = weights
        self._roots: list[_Node] = []
        paths, sizes = [paths[index] for index in self.order], sizes[
            self.order
        ].tolist()
        path_weights = [weights[path].sum() for path in paths]
        stack = [(self._roots, 0, len(paths), 0, 0)]
        while stack:
            siblings, first, last, depth, prefix_weight = stack.pop()
            edge = commonprefix([paths[first][depth:], paths[last - 1][depth:]])
            depth, prefix_weight = (
                depth + len(edge),
                prefix_weight + weights[edge].sum(),
            )
            next_rank = paths[first][depth - 1] + 1 if depth else 0
            set_sizes = sizes[first:last]
            max_suffix_weight = max(path_weights[first:last]) - prefix_weight
            siblings.append(
                node := _Node(
                    first,
                    last,
                    edge,
                    next_rank,
                    min(set_sizes),
                    max(set_sizes),
                    max_suffix_weight,
                    [],
                )
            )
            if last - first > 1:
                stack += [
                    (node.children, *branch, depth, prefix_weight)
                    for branch in _iter_branches(paths, first, last, depth)
                ]

    def similar(
        self,
        probes: Ragged,
        sizes: np.ndarray,
        threshold_pct: int,
        candidate_mask: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield groups of indexed sets and probes in which every indexed set is similar to every probe.

        Each similar pair selected by ``candidate_mask[indexed, probe]`` appears exactly once. All probes traverse
        the tree together, and the overlap with a prefix is computed once for all sets sharing it. For each probe, a
        subtree is pruned if the suffixes cannot reach ``threshold_pct``, and emitted whole if the prefix already does.
        """
        num_ranks = len(self._weights)
        membership = np.zeros((num_ranks, len(sizes)), bool)
        membership[probes.values, probes.owners()] = True
        element_keys = probes.owners() * num_ranks + probes.values
        cum_weights = np.concatenate([[0], np.cumsum(self._weights[probes.values])])
        cum_weights_at_end = cum_weights[probes.offsets[1:]]
        cum_candidates = np.cumsum(
            np.vstack([np.zeros(len(sizes), bool), candidate_mask[self.order]]),
            axis=0,
            dtype=np.int32,
        )

        stack = [(root, np.arange(len(sizes)), 0) for root in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + np.einsum(
                "e,ep->p", self._weights[node.edge], membership[node.edge][:, active]
            )
            num_candidates = (cum_candidates[node.last] - cum_candidates[node.first])[
                active
            ]
            # Two sets are similar if 100 * overlap >= threshold_pct * (size_a + size_b - overlap).
            all_match = (100 + threshold_pct) * overlap >= threshold_pct * (
                sizes[active] + node.largest
            )
            all_match &= num_candidates == node.last - node.first
            if all_match.any():
                yield self.order[node.first : node.last], active[all_match]
            if node.children:
                suffix_weight = (
                    cum_weights_at_end[active]
                    - cum_weights[
                        element_keys.searchsorted(active * num_ranks + node.next_rank)
                    ]
                )
                max_overlap = overlap + np.minimum(suffix_weight, node.longest_rest)
                may_match = (
                    (100 + threshold_pct) * max_overlap
                    >= threshold_pct * (sizes[active] + node.smallest)
                ) & (num_candidates > 0)
                if (may_match := may_match & ~all_match).any():
                    active, overlap = active[may_match], overlap[may_match]
                    stack += [(child, active, overlap) for child in node.children]


def _iter_branches(
    paths: Sequence[list[int]], first: int, last: int, depth: int
) -> Iterator[tuple[int, int]]:
    """Yield ranges of sorted paths with the same rank at index ``depth``. An exhausted path gets its own range."""
    for _, branch in groupby(
        range(first, last), lambda index: paths[index][depth : depth + 1] or index
    ):
        indices = list(branch)
        yield indices[0], indices[-1] + 1
