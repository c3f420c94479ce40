"""Per-shard suffix arrays by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and permuted LCP arrays."""

import numpy as np

from closebell.llm.batches import sliding_uint64_view

_PENDING_SLOT = -1


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the bytes, in lexicographic order of the suffixes."""
    return _sort_suffixes(np.append(data + np.uint16(1), np.uint16(0)))[1:]


def build_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, by offset, the longest common prefix (LCP) length of each suffix and its ``suffix_array`` predecessor.

    If the same byte precedes both suffixes, the value is one less than at the previous offset. Only the remaining,
    irreducible, values are computed by direct comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    previous = np.full(size, size)
    previous[suffix_array[1:]] = suffix_array[:-1]
    byte_before = np.append(np.int16(-1), data)
    irreducible = np.flatnonzero(byte_before[:-1] != byte_before[previous])
    match_ends = np.zeros(size, np.int64)
    match_ends[irreducible] = irreducible + _common_prefix_lengths(
        data, irreducible, previous[irreducible]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _common_prefix_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    uint64_view = sliding_uint64_view(np.append(data, np.zeros(8, np.uint8)))
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    pairs = np.arange(len(left))
    offset = 0
    while len(pairs):
        diff_bits = (
            uint64_view[left[pairs] + offset] ^ uint64_view[right[pairs] + offset]
        )
        trailing_zero_bits = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1)))
        lengths[pairs] += trailing_zero_bits // 8
        offset += 8
        pairs = pairs[(diff_bits == 0) & (max_lengths[pairs] > offset)]
    return np.minimum(lengths, max_lengths)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of ``symbols``, which must end with a unique 0 sentinel."""
    counts = np.bincount(symbols)
    if counts.max() == 1:
        return np.argsort(symbols, kind="stable")
    is_s_type = _s_type_mask(symbols)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    buckets = _SuffixBuckets(symbols, is_s_type, counts)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    lms_indices = np.full(len(symbols), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_indices[
        buckets.induce(lms_positions[np.argsort(symbols[lms_positions], kind="stable")])
    ]
    ranks = _rank_lms_substrings(
        symbols, lms_positions, np.compress(lms_order >= 0, lms_order)
    )
    return buckets.induce(lms_positions[_sort_suffixes(ranks)])


def _s_type_mask(symbols: np.ndarray) -> np.ndarray:
    run_ends = np.flatnonzero(symbols[1:] != symbols[:-1])
    return np.append(
        np.repeat(
            symbols[run_ends] < symbols[run_ends + 1], np.diff(run_ends, prepend=-1)
        ),
        True,
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, which runs from one LMS position to the next."""
    starts = lms_positions[lms_order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[lms_order] + 1
    differs = lengths[1:] != lengths[:-1]
    pairs, offset = np.flatnonzero(~differs), 0
    while len(pairs):
        mismatch = (
            symbols[starts[pairs] + offset] != symbols[starts[pairs + 1] + offset]
        )
        differs[pairs[mismatch]] = True
        offset += 1
        pairs = pairs[~mismatch & (lengths[pairs] > offset)]
    ranks = np.zeros(len(lms_positions), np.min_scalar_type(differs.sum()))
    ranks[lms_order[1:]] = np.cumsum(differs)
    return ranks


class _SuffixBuckets:
    """Suffix array bucket layout: one bucket per first symbol, with L-type suffixes before S-type suffixes."""

    def __init__(
        self, symbols: np.ndarray, is_s_type: np.ndarray, counts: np.ndarray
    ) -> None:
        self.symbols = symbols
        self.counts = counts
        self.ends = np.cumsum(counts)
        s_type_counts = np.bincount(
            np.compress(is_s_type, symbols), minlength=len(counts)
        )
        sub_bucket_sizes = np.column_stack(
            [counts - s_type_counts, s_type_counts]
        ).ravel()
        self.holds_smaller = np.repeat(
            np.tile([False, True], len(counts)), sub_bucket_sizes
        )
        # Bucket of the suffix one position earlier if it is L-type (larger) or S-type (smaller) respectively, else 0.
        self.larger_before = np.roll(symbols * ~is_s_type, 1)
        self.smaller_before = np.roll(symbols * is_s_type, 1)

    def induce(self, lms_suffixes: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the order of ``lms_suffixes``."""
        size = len(self.symbols)
        lms_buckets = self.symbols[lms_suffixes]
        suffix_array = np.where(self.holds_smaller, 0, _PENDING_SLOT)
        free_slots = self.ends - np.cumsum(
            np.bincount(lms_buckets, minlength=len(self.ends))
        )
        suffix_array[free_slots[lms_buckets] + np.arange(len(lms_suffixes))] = (
            lms_suffixes
        )
        _induce_suffixes(suffix_array, self.larger_before, self.ends - self.counts)
        suffix_array[1:][self.holds_smaller[1:]] = _PENDING_SLOT
        _induce_suffixes(suffix_array[::-1], self.smaller_before, size - self.ends)
        return suffix_array


def _induce_suffixes(
    suffix_array: np.ndarray, bucket_before: np.ndarray, heads: np.ndarray
) -> None:
    """Scan ``suffix_array`` and, for each entry, insert the suffix one position earlier at the head of its bucket.

    Entries before the next pending slot can no longer change, so they are processed as one vectorized chunk.
    """
    position, lookahead = 0, 256
    while position < len(suffix_array):
        chunk = suffix_array[position : position + lookahead]
        if chunk[first_pending := chunk.argmin()] == _PENDING_SLOT:
            chunk = chunk[:first_pending]
        position = position + len(chunk)
        lookahead = 4 * len(chunk) + 256
        buckets = bucket_before[chunk]
        source_indices = buckets.argsort(kind="stable")[
            len(buckets) - np.count_nonzero(buckets) :
        ]
        buckets = buckets[source_indices].astype(np.intp)
        slots = heads[buckets] + np.arange(len(buckets)) - buckets.searchsorted(buckets)
        suffix_array[slots] = chunk[source_indices] - 1
        heads[buckets] = slots + 1
