"""Exact substring deduplication using sharded suffix arrays (based on Lee et al., 2022).

A window is a substring of ``length`` bytes within one text. Its anchor (minimizer) is the minimum hash of its
k-grams, so equal windows have equal anchors. Consecutive windows with the same anchor form a segment.

1. Deduplicate identical texts. A duplicated text of at least ``length`` bytes is marked as repeated in full.
2. Count anchors and prune segments whose anchor is unique, since they cannot contain a repeated window.
3. Partition the remaining segments into small shards by anchor. A suffix array per shard groups equal windows.
4. Salt skewed anchors across shards. Each of those shards emits its distinct windows once for a cross-shard count.
"""

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.batches import Batches, Ragged, sliding_uint64_view, slice_batches
from closebell.llm.documents import (
    deduplicate_texts,
    unpack_row,
    rewritten,
    join_text_results,
)
from closebell.llm.expressions import let
from closebell.llm.joins import lookup_join
from closebell.llm.storage import Store, stored, workspace
from closebell.llm.suffix_array import build_permuted_lcp, build_suffix_array

WINDOW_BYTES = 200
SHARD_BYTES = 2 * 2**20

_WINDOWS_PER_SEGMENT = 256
_WINDOWS_PER_STEP = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SEPARATOR_BYTE = b"\xff"


def find_repeats(
    documents: DataFrame, length: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``spans``, the UTF-8 byte ranges covered by repeated windows, and ``kept``, the remaining bytes.

    A window is repeated if it also occurs at another position in any text; every occurrence is marked.
    Spans are maximal, sorted and end-exclusive. Returns one row per input row. Null, empty and short texts
    have no spans, and long texts are never truncated. IDs are ignored, so they may be null or duplicated;
    duplicate rows count as duplicate texts. Other columns are preserved unless they share a result column's name.
    """
    spans_df = _with_spans(documents, length, shard_bytes)
    return unpack_row(
        spans_df,
        spans=F.col("spans"),
        kept=_text_outside_spans(whole_characters=False).cast("binary"),
    )


def remove_repeats(
    documents: DataFrame, length: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from each text, keeping the input columns.

    Partially covered characters are also removed. Documents left with no text are dropped, but those that were
    already null or empty are kept.
    """
    df = _with_spans(documents, length, shard_bytes).withColumn(
        "rest", _text_outside_spans(whole_characters=True)
    )
    return rewritten(
        df.filter((F.size("spans") == 0) | (F.col("rest") != "")), F.col("rest")
    )


def _with_spans(documents: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    if length < 8:
        raise ValueError("Windows must be at least 8 bytes long")
    with workspace(documents.sparkSession) as store:
        texts = store(
            deduplicate_texts(documents).withColumn(
                "size", F.octet_length("text").cast("long")
            )
        )
        duplicates = texts.filter((F.col("copies") > 1) & (F.col("size") >= length))
        ranges = _search_shards(
            store(_find_candidate_segments(texts, length, store)),
            length,
            shard_bytes,
            store,
        )
        spans = _merged(ranges.union(duplicates.select("text_id", F.lit(0), "size")))
        results = texts.join(spans, "text_id", "left").filter(
            F.col("spans").isNotNull() | (F.col("copies") > 1)
        )
        results = stored(results.select("digest", "copies", "spans"))
    return join_text_results(documents, results).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def _find_candidate_segments(texts: DataFrame, length: int, store: Store) -> DataFrame:
    """Return the ``bytes`` of each segment whose anchor occurs more than once."""
    texts = texts.filter(F.col("size") >= length)
    schema = "text_id long, start long, windows long, anchor long, occurrences long"
    segments = texts.select("text_id", "text").mapInArrow(
        partial(_list_segments, length), schema
    )
    min_exprs = (F.min(name).alias(name) for name in ("text_id", "start", "windows"))
    anchors = segments.groupBy("anchor").agg(
        F.sum("occurrences").alias("occurrences"), *min_exprs
    )
    unique = anchors.filter(F.col("occurrences") == 1).groupBy("text_id")
    unique = store(
        unique.agg(
            F.collect_list("start").alias("alone"), F.sum("windows").alias("cleared")
        )
    )
    candidates = texts.join(unique, "text_id", "left").filter(
        ~F.col("cleared").eqNullSafe(F.col("size") - length + 1)
    )
    candidates = candidates.select(
        "text_id", "text", F.coalesce("alone", F.array()).alias("alone")
    )
    return candidates.mapInArrow(
        partial(_extract_segments, length),
        "text_id long, start long, anchor long, bytes binary",
    )


def _search_shards(
    segments: DataFrame, length: int, shard_bytes: int, store: Store
) -> DataFrame:
    """Return the ranges of repeated windows as ``text_id``, ``start`` and ``end``. Ranges may overlap."""
    rows_per_shard = max(1, shard_bytes // (length + length // 3))
    rows_per_salt = max(1, rows_per_shard // 2)
    anchor_counts = segments.groupBy("anchor").count()
    skewed_anchors = anchor_counts.filter(F.col("count") > rows_per_salt).select(
        "anchor", F.ceil(F.col("count") / rows_per_salt).alias("parts")
    )
    salt = F.pmod(F.xxhash64("text_id", "start"), "parts")
    shard = F.pmod(
        F.xxhash64("anchor", salt), F.lit(segments.count() // rows_per_shard + 1)
    )
    sharded = lookup_join(segments, skewed_anchors, anchor_counts).select(
        shard.alias("shard"),
        "text_id",
        "start",
        "bytes",
        F.col("parts").isNotNull().alias("crowded"),
    )
    results = "text_id long, start long, end long, window binary"
    results = store(
        sharded.groupBy("shard").applyInArrow(
            lambda table: _search_shard(length, table), results
        )
    )
    digests = results.filter(F.col("window").isNotNull())
    cross_shard = digests.withColumn(
        "shards", F.count("*").over(Window.partitionBy("window"))
    ).filter(F.col("shards") > 1)
    return (
        results.filter(F.col("window").isNull())
        .union(cross_shard.drop("shards"))
        .drop("window")
    )


def _merged(ranges: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent ranges into a ``spans`` array."""
    window_spec = Window.partitionBy("text_id").orderBy("start", "end")
    max_end = F.max("end").over(window_spec.rowsBetween(Window.unboundedPreceding, -1))
    labeled = ranges.withColumn("opens", F.col("start") > max_end).withColumn(
        "run", F.count_if("opens").over(window_spec)
    )
    runs = labeled.groupBy("text_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return runs.groupBy("text_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _text_outside_spans(whole_characters: bool) -> Column:
    """Return ``row.text`` with ``spans`` removed. The result may be invalid UTF-8 without ``whole_characters``."""

    def remove_spans(data: Column) -> Column:
        def align_to_char(position: Column, step: int) -> Column:
            positions = [position + step * distance for distance in range(4)]
            is_continuation = [
                F.substring(data, pos + 1, 1).between(F.lit(b"\x80"), F.lit(b"\xbf"))
                for pos in positions
            ]
            return F.coalesce(
                *(
                    F.when(~flag, pos)
                    for flag, pos in zip(is_continuation, positions, strict=True)
                ),
                position
            )

        def extract_gap(start: Column, end: Column) -> Column:
            if whole_characters:
                start = align_to_char(start, 1)
                end = align_to_char(end, -1)
            return F.substring(data, start + 1, end - start).cast("string")

        starts = F.array_prepend(F.col("spans.end").cast("array<int>"), 0)
        ends = F.array_append(F.col("spans.start").cast("array<int>"), F.length(data))
        return F.array_join(F.zip_with(starts, ends, extract_gap), "")

    return let(F.coalesce("row.text", F.lit("")).cast("binary"), remove_spans)


def _compute_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's anchor and whether it occurs at the start of the window."""
    hashes = sliding_uint64_view(data) * _HASH_MULTIPLIER
    kgram_size = 8
    while 6 * kgram_size <= length:
        left = hashes[:-kgram_size]
        hashes = (
            (left ^ (left >> np.uint64(29))) + hashes[kgram_size:]
        ) * _HASH_MULTIPLIER
        kgram_size = 2 * kgram_size
    hashes = min_hashes = hashes.view(np.int64)
    covered = 1
    kgrams_per_window = length - kgram_size + 1
    while covered < kgrams_per_window:
        step = min(covered, kgrams_per_window - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes, hashes[: len(min_hashes)] == min_hashes


def _segment_text(text: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays of segment starts, window counts, anchors and anchor occurrence counts (capped at 2)."""
    for offset in range(0, len(text) - length + 1, _WINDOWS_PER_STEP):
        anchors, at_start = _compute_anchors(
            text[offset : offset + _WINDOWS_PER_STEP + length - 1], length
        )
        is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        # If the minimum is unchanged after the anchor slides out, the anchor recurs: the text may be periodic here.
        recurs = at_start & ~is_boundary[1:]
        if recurs.any():
            positions = np.arange(len(is_boundary))
            is_boundary = (
                positions - np.maximum.accumulate(positions * is_boundary)
            ) % _WINDOWS_PER_SEGMENT == 0
        boundaries = np.flatnonzero(is_boundary)
        starts = boundaries[:-1]
        yield starts + offset, boundaries[1:] - starts, anchors[
            starts
        ], 1 + np.logical_or.reduceat(recurs, starts)


def _list_segments(length: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text", 8 * 2**20):
        chunks = [
            (np.full(len(segments[0]), text_id), *segments)
            for text_id, text in zip(
                batch["text_id"].to_pylist(),
                Ragged.of_bytes(batch["text"]).rows(),
                strict=True,
            )
            for segments in _segment_text(text, length)
        ]
        columns = [np.concatenate(column) for column in zip(*chunks, strict=True)]
        yield pa.record_batch(
            columns, ["text_id", "start", "windows", "anchor", "occurrences"]
        )


def _extract_segments(length: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches, "text"):
        texts, unique_starts = Ragged.of_bytes(batch["text"]).rows(), map(
            set, batch["alone"].to_pylist()
        )
        rows = [
            (
                text_id,
                start,
                anchor,
                text[start : start + num_windows + length - 1].tobytes(),
            )
            for text_id, text, excluded_starts in zip(
                batch["text_id"].to_pylist(), texts, unique_starts, strict=True
            )
            for segments in _segment_text(text, length)
            for start, num_windows, anchor, _ in np.column_stack(segments).tolist()
            if start not in excluded_starts
        ]
        if rows:
            yield pa.record_batch(
                list(map(list, zip(*rows, strict=True))),
                ["text_id", "start", "anchor", "bytes"],
            )


def _search_shard(length: int, segments: pa.Table) -> pa.Table:
    """Return the shard's repeated ranges, plus a ``window`` digest for each distinct window of a skewed anchor."""
    encoded = segments["bytes"].combine_chunks().dictionary_encode()
    row_variant_ids = encoded.indices.to_numpy()
    _, first_rows, variant_counts = np.unique(
        row_variant_ids, return_index=True, return_counts=True
    )
    variants = Ragged.of_bytes(
        pc.binary_join_element_wise(encoded.dictionary, b"", _SEPARATOR_BYTE)
    )
    positions, group_ids = _group_windows_by_content(variants, length)
    variant_ids = variants.owners()
    text_ids = segments["text_id"].to_numpy()
    segment_starts = segments["start"].to_numpy()

    is_repeated = np.zeros(len(variant_ids), bool)
    is_repeated[positions] = (
        np.bincount(group_ids, variant_counts[variant_ids[positions]])[group_ids] > 1
    )
    runs = np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2)
    ranges = runs - variants.offsets[variant_ids[runs[:, :1]]] + [0, length - 1]
    ranges = Ragged(ranges, np.searchsorted(runs[:, 0], variants.offsets)).take(
        row_variant_ids
    )
    starts, ends = ranges.values.T + segment_starts[ranges.owners()]
    range_cols = [
        text_ids[ranges.owners()],
        starts,
        ends,
        pa.nulls(len(starts), pa.binary()),
    ]

    distinct = positions[np.diff(group_ids, prepend=-1) != 0]
    distinct = distinct[
        segments["crowded"].to_numpy()[first_rows[variant_ids[distinct]]]
    ]
    rows = first_rows[variant_ids[distinct]]
    starts = distinct - variants.offsets[variant_ids[distinct]] + segment_starts[rows]
    digests = [
        blake2b(variants.values[pos : pos + length], digest_size=16).digest()
        for pos in distinct.tolist()
    ]
    digest_cols = [
        text_ids[rows],
        starts,
        starts + length,
        pa.array(digests, pa.binary()),
    ]
    return pa.concat_tables(
        pa.table(cols, ["text_id", "start", "end", "window"])
        for cols in (range_cols, digest_cols)
    )


def _group_windows_by_content(
    segments: Ragged, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window positions in the delimited segments, sorted by content, and group IDs for equal windows."""
    suffix_array = build_suffix_array(segments.values)
    group_ids = np.cumsum(
        (build_permuted_lcp(segments.values, suffix_array) < length)[suffix_array]
    )
    is_window = np.arange(len(suffix_array)) + length < np.repeat(
        segments.offsets[1:], segments.lengths()
    )
    return np.compress(is_window[suffix_array], suffix_array), np.compress(
        is_window[suffix_array], group_ids
    )
