"""Exact nearest neighbour search by inner product, using a block matrix join and error-bounded int8 quantisation."""

import heapq
from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from closebell.llm.batches import Batches
from closebell.llm.storage import stored

BLOCK_ROWS = 8192

_PRODUCTS_PER_STEP = 2**19
_QUERIES_PER_BATCH = 1024
_MAX_QUANTIZED_VALUE = 127
_ROUNDING_TOLERANCE = 1e-9
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have ``vec_id`` and ``embedding`` columns and are hash-partitioned into blocks of about ``block_rows``
    rows. Each pair of query and candidate blocks forms a tile. Quantised inner products give lower and upper bounds
    on each score, and a pair is pruned if its upper bound is below the query's k-th largest lower bound. The remaining
    pairs are rescored in double precision and the per-tile results are heap-merged. The bounds always hold, so the
    result is identical to a brute-force search.

    Ranks start at 1, with ties broken by the smaller id. Candidates with the query's id or a different dimension are
    skipped. Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or contains a null or
    non-finite value. Duplicate ids keep the lexicographically largest vector. Other columns are ignored.
    """
    if min(k, block_rows) < 1:
        raise ValueError("k and the block size must be at least 1")
    queries, candidates = stored(_clean_vectors(queries)), stored(
        _clean_vectors(candidates)
    )
    n_query_blocks, n_candidate_blocks = (
        df.count() // block_rows + 1 for df in (queries, candidates)
    )
    queries = queries.select(
        "*",
        _assign_block(n_query_blocks).alias("across"),
        _explode_blocks(n_candidate_blocks).alias("down"),
    )
    candidates = candidates.select(
        "*",
        _explode_blocks(n_query_blocks).alias("across"),
        _assign_block(n_candidate_blocks).alias("down"),
    )
    tiles = queries.groupBy("across", "down").cogroup(
        candidates.groupBy("across", "down")
    )
    schema = from_arrow_schema(_NEIGHBOURS_SCHEMA)
    tile_top_k = tiles.applyInArrow(
        lambda left, right: _search_tile(k, left, right), schema
    )
    merged = (
        tile_top_k.repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(partial(_merge_top_k, k), schema)
    )
    ranked = merged.select(
        "query_id", F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "found")
    )
    neighbour_columns = F.col("found.ids").alias("vec_id"), F.col("found.scores").alias(
        "score"
    )
    return ranked.select(
        "query_id", (F.col("place") + 1).alias("rank"), *neighbour_columns
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid = vectors.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    return valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max("embedding").alias("embedding")
    )


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.hash("vec_id"), F.lit(n_blocks))


def _explode_blocks(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


class _Block(NamedTuple):
    """Vectors approximated by ``scales`` times int8 ``codes``, with L2 quantisation error bounded by ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantised(cls, table: pa.Table, dim: int) -> "_Block":
        table = table.filter(
            pc.equal(pc.list_value_length(table["embedding"]), dim)
        ).sort_by("vec_id")
        vectors = (
            pc.list_flatten(table["embedding"])
            .to_numpy()
            .astype(float)
            .reshape(-1, dim)
        )
        scales = np.abs(vectors).max(axis=1) / _MAX_QUANTIZED_VALUE
        scaled = vectors / scales[:, None]
        codes = np.rint(scaled).astype(np.int8)
        norms, errors = (
            scales * np.linalg.norm(matrix, axis=1)
            for matrix in (scaled, scaled - codes)
        )
        return cls(
            table["vec_id"].to_numpy(),
            vectors,
            codes,
            scales,
            norms,
            errors + _ROUNDING_TOLERANCE * norms,
        )

    def rows(self, indices: slice | np.ndarray) -> "_Block":
        return _Block(*(field[indices] for field in self))

    def first_copies(self, max_copies: int) -> "_Block":
        """Keep the ``max_copies`` smallest ids per distinct vector, since other duplicates always rank below them."""
        _, group_ids = np.unique(self.vectors, axis=0, return_inverse=True)
        order = np.argsort(group_ids, kind="stable")
        return self.rows(order[_rank_within_groups(group_ids[order]) < max_copies])


def _rank_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - sorted_keys.searchsorted(sorted_keys)


def _search_tile(k: int, query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
    results = []
    dims = (
        set(pc.unique(pc.list_value_length(table["embedding"])).to_pylist())
        for table in (query_table, candidate_table)
    )
    for dim in set.intersection(*dims):
        queries = _Block.quantised(query_table, dim)
        candidates = _Block.quantised(candidate_table, dim).first_copies(k + 1)
        # NumPy matmul is only fast for floats. Use a float type that represents every dot product of codes exactly.
        exact_dtype = (
            np.float32 if dim * _MAX_QUANTIZED_VALUE**2 < 2**24 else np.float64
        )
        candidates = candidates._replace(codes=candidates.codes.astype(exact_dtype))
        chunk_size = max(1, _PRODUCTS_PER_STEP // len(candidates.ids))
        for start in range(0, len(queries.ids), chunk_size):
            chunk = queries.rows(slice(start, start + chunk_size))
            results.append(
                _rerank_candidates(
                    k, chunk, candidates, *_prune_candidates(k, chunk, candidates)
                )
            )
    return pa.Table.from_batches(results, _NEIGHBOURS_SCHEMA)


def _prune_candidates(
    k: int, queries: _Block, candidates: _Block
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that could be in the top ``k``, given their score bounds."""
    estimates = (
        (queries.codes @ candidates.codes.T)
        * candidates.scales
        * queries.scales[:, None]
    )
    # Bound the score error by applying the Cauchy-Schwarz inequality to each side's quantisation error.
    quantised_norm_bounds = candidates.norms + candidates.errors
    margins = np.column_stack([queries.norms, queries.errors]) @ [
        candidates.errors,
        quantised_norm_bounds,
    ]
    is_not_self = queries.ids[:, None] != candidates.ids
    lower_bounds = np.where(is_not_self, estimates - margins, -np.inf)
    kth_index = max(len(candidates.ids) - k, 0)
    lower_bounds.partition(kth_index, axis=1)
    return np.nonzero(
        is_not_self & (estimates + margins >= lower_bounds[:, [kth_index]])
    )


def _rerank_candidates(
    k: int, queries: _Block, candidates: _Block, rows: np.ndarray, columns: np.ndarray
) -> pa.RecordBatch:
    # Sum components in a fixed order so that identical vectors get identical scores in every tile.
    components = zip(queries.vectors.T, candidates.vectors.T, strict=True)
    scores = sum(left[rows] * right[columns] for left, right in components)
    ids = candidates.ids[columns]
    top_k = np.lexsort((ids, -scores, rows))[_rank_within_groups(rows) < k]
    offsets = rows[top_k].searchsorted(np.arange(len(queries.ids) + 1)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values[top_k]) for values in (ids, scores)
    )
    return pa.record_batch([queries.ids, *list_arrays], schema=_NEIGHBOURS_SCHEMA)


def _merge_top_k(k: int, batches: Batches) -> Batches:
    def merge_by_query() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for query_id, tile_results in groupby(rows, itemgetter("query_id")):
            top_k = []
            for tile_result in tile_results:
                candidates = zip(tile_result["scores"], tile_result["ids"], strict=True)
                top_k = list(
                    islice(
                        heapq.merge(
                            top_k, candidates, key=lambda pair: (-pair[0], pair[1])
                        ),
                        k,
                    )
                )
            yield {
                "query_id": query_id,
                "ids": [pair[1] for pair in top_k],
                "scores": [pair[0] for pair in top_k],
            }

    results = merge_by_query()
    while rows := list(islice(results, _QUERIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(rows, _NEIGHBOURS_SCHEMA)
