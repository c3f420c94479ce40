"""Cosine nearest-neighbour search using random-hyperplane locality-sensitive hashing (Charikar, STOC 2002).

A vector's signature records which side of each random hyperplane it lies on, so similar vectors tend to collide.
Vectors in the same bucket are compared with a matrix product, keeping only each vector's best match. Signature
length grows with the number of vectors to keep buckets small, and the number of hash tables is chosen to reach
the target recall. Oversized buckets are split into tiles across tasks and still searched exhaustively.

Identical vectors collide in every hash table and would skew the buckets. They are matched to each other directly,
and only one representative is added to the buckets as a candidate for other vectors.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.dedupe import deduplicate_by_max
from closebell.operators.keys import as_lookup
from closebell.sources.scratch import materialize, materialize_with_metrics

_MIN_SIGNATURE_BITS = 3
_MATCH_SCHEMA = "id string, neighbour string, similarity double"


def choose_lsh_parameters(
    num_vectors: int, tile_size: int, similarity: float, recall: float
) -> tuple[int, int]:
    """Return the signature bits and hash table count for a pair at ``similarity`` to collide with probability ``recall``."""
    num_bits = max(_MIN_SIGNATURE_BITS, (2 * num_vectors // tile_size).bit_length())
    collision_probability = (1 - math.acos(similarity) / math.pi) ** num_bits
    return num_bits, math.ceil(
        math.log(1 - recall) / math.log(1 - collision_probability)
    )


def find_nearest_by_cosine(
    vectors: DataFrame,
    similarity: float = 0.8,
    recall: float = 0.99,
    tile_size: int = 2_000,
    seed: int = 7,
) -> DataFrame:
    """Return each ``id`` with the best ``neighbour`` found and their ``similarity`` (within 1e-6), or nulls if none.

    ``vectors`` holds non-zero sparse vectors: a string ``id``, and arrays of int ``indices`` and double ``values``.
    The number of distinct indices must be small enough for a dense vector, e.g. one per calendar day.
    """
    vectors, metrics = materialize_with_metrics(vectors, count=F.count("*"))
    feature_indices = np.sort(
        [row[0] for row in vectors.select(F.explode("indices")).distinct().collect()]
    )
    num_bits, num_tables = choose_lsh_parameters(
        metrics["count"], tile_size, similarity, recall
    )
    hyperplanes = np.random.default_rng(seed).standard_normal(
        (len(feature_indices), num_tables, num_bits)
    )
    hashed = materialize(_compute_signatures(vectors, feature_indices, hyperplanes))

    unique_vectors = hashed.groupBy("digest", "buckets").agg(
        F.min("id").alias("first"), F.max("id").alias("last")
    )
    other_id = F.when(F.col("id") == F.col("first"), F.col("last")).otherwise(
        F.col("first")
    )
    duplicates = as_lookup(
        unique_vectors.filter(F.col("first") != F.col("last")).drop("buckets")
    )
    exact_matches = hashed.join(duplicates, "digest").select(
        "id", other_id.alias("neighbour"), F.lit(1.0).alias("similarity")
    )

    # Compute bucket sizes from IDs only, so vectors are replicated only in the final shuffle into tiles.
    tiles = _tiles(
        unique_vectors.select(
            F.col("first").alias("id"), F.explode("buckets").alias("bucket")
        ),
        tile_size,
    )
    tile_matches = _find_best_tile_matches(
        hashed.join(tiles, "id").select("id", "vector", F.inline("tiles"))
    )
    best_matches = deduplicate_by_max(
        exact_matches.union(tile_matches), ["id"], ["similarity", "neighbour"]
    )
    return best_matches.select("id", "neighbour", "similarity")


def _compute_signatures(
    vectors: DataFrame, feature_indices: np.ndarray, hyperplanes: np.ndarray
) -> DataFrame:
    """Return each ID with its dense unit ``vector`` as float32 bytes, their ``digest`` and a bucket per hash table."""
    _, num_tables, num_bits = hyperplanes.shape

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices = np.repeat(
                np.arange(len(batch)), batch["indices"].value_lengths().to_numpy()
            )
            dense = np.zeros((len(batch), len(feature_indices)))
            dense[
                row_indices,
                np.searchsorted(feature_indices, batch["indices"].flatten()),
            ] = batch["values"].flatten()
            dense /= np.abs(dense).max(axis=1, keepdims=True)
            dense /= np.linalg.norm(dense, axis=1, keepdims=True)
            signatures = (np.tensordot(dense, hyperplanes, axes=1) > 0) @ (
                1 << np.arange(num_bits)
            )
            vector_bytes = [row.tobytes() for row in dense.astype(np.float32)]
            buckets = list(signatures * num_tables + np.arange(num_tables))
            yield pa.record_batch(
                {"id": batch["id"], "vector": vector_bytes, "buckets": buckets}
            )

    hashed = vectors.mapInArrow(
        hash_batches, "id string, vector binary, buckets array<long>"
    )
    return hashed.withColumn("digest", F.unhex(F.sha2("vector", 256)))


def _tiles(members: DataFrame, tile_size: int) -> DataFrame:
    """Assign ``tiles`` to each ID by splitting buckets into blocks of about ``tile_size``, one tile per block pair."""
    block_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("parts")
    )
    block = F.pmod(F.xxhash64("id"), "parts")

    def build_tile_key(other_block: Column) -> Column:
        return F.struct(
            "bucket",
            F.array(F.least(block, other_block), F.greatest(block, other_block)).alias(
                "tile"
            ),
        )

    tiles = F.flatten(
        F.collect_list(
            F.transform(F.sequence(F.lit(0), F.col("parts") - 1), build_tile_key)
        )
    )
    return (
        members.join(as_lookup(block_counts), "bucket")
        .groupBy("id")
        .agg(tiles.alias("tiles"))
    )


def _find_best_tile_matches(tiles: DataFrame) -> DataFrame:
    """Find each vector's nearest neighbour within each tile, excluding itself."""

    def find_best_matches(tile: pa.Table) -> pa.Table:
        # Sort by ID to break ties deterministically.
        tile = tile.sort_by("id")
        dense = np.frombuffer(b"".join(tile["vector"].to_pylist()), np.float32).reshape(
            len(tile), -1
        )
        cosines = dense @ dense.T
        np.fill_diagonal(cosines, -np.inf)
        best_indices = cosines.argmax(axis=1)
        is_singleton = np.full(len(tile), len(tile) == 1)
        similarities = np.einsum(
            "ij,ij->i", dense, dense[best_indices], dtype=np.float64
        ).clip(-1, 1)
        return pa.table(
            {
                "id": tile["id"],
                "neighbour": tile["id"].take(pa.array(best_indices, mask=is_singleton)),
                "similarity": pa.array(similarities, mask=is_singleton),
            }
        )

    return tiles.groupBy("bucket", "tile").applyInArrow(
        find_best_matches, _MATCH_SCHEMA
    )
