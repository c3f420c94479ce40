import math

import numpy as np
import pytest

from closebell.llm.nearest import find_nearest_neighbours
from tests.llm.rows import sort_rows_null_safe, with_clashing_columns


def brute_force(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {}
    for vec_id, vector in rows:
        if (
            vec_id is not None
            and any(vector or [])
            and all(x is not None and math.isfinite(x) for x in vector)
        ):
            vectors[vec_id] = max(vector, vectors.get(vec_id, vector))
    results = []
    for query_id, query in vectors.items():
        scores = {
            vec_id: float(np.cumsum(np.multiply(query, vector))[-1])
            for vec_id, vector in vectors.items()
            if query_id % 5 == 0 and vec_id != query_id and len(vector) == len(query)
        }
        nearest_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        ]
    return results


@pytest.mark.parametrize("k, block_rows", [(7, 8192), (7, 40), (1000, 100)])
def test_nearest_neighbours_match_brute_force(spark, k, block_rows):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(200, 16)) * rng.lognormal(size=(200, 1))
    # These vectors differ by far less than 8-bit quantisation can resolve.
    similar_vectors = 5 * random_vectors[0] + rng.normal(size=(60, 16)) / 10_000
    vectors = (
        rng.permutation(
            [*random_vectors, *similar_vectors, *[9 * random_vectors[1]] * 120]
        )
        .astype(np.float32)
        .tolist()
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None] + [1.0] * 15,
        [math.nan] * 16,
        [-math.inf] + [1.0] * 15,
    ]
    rows = [
        *enumerate(vectors),
        *((1000 + 5 * n, vector) for n, vector in enumerate(invalid_vectors)),
    ]
    rows += [
        (None, vectors[0]),
        (0, vectors[0]),
        (5, vectors[1]),
        (-5, [1.0, 2.0]),
        (-4, [3.0, -1.0]),
        (-10, [1.0]),
    ]
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    )
    result_df = find_nearest_neighbours(
        embeddings_df.filter("vec_id % 5 = 0"), embeddings_df, k, block_rows
    )
    assert sort_rows_null_safe(result_df.collect()) == sort_rows_null_safe(
        brute_force(rows, k)
    )
