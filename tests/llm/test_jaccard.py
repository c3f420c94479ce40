import random

import numpy as np
import pytest

from closebell.llm import jaccard
from closebell.llm.batches import Ragged
from closebell.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicates,
)
from closebell.llm.prefix_tree import PrefixTree
from tests.llm.rows import (
    sort_rows_null_safe,
    documents,
    apply_random_edits,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)


def brute_force(rows: list[tuple], similarity: SimilarityConfig) -> list[tuple]:
    """Return each row's ID, shingle count, connected component ID and degree by comparing all pairs."""
    width, shingle_sets = similarity.width, []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, 1))
            }
            - {()}
        )
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if j != i and a and 100 * len(a & b) >= similarity.percent * len(a | b)
        ]
        for i, a in enumerate(shingle_sets)
    ]
    results = []
    for index, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in adjacency[node]
            } - visited
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        results.append(
            (doc_id, len(shingle_sets[index]), component_id, len(adjacency[index]))
        )
    return results


def corpus() -> list[tuple]:
    words = [f"w{i}" for i in range(400)]
    page = generate_text(1, 150)
    boilerplate = generate_text(2, 120)
    texts = [
        *(apply_random_edits(page, seed, seed % 6) for seed in range(70)),
        *(
            apply_random_edits(apply_random_edits(page, 99, 4), seed, seed % 3)
            for seed in range(20)
        ),
        *(f"{boilerplate} {generate_text(100 + seed, 3 * seed)}" for seed in range(15)),
        *(" ".join(words[start : start + 60]) for start in range(0, 200, 5)),
        *(" ".join(words[300:end]) for end in (354, 344, 335)),
        *("Two  Words", "two\twords", "two words too", "ÉCOLE", "école", page.upper()),
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *edge_case_rows()]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_texts=8), SimilarityConfig(50, 2, 16)],
)
def test_components_and_link_counts_match_brute_force_across_block_sizes(
    spark, similarity
):
    result_df = near_duplicates(
        with_clashing_columns(documents(spark, corpus())), similarity
    )
    assert sort_rows_null_safe(
        result_df.select("doc_id", "n_shingles", "component_id", "n_links").collect()
    ) == sort_rows_null_safe(brute_force(corpus(), similarity))


def test_deduplication_keeps_one_document_per_component_and_all_blank_documents(spark):
    rows = corpus()
    similarity = SimilarityConfig(block_texts=8)
    input_df = with_clashing_columns(documents(spark, rows))
    deduped_df = drop_near_duplicates(input_df, similarity)
    rows_with_results = zip(rows, brute_force(rows, similarity), strict=True)
    assert deduped_df.dtypes == input_df.dtypes
    assert sort_rows_null_safe(
        deduped_df.select("doc_id", "text").collect()
    ) == sort_rows_null_safe(
        {row for row, result in rows_with_results if result[0] == result[2]}
    )


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(80, 1, 12), SimilarityConfig(60, 1, 40)]
)
def test_small_sets_of_varying_size_sharing_many_buckets_match_brute_force(
    spark, similarity
):
    rng = random.Random(similarity.percent)
    words = [f"w{i}" for i in range(30)]
    weights = [0.85**rank for rank in range(len(words))]
    rows = [
        (doc_id, " ".join(rng.choices(words, weights, k=rng.randint(1, 60))))
        for doc_id in range(500)
    ]
    result_df = near_duplicates(documents(spark, rows), similarity).drop(
        "text", "lang", "source", "n_chars"
    )
    assert sort_rows_null_safe(result_df.collect()) == sort_rows_null_safe(
        brute_force(rows, similarity)
    )


def test_avoids_pairwise_comparison_of_pages_sharing_a_template(spark, monkeypatch):
    def spy_on_tiles(*args):
        tiles_df = original_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    original_tiles = jaccard._tiles
    tile_row_counts = []
    monkeypatch.setattr(jaccard, "_tiles", spy_on_tiles)
    # The template makes up 85% of each page, so pages are near-duplicates of it but not of each other.
    template = generate_text(1, 174)
    similarity = SimilarityConfig(block_texts=8)
    rows = [
        (0, template),
        *(
            (doc_id, f"{template} n{doc_id} {generate_text(doc_id + 1, 29)}")
            for doc_id in range(1, 400)
        ),
    ]
    result_df = near_duplicates(documents(spark, rows), similarity).drop(
        "text", "lang", "source", "n_chars"
    )
    assert sort_rows_null_safe(result_df.collect()) == sort_rows_null_safe(
        brute_force(rows, similarity)
    )
    assert sum(tile_row_counts) < 2 * len(rows)


@pytest.mark.parametrize("seed", range(20))
def test_prefix_tree_reports_each_similar_candidate_pair_once(seed):
    rng = np.random.default_rng(seed)
    weights = rng.integers(1, 5, 9)
    membership = rng.random((40, 9)) < 0.85
    sizes = membership @ weights + rng.integers(0, 3, 40)
    candidate_mask = rng.random((25, 15)) < 0.95
    paths = [np.flatnonzero(row).tolist() for row in membership]
    match_counts = np.zeros(candidate_mask.shape, int)
    tree = PrefixTree(paths[:25], sizes[:25], weights)
    for indexed_ids, probe_ids in tree.similar(
        Ragged.of_rows(paths[25:], np.int64), sizes[25:], 70, candidate_mask
    ):
        match_counts[np.ix_(indexed_ids, probe_ids)] += 1
    overlap = (membership[:25] * weights) @ membership[25:].T
    assert (
        match_counts
        == candidate_mask
        & (100 * overlap >= 70 * (sizes[:25, None] + sizes[25:] - overlap))
    ).all()
