"""Tests distributed operators against brute-force results, with size thresholds lowered to cover every code path."""

import statistics
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.operators.chains import resolve_chains
from closebell.operators.components import connected_components
from closebell.operators.dedupe import deduplicate_by_max
from closebell.operators.keys import anti_join
from closebell.operators.median import count_sum_median
from closebell.operators.neighbours import find_nearest_by_cosine
from closebell.operators.timeline import (
    as_of,
    assign_range_slices,
    number_rows,
    build_validity_periods,
    with_previous_value,
)
from closebell.sources.scratch import materialize
from tests.builders import utc_timestamp, collect_sorted

WEEK = timedelta(weeks=1)


def test_deduplicate_by_max_keeps_whole_rows_and_ranks_nulls_lowest(spark):
    rows = [
        ("a", None, 9),
        ("a", 1, None),
        ("a", 1, None),
        ("b", None, None),
        (None, 2, 2),
        (None, 2, 3),
    ]
    deduplicated_df = deduplicate_by_max(
        spark.createDataFrame(rows, "key string, x int, y int"),
        ["key"],
        ["x", "y"],
        n=F.count("*"),
    )
    assert collect_sorted(deduplicated_df) == [
        (None, 2, 3, 2),
        ("a", 1, None, 3),
        ("b", None, None, 1),
    ]


def test_anti_join_handles_null_and_duplicate_right_keys(spark):
    left_df, right_df = (
        spark.createDataFrame(keys, "string")
        for keys in (["a", "A", "a ", "A"], ["a", "a", None])
    )
    assert collect_sorted(anti_join(left_df, right_df, "value")) == ["A", "A", "a "]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(60)] + [
        ("hub", f"spoke{n}") for n in range(40)
    ]
    edges += [tuple(map(str, rng.sample(range(80), 2))) for _ in range(45)] * 2
    components = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )

    actual_df = connected_components(spark.createDataFrame(edges, "a string, b string"))
    members_df = actual_df.groupBy("component").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    assert collect_sorted(members_df, "nodes") == sorted(
        map(sorted, set(components.values()))
    )


def _traverse_links(links: dict[str, tuple[str | None, int]], start: str) -> tuple:
    visited, node = [], start
    while node in links and node not in visited:
        visited.append(node)
        node = links[node][0]
    state = "complete" if node is None else "loop" if node in visited else "broken"
    return (
        start,
        state,
        len(visited),
        sum(links[name][1] for name in visited),
        node if state == "broken" else None,
    )


def test_resolves_complete_broken_merging_and_cyclic_chains(spark):
    rng = Random(5)
    links = {
        f"n{n}": (rng.choice([None, *(f"n{m}" for m in range(44))]), n)
        for n in range(40)
    }
    links |= {f"long{n}": (f"long{n + 1}" if n < 70 else None, 2) for n in range(71)}
    links |= {
        f"lasso{n}": (f"lasso{n + 1}" if n < 30 else "lasso11", n) for n in range(31)
    }
    links["itself"] = ("itself", 7)
    rows = [(node, *link) for node, link in links.items()]
    resolved_df = resolve_chains(
        spark.createDataFrame(rows, "node string, next string, weight int")
    )
    assert collect_sorted(resolved_df) == sorted(
        _traverse_links(links, node) for node in links
    )


@pytest.mark.parametrize("rows_per_task", [2, 1_000])
def test_medians_are_exact(spark, rows_per_task):
    rng = Random(7)
    groups = {
        "one": [4.0],
        "far apart": [0.0, 1e300],
        "mostly zero": [0.0] * 30 + [1.0, 2.0],
        "close": [1e6 + n * 1e-9 for n in range(40)],
        "signed": [rng.uniform(-5, 5) for _ in range(101)],
        "skewed": [rng.lognormvariate(10, 3) for _ in range(200)],
    }
    df = spark.createDataFrame(
        [(key, x) for key, values in groups.items() for x in values],
        "key string, x double",
    )
    actual_df = count_sum_median(df, ["key"], "x", rows_per_task)
    expected = sorted(
        (key, len(values), statistics.median(values)) for key, values in groups.items()
    )
    assert collect_sorted(actual_df, "key", "count", "median") == expected


def _random_keyed_timestamps(rng: Random, count: int) -> list[tuple]:
    keyed_offsets = [
        (rng.choice("aab"), rng.randrange(0, 2_000, 12)) for _ in range(count)
    ]
    return sorted(
        {
            (key, utc_timestamp("2025-01-01") + timedelta(hours=offset))
            for key, offset in keyed_offsets
        }
    )


@pytest.mark.parametrize(
    "slice_length", [timedelta(days=1000), WEEK, timedelta(seconds=1)]
)
def test_with_previous_value_lags_across_slice_boundaries(spark, slice_length):
    rows = [
        (*event, index)
        for index, event in enumerate(_random_keyed_timestamps(Random(9), 60))
    ]
    expected = [
        (key, time, n, n - 1 if n and rows[n - 1][0] == key else None)
        for key, time, n in rows
    ]
    events_df = spark.createDataFrame(rows, "key string, time timestamp, n int")
    assert (
        collect_sorted(
            with_previous_value(events_df, ["key"], "time", "n", slice_length)
        )
        == expected
    )


def test_as_of_join_forward_fills_versions_across_slice_boundaries(spark):
    rng = Random(11)
    events = [
        *_random_keyed_timestamps(rng, 120),
        ("unversioned", utc_timestamp("2025-02-01")),
    ]
    versions = [
        (*event, index) for index, event in enumerate(_random_keyed_timestamps(rng, 14))
    ]
    expected = [
        (
            key,
            time,
            max((n for k, t, n in versions if k == key and t <= time), default=None),
        )
        for key, time in events
    ]
    events_df = spark.createDataFrame(events * 2, "key string, time timestamp")
    versions_df = spark.createDataFrame(
        versions, "key string, time timestamp, version int"
    )
    assert (
        collect_sorted(as_of(events_df, versions_df, "key", "time", WEEK)) == expected
    )


def test_validity_periods_span_slice_boundaries(spark):
    rng = Random(13)
    versions = [
        (*event, rng.choice([None, "x", "x", "x", "x", "x"]))
        for event in _random_keyed_timestamps(rng, 70)
    ]
    expected = []
    for key in "ab":
        key_versions = [version for version in versions if version[0] == key]
        starts = [
            version
            for n, version in enumerate(key_versions)
            if n == 0 or version[2] != key_versions[n - 1][2]
        ]
        ends = [time for _, time, _ in starts[1:]] + [None]
        expected += [
            (key, n + 1, value, time, ends[n])
            for n, (_, time, value) in enumerate(starts)
        ]
    versions_df = spark.createDataFrame(
        versions, "key string, time timestamp, name string"
    )
    assert (
        collect_sorted(
            build_validity_periods(versions_df, "key", "time", ["name"], WEEK)
        )
        == expected
    )


def test_number_rows_is_consecutive_across_slices_and_skips_null_keys(spark):
    df = spark.range(300).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 3).alias("key")
    )
    for sliced_df in (
        materialize(assign_range_slices(df, "id")),
        df.withColumn("slice", F.floor(F.col("id") / 17)),
    ):
        numbered_df = number_rows(sliced_df, ["key"], ["id"], "number")
        assert collect_sorted(numbered_df, "id", "number") == [
            (n, n // 3 + 1 if n % 3 else None) for n in range(300)
        ]


def _make_sparse_vectors(spark, dense: np.ndarray):
    rows = [
        (f"{n:04d}", np.flatnonzero(row).tolist(), row[row != 0].tolist())
        for n, row in enumerate(dense)
    ]
    return spark.createDataFrame(
        rows, "id string, indices array<int>, values array<double>"
    )


def test_nearest_by_cosine_finds_similar_pairs_among_many_duplicates(spark):
    rng = np.random.default_rng(17)
    originals = rng.standard_normal((200, 40)) * (rng.random((200, 40)) < 0.8)
    dense = np.vstack(
        [
            originals,
            originals + 0.55 * rng.standard_normal((200, 40)),
            [originals[0] * 3] * 200,
        ]
    )
    normalized = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 2 * np.eye(len(normalized))

    neighbours = collect_sorted(
        find_nearest_by_cosine(_make_sparse_vectors(spark, dense), tile_size=60)
    )
    assert [int(vector_id) for vector_id, _, _ in neighbours] == list(range(len(dense)))
    similarities = np.array([similarity for _, _, similarity in neighbours])
    assert similarities == pytest.approx(
        [
            cosines[int(vector_id), int(neighbour_id)]
            for vector_id, neighbour_id, _ in neighbours
        ],
        abs=1e-6,
    )
    max_similarities = cosines.max(axis=1)
    assert (
        np.mean(
            (similarities >= max_similarities - 0.02)[:400][
                max_similarities[:400] >= 0.8
            ]
        )
        >= 0.95
    )


def test_near_duplicate_vectors_are_searched_exhaustively(spark):
    dense = 1 + np.random.default_rng(19).standard_normal((150, 40)) / 50
    normalized = dense / np.linalg.norm(dense, axis=1, keepdims=True)
    neighbours = collect_sorted(
        find_nearest_by_cosine(_make_sparse_vectors(spark, dense), tile_size=40),
        "id",
        "similarity",
    )
    assert [cosine for _, cosine in neighbours] == pytest.approx(
        (normalized @ normalized.T - np.eye(150)).max(axis=1), abs=1e-6
    )


def test_single_vector_has_no_neighbour(spark):
    assert collect_sorted(
        find_nearest_by_cosine(_make_sparse_vectors(spark, np.ones((1, 3))))
    ) == [("0000", None, None)]
