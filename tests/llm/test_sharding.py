from collections import Counter

import pytest
from pyspark.sql import functions as F

from closebell.llm.sharding import ShardTree, assign_shards, write_shards
from tests.llm.rows import (
    sort_rows_null_safe,
    documents,
    edge_case_rows,
    with_clashing_columns,
)

NUM_KEYS = 60_000


def moves(spark, before: ShardTree, after: ShardTree) -> list[tuple]:
    placements_df = spark.range(NUM_KEYS).select(
        before.place(F.col("id")).alias("old"), after.place(F.col("id")).alias("new")
    )
    return placements_df.groupBy("old", "new").count().collect()


@pytest.mark.parametrize("shards", [1, 7, 23, 24, 25])
def test_adding_shard_moves_proportional_share_to_new_shard_only(spark, shards):
    tree = ShardTree.regular(shards)
    moved = [
        (new, count)
        for old, new, count in moves(spark, tree, tree.grown("region0", "rack0"))
        if old != new
    ]
    assert {tuple(new) for new, _ in moved} == {("region0", "rack0", shards)}
    assert sum(count for _, count in moved) == pytest.approx(
        NUM_KEYS / (shards + 1), rel=0.08
    )


@pytest.mark.parametrize("weight", [0, 3])
def test_reweighting_rebalances_rows_only_through_changed_subtrees(spark, weight):
    tree = ShardTree.regular(36)
    changed_path = ("region0", "rack1", 5)
    shard_sizes = Counter()
    for old, new, count in moves(spark, tree, tree.reweighted(5, weight)):
        shard_sizes[new.shard] += count
        if old != new:
            depth = next(level for level in range(3) if old[level] != new[level]) + 1
            assert tuple(new if weight > 1 else old)[:depth] == changed_path[:depth]
    weights = [weight if shard == 5 else 1 for shard in range(36)]
    assert [shard_sizes[shard] for shard in range(36)] == pytest.approx(
        [NUM_KEYS * w / sum(weights) for w in weights], rel=0.1
    )


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    docs_df = with_clashing_columns(
        documents(
            spark, [*((n, f"text {n % 50}") for n in range(500)), *edge_case_rows()]
        )
    )
    tree = ShardTree.regular(5)
    first, second = (
        assign_shards(df, tree, ranges=20).collect()
        for df in (docs_df, docs_df.repartition(7))
    )
    shard_sizes = Counter(row.shard for row in first)
    assert sorted((row.shard, row.slot) for row in first) == [
        (s, n) for s in range(5) for n in range(shard_sizes[s])
    ]
    assert len(first) == docs_df.count()
    assert sort_rows_null_safe(first) == sort_rows_null_safe(second)


def test_sharding_by_text_colocates_duplicates(spark, tmp_path):
    docs_df = documents(
        spark, [(doc_id, f"text {doc_id % 20}") for doc_id in range(200)]
    )
    write_shards(docs_df, ShardTree.regular(8), str(tmp_path / "shards"), key="text")
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert (
        written_df.count(),
        written_df.select("text", "region", "rack", "shard").distinct().count(),
    ) == (200, 20)


def test_rejects_tree_with_zero_total_weight():
    with pytest.raises(ValueError, match="weight"):
        ShardTree.regular(1).reweighted(0, 0)
