"""Traversal of arbitrarily long linked lists by pointer jumping (Wyllie, 1979).

Each node tracks a span: its node count (``nodes``), its total ``weight`` and a pointer to the ``next`` node. Each
iteration joins unresolved spans to their successors, multiplying their length, so a chain of n nodes takes about
log n iterations. The state stays at one row per node, even when many chains merge.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.keys import as_lookup
from closebell.sources.scratch import materialize_with_metrics

COMPLETE = "complete"
BROKEN = "broken"
LOOP = "loop"

_SPANS_PER_STEP = 4


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow the ``next`` pointers from each ``node`` and report how its chain terminates.

    ``links`` has one row per ``node``, with its ``next`` node (null at the tail) and its ``weight``. The result
    has the ``state`` (complete, broken or loop), the number of distinct ``nodes`` visited, their total ``weight``
    and, for a broken chain, the ID of the ``missing`` node.
    """
    spans = links.select(
        "node",
        "next",
        F.when(F.isnull("next"), COMPLETE).alias("state"),
        F.lit(1).cast("long").alias("nodes"),
        F.col("weight").cast("long").alias("weight"),
        F.col("node").alias("least"),
    )
    iterations = list(_iterate_pointer_jumps(spans))
    (initial_spans, _), (final_spans, unresolved_count) = iterations[0], iterations[-1]
    if unresolved_count:
        *_, (cycle_spans, _) = _iterate_pointer_jumps(
            _resolve_cycles(initial_spans, final_spans.filter(F.isnull("state")))
        )
        final_spans = final_spans.filter(F.isnotnull("state")).unionByName(cycle_spans)
    missing = F.when(F.col("state") == BROKEN, F.col("next"))
    return final_spans.select(
        "node", "state", "nodes", "weight", missing.alias("missing")
    )


def _iterate_pointer_jumps(spans: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """Yield each iteration's materialized spans and unresolved count, until only cyclic chains can remain.

    A terminating chain has a node at every distance from its tail, so an iteration that resolves nothing leaves only
    cycles. A span at least as long as the unresolved count has then reached its cycle, and traversed all of it if
    it started on the cycle.
    """
    span_length, prev_unresolved = 1, None
    while True:
        spans, metrics = materialize_with_metrics(
            spans, open=F.count_if(F.isnull("state"))
        )
        yield spans, metrics["open"]
        if metrics["open"] == 0 or (
            metrics["open"] == prev_unresolved and span_length >= prev_unresolved
        ):
            return
        span_length = span_length * _SPANS_PER_STEP
        prev_unresolved = metrics["open"]
        materialized = spans
        for _ in range(_SPANS_PER_STEP - 1):
            spans = _extend_spans(spans, materialized)


def _extend_spans(spans: DataFrame, successors: DataFrame) -> DataFrame:
    is_unresolved = F.isnull("state")
    # Resolved spans join on their own node, which distributes them evenly and avoids skew.
    join_key = F.when(is_unresolved, F.col("next")).otherwise(F.col("node"))
    successor_lookup = successors.select(
        F.col("node").alias("address"), F.struct("*").alias("ahead")
    )
    can_extend = is_unresolved & F.isnotnull("ahead")
    extended = {
        "next": F.col("ahead.next"),
        "state": F.col("ahead.state"),
        "nodes": F.col("nodes") + F.col("ahead.nodes"),
        "weight": F.col("weight") + F.col("ahead.weight"),
        "least": F.least("least", "ahead.least"),
    }
    terminal = {name: F.col(name) for name in extended} | {
        "state": F.coalesce("state", F.lit(BROKEN))
    }
    return (
        spans.withColumn("address", join_key)
        .join(successor_lookup, "address", "left")
        .select(
            "node",
            *(
                F.when(can_extend, extended[name]).otherwise(terminal[name]).alias(name)
                for name in extended
            )
        )
    )


def _resolve_cycles(initial_spans: DataFrame, unresolved: DataFrame) -> DataFrame:
    """Return the initial spans of unresolved nodes, resolving each node on a cycle with that cycle's totals.

    A node is on a cycle if and only if it is the ``next`` of an unresolved span. Its ``least`` column then holds
    the cycle's minimum node, which identifies the cycle.
    """
    cycle_nodes = unresolved.select(F.col("next").alias("node")).distinct()
    cycle_ids = unresolved.join(cycle_nodes, "node", "left_semi").select(
        "node", F.col("least").alias("loop")
    )
    members = initial_spans.join(cycle_ids, "node")
    totals = members.groupBy("loop").agg(
        F.sum("nodes").alias("nodes"), F.sum("weight").alias("weight")
    )
    resolved = (
        members.drop("nodes", "weight")
        .join(as_lookup(totals), "loop")
        .withColumn("state", F.lit(LOOP))
    )
    upstream_spans = initial_spans.join(unresolved, "node", "left_semi").join(
        cycle_nodes, "node", "left_anti"
    )
    return upstream_spans.unionByName(resolved.drop("loop"))
