"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebell.operators.skew import salted_join
from closebell.sources.scratch import materialize, materialize_with_metrics

# With a fixed node ordering, a high-degree node and all its neighbours contract to one node within two iterations.
_STEPS_PER_ORDER = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its ``component``, identified by a member node.

    Each iteration merges every node into its minimum neighbour until no edges remain. Nodes are first ordered by
    value, which resolves shallow graphs immediately, and then by reseeded hashes. Hash ordering removes a constant
    fraction of the nodes for any topology, so a chain takes O(log n) iterations, each smaller than the last.
    Joins are salted to spread the edges of high-degree nodes across tasks. Self-loops are ignored.
    """
    mappings = []
    edges = materialize(_normalise_edges(edges))
    for step in itertools.count():
        mappings.append(
            materialize(find_min_neighbours(edges, step // _STEPS_PER_ORDER))
        )
        edges, metrics = materialize_with_metrics(
            _normalise_edges(contract_edges(edges, mappings[-1])), edges=F.count("*")
        )
        if not metrics["edges"]:
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(
            mapping, "component", components, mapping.groupBy("component").count()
        )
    components = components.drop("degree")
    return materialize(components) if mappings else components


def find_min_neighbours(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Return each ``node`` with its ``degree`` and, as ``component``, the minimum of itself and its neighbours."""

    def sort_key(column: str) -> Column:
        return F.struct(
            (F.xxhash64(column, F.lit(seed)) if seed else F.lit(0)).alias("hash"),
            F.col(column).alias("node"),
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(sort_key("a"), sort_key("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["node"].alias("component"), F.count("*").alias("degree")
    )


def contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their components in ``mapping``, from ``find_min_neighbours``."""
    degrees = mapping.select("node", "degree")
    return _relabel_nodes(
        _relabel_nodes(edges, "a", mapping, degrees), "b", mapping, degrees
    )


def _normalise_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _relabel_nodes(
    df: DataFrame, column: str, components: DataFrame, node_counts: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its component. ``node_counts`` holds approximate row counts per node."""
    labels = components.select(
        F.col("node").alias(column), F.col("component").alias("new_name")
    )
    joined = salted_join(df, labels, node_counts.toDF(column, "load"))
    return joined.withColumn(column, F.coalesce("new_name", column)).select(*df.columns)
