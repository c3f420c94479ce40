"""Shard assignment by hierarchical weighted rendezvous hashing (based on CRUSH, Weil et al., 2006)."""

import json
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.documents import unpack_row, pack_row
from closebell.llm.storage import stored

SLOT_RANGES = 2**16

_LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    """A shard with its location and relative weight. Shards added together share a ``generation``."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    generation: int = 0

    def path(self) -> tuple[str, str, str]:
        return f"{self.generation}:{self.region}", self.rack, str(self.number)


@dataclass(frozen=True)
class ShardTree:
    """A region/rack/shard hierarchy in which a node's weight is the sum of its shards' weights.

    At each level, every child is scored from a hash of the row's key and the child's name, and the lowest score is
    selected. Selection probability is proportional to weight, and scores are independent of siblings. When weights
    change, rows therefore move only into a subtree that gained weight or out of one that lost weight.
    """

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if (
            len({shard.number for shard in self.shards}) < len(weights)
            or sum(weights) <= 0
            or min(weights) < 0
        ):
            raise ValueError(
                "Shards need distinct numbers, no negative weight, and some weight in all"
            )

    @classmethod
    def regular(
        cls, num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 3
    ) -> "ShardTree":
        racks = [number // shards_per_rack for number in range(num_shards)]
        return cls(
            tuple(
                Shard(n, f"region{rack // racks_per_region}", f"rack{rack}")
                for n, rack in enumerate(racks)
            )
        )

    def grown(self, region: str, rack: str, weight: float = 1.0) -> "ShardTree":
        """Return a tree with a new shard that takes rows from all existing shards without moving any between them.

        Increasing a rack's weight would also move rows to the new shard's siblings. Instead, the shard starts a new
        generation, which is scored as a separate subtree for its region, so all existing weights are unchanged.
        """
        max_number = max(s.number for s in self.shards)
        max_generation = max(s.generation for s in self.shards)
        return ShardTree(
            (
                *self.shards,
                Shard(max_number + 1, region, rack, weight, max_generation + 1),
            )
        )

    def reweighted(self, number: int, weight: float) -> "ShardTree":
        """Return a tree with one shard's weight updated. A weight of 0 drains the shard."""
        return ShardTree(
            tuple(
                s._replace(weight=weight) if s.number == number else s
                for s in self.shards
            )
        )

    def place(self, key: Column) -> Column:
        """Return the ``region``, ``rack`` and ``shard`` for the key, hashed as a string. Null is a valid key."""

        def score_child(child: Column) -> Column:
            uniform = (
                F.shiftrightunsigned(F.xxhash64(key.cast("string"), child["name"]), 12)
                + 0.5
            ) / 2.0**52
            return F.struct(
                -F.log(uniform) / child["weight"], child["node"].alias("node")
            )

        node = F.lit(0)
        for level in self._levels():
            children = _json_literal(
                level, "array<array<struct<name: string, weight: double, node: int>>>"
            )[node]
            node = F.array_min(F.transform(children, score_child))["node"]
        leaves = [
            {"region": s.region, "rack": s.rack, "shard": s.number}
            for s in self.shards
            if s.weight
        ]
        return _json_literal(
            leaves, "array<struct<region: string, rack: string, shard: int>>"
        )[node]

    def _levels(self) -> Iterator[list[list[dict]]]:
        """Yield the nodes of each level, grouped by parent."""
        parents = [()]
        for depth in range(1, len(_LEVELS) + 1):
            weights = Counter()
            for shard in filter(lambda shard: shard.weight, self.shards):
                weights[shard.path()[:depth]] += shard.weight
            children = {parent: [] for parent in parents}
            for node, (path, weight) in enumerate(weights.items()):
                children[path[:-1]].append(
                    {"name": "/".join(path), "weight": weight, "node": node}
                )
            yield list(children.values())
            parents = list(weights)


def assign_shards(
    df: DataFrame, tree: ShardTree, key: str = "doc_id", ranges: int = SLOT_RANGES
) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` by key, plus a contiguous zero-based ``slot`` within each shard.

    Equal keys, including nulls, share a shard, so keying on the text co-locates duplicates. Slots are ordered by a hash
    of the whole row, giving a deterministic pseudorandom order. Rows are numbered within about ``ranges`` hash buckets
    and offset by the counts of earlier buckets, so no task sorts a whole shard. Every row, including duplicates, gets
    its own slot regardless of its text. Other columns are preserved unless they share a result column's name.
    """
    assigned = df.select(pack_row(), tree.place(F.col(key)).alias("place")).select(
        "row", "place.*"
    )
    assigned = assigned.withColumn("mix", F.xxhash64(F.to_json("row")))
    assigned = stored(
        assigned.withColumn(
            "range", F.pmod("mix", F.lit(ranges // len(tree.shards) + 1))
        )
    )
    offset = F.sum("count").over(Window.partitionBy("shard").orderBy("range")) - F.col(
        "count"
    )
    range_offsets = (
        assigned.groupBy("shard", "range")
        .count()
        .select("shard", "range", offset.alias("first_slot"))
    )
    slot = (
        F.col("first_slot")
        + F.row_number().over(Window.partitionBy("shard", "range").orderBy("mix"))
        - 1
    )
    with_offsets = assigned.join(F.broadcast(range_offsets), ["shard", "range"])
    return unpack_row(
        with_offsets, **{level: F.col(level) for level in _LEVELS}, slot=slot
    )


def write_shards(
    df: DataFrame, tree: ShardTree, path: str, key: str = "doc_id"
) -> None:
    """Write the rows as Parquet, partitioned by region, rack and shard. ``path`` must not already exist."""
    assigned = df.select(pack_row(), tree.place(F.col(key)).alias("place"))
    assigned = unpack_row(
        assigned, **{level: F.col("place")[level] for level in _LEVELS}
    )
    assigned.hint("rebalance", "shard").write.partitionBy(*_LEVELS).parquet(path)


def _json_literal(value: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)
