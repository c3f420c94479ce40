"""Near-duplicate detection using an exact Jaccard self-join on word n-gram sets, followed by connected components.

Two texts are linked if they meet the similarity threshold.

1. Deduplicate identical texts, then prune those with too many unshared shingles to match any other text.
2. Order shingles globally by document frequency over the remaining texts. Shingles that occur in exactly the same
   texts are merged into one weighted element. Shingles unique to a text count only toward its set size.
3. Apply prefix filtering: similar texts must share one of their rarest elements. Each prefix element assigns a text
   to a bucket keyed by the minimum text id containing that element, so near duplicates land in only a few buckets
   regardless of their length.
4. In a linked pair, the shared element falls within an even shorter prefix of the smaller text. Texts that meet this
   condition are the bucket's index side (``hosts``). The rest only probe (``guests``) and are never compared with
   each other, which keeps the cost linear for pages that mostly share one template.
5. Cluster the texts near the centroid of each oversized bucket. Jaccard distance is a metric, so the triangle
   inequality guarantees that they are linked without pairwise comparison.
6. Split each bucket into bounded blocks and join them using prefix trees. Pairs are never materialised: each task
   emits a link count and one edge per text, and the edges determine the connected components.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebell.llm.documents import deduplicate_texts, unpack_row, join_text_results
from closebell.llm.joins import lookup_join
from closebell.llm.shingles import build_shingle_sets
from closebell.llm.storage import Store, stored, workspace
from closebell.llm.tile_join import join_tiles
from closebell.operators.components import connected_components
from closebell.operators.skew import salted_join

# Each text uses one slot in a block, plus one extra slot per this many elements.
_ELEMENTS_PER_BUCKET = 256
_ROUNDING_TOLERANCE = 1e-9
_LINKS_SCHEMA = "text_id long, links long, reach long"


class SimilarityConfig(NamedTuple):
    """Settings for linking texts whose ``width``-word shingle sets have a Jaccard similarity of at least ``percent``.

    ``block_texts`` limits memory per task and does not affect results.
    """

    percent: int = 80
    width: int = 5
    block_texts: int = 1024


def near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` and ``n_links`` (the number of similar documents) to each document.

    ``component_id`` is the minimum ``doc_id`` in the connected component, and is null only if all its ids are null.
    Texts are never truncated. Texts that are null or contain no words have no links. Each input row is treated as a
    separate document and produces one output row, so duplicate rows link to each other. Other columns pass through
    unless they share a name with a result column.
    """
    rows = join_text_results(
        documents, _assign_text_components(documents, similarity, count_links=True)
    )
    has_words = F.col("size") > 0
    return unpack_row(
        rows,
        n_shingles=F.col("size"),
        component_id=F.when(has_words, F.col("component_id")).otherwise(
            F.col("row.doc_id")
        ),
        n_links=F.when(has_words, F.col("links") + F.col("copies") - 1).otherwise(0),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each ``near_duplicates`` component, unchanged.

    Ties are broken by text digest, then by the other columns. Documents without words are always kept.
    """
    rows = join_text_results(
        documents, _assign_text_components(documents, similarity, count_links=False)
    )
    is_leader = F.col("leads") & F.col("row.doc_id").eqNullSafe(F.col("component_id"))
    leaders = rows.filter((F.col("size") == 0) | is_leader)
    may_tie = (F.col("size") > 0) & (F.col("copies") > 1)
    deduplicated = (
        leaders.filter(may_tie)
        .groupBy("digest")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
    )
    return unpack_row(
        leaders.filter(~may_tie).select("row").union(deduplicated.select("row"))
    )


def _assign_text_components(
    documents: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each distinct text's ``size``, ``component_id``, leader flag (``leads``) and optional ``links`` count."""
    if not 0 < similarity.percent <= 100 or min(similarity) < 1:
        raise ValueError(
            "The similarity must be 1 to 100 percent, and a shingle and a block at least 1 long"
        )
    with workspace(documents.sparkSession) as store:
        texts = store(deduplicate_texts(documents))
        # Sample 1.5 times the maximum fraction of unshared shingles that a linked text can have.
        sampled = store(
            build_shingle_sets(
                texts, similarity.width, share=1.5 * (100 - similarity.percent) / 100
            )
        )
        candidates = texts.join(
            store(_select_candidates(sampled, similarity)), "text_id", "left_semi"
        )
        candidates = store(build_shingle_sets(candidates, similarity.width))
        sets = _with_buckets(
            store(_build_ordered_sets(candidates, similarity, store)), similarity, store
        )
        clustered = store(
            _assign_clusters(sets, candidates, similarity, count_links, store)
        )
        sets = sets.join(clustered.select("text_id", "cluster"), "text_id", "left")
        edges = _tiles(sets, similarity).mapInArrow(
            partial(join_tiles, similarity.percent), _LINKS_SCHEMA
        )
        edges = store(edges.union(clustered.select(*edges.columns)))
        results = texts.join(sampled.select("text_id", "size"), "text_id")
        results = results.join(
            _resolve_linked_components(edges, texts, store), "text_id", "left"
        ).select(
            "digest",
            "copies",
            "size",
            F.coalesce("leader.first_id", "first_id").alias("component_id"),
            F.coalesce(F.col("leader.digest") == F.col("digest"), F.lit(True)).alias(
                "leads"
            ),
            F.coalesce("links", F.lit(0)).alias("links"),
        )
        return stored(results if count_links else results.drop("links"))


def _select_candidates(sampled: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return candidate text ids, pruning texts whose sample has too many unshared shingles to meet the threshold."""
    frequencies = sampled.select(
        "text_id", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    frequencies = frequencies.agg(
        F.count("*").alias("holders"), F.min("text_id").alias("text_id")
    )
    unshared_counts = (
        frequencies.filter(F.col("holders") == 1)
        .groupBy("text_id")
        .agg(F.count("*").alias("own"))
    )
    max_overlap = F.col("size") - F.coalesce("own", F.lit(0))
    texts = sampled.filter(F.col("size") > 0).join(unshared_counts, "text_id", "left")
    return texts.filter(100 * max_overlap >= similarity.percent * F.col("size")).select(
        "text_id"
    )


def _build_ordered_sets(
    candidates: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Return each text's shared ``elements`` and its prefix entries (``offers``).

    Each entry holds a prefix element's ``bucket`` and the maximum ``overlap`` with a text sharing no rarer element.
    """
    postings = candidates.select("text_id", F.explode("shingles").alias("shingle"))
    shared = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("text_id")).alias("name"),
        F.min("text_id").alias("bucket"),
    )
    shared = store(shared.filter(F.col("holders") > 1))
    postings = salted_join(
        postings, shared, shared.select("shingle", "holders")
    ).filter(F.col("holders").isNotNull())
    elements = postings.groupBy("text_id", "holders", "name", "bucket").agg(
        F.count("*").alias("weight")
    )
    elements = elements.join(candidates.drop("shingles"), "text_id")

    # For two similar texts, the cumulative weight up to their rarest shared element is at least ``percent`` of each.
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("text_id").orderBy(F.desc("holders"), "name")
    )
    in_prefix = 100 * F.col("overlap") >= similarity.percent * F.col("size")
    grouped = elements.withColumn("overlap", cumulative_weight).groupBy(
        "text_id", "copies", "size"
    )
    ordered_sets = grouped.agg(
        F.collect_list(F.struct("holders", "name", "weight")).alias("elements"),
        F.collect_list(F.when(in_prefix, F.struct("bucket", "overlap"))).alias(
            "offers"
        ),
    )
    return ordered_sets.filter(F.size("offers") > 0)


def _with_buckets(
    sets: DataFrame, similarity: SimilarityConfig, store: Store
) -> DataFrame:
    """Add each set's prefix ``buckets`` and the subset in which it is on the index side (``hosted``).

    A text is on the index side if its overlap bound is enough to match a text of the same size. Prefix entries in
    oversized buckets are pruned if their bound is too low to match even the smallest index-side text.
    """

    def meets_threshold(overlap: Column, other_size: Column) -> Column:
        return (100 + similarity.percent) * overlap >= similarity.percent * (
            F.col("size") + other_size
        )

    entries = sets.select("text_id", "size", F.inline("offers"))
    size = F.col("size")
    min_host_size = F.min(F.when(meets_threshold(F.col("overlap"), size), size)).alias(
        "smallest_host"
    )
    stats = entries.groupBy("bucket").agg(F.count("*").alias("count"), min_host_size)
    entries = lookup_join(
        entries,
        stats.filter(F.col("count") > similarity.block_texts),
        stats.select("bucket", "count"),
    )
    pruned = entries.filter(
        ~meets_threshold(F.col("overlap"), F.col("smallest_host"))
    ).groupBy("text_id")
    pruned = store(
        pruned.agg(F.collect_list(F.struct("bucket", "overlap")).alias("futile"))
    )

    remaining = F.array_except("offers", F.coalesce("futile", F.array()))
    indexed = F.filter("offers", lambda entry: meets_threshold(entry["overlap"], size))
    bucket_columns = {
        "buckets": F.array_distinct(remaining["bucket"]),
        "hosted": F.array_distinct(indexed["bucket"]),
    }
    return (
        sets.join(pruned, "text_id", "left")
        .withColumns(bucket_columns)
        .drop("offers", "futile")
    )


def _assign_clusters(
    sets: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    count_links: bool,
    store: Store,
) -> DataFrame:
    """Assign ``cluster``, ``links`` and ``reach`` to each text near the centroid of its largest oversized bucket.

    The centroid is the set of shingles found in a majority of the texts. Texts within half the distance threshold of
    it are all linked to each other. When links are not counted, a text only needs a guaranteed link to the hub, the
    text nearest the centroid.
    """
    members = sets.select("text_id", F.explode("buckets").alias("cluster"))
    cluster_sizes = members.groupBy("cluster").count()
    members = lookup_join(
        members,
        cluster_sizes.filter(F.col("count") > similarity.block_texts),
        cluster_sizes,
    ).dropna()
    assignments = members.groupBy("text_id").agg(
        F.max(F.struct("count", "cluster"))["cluster"].alias("cluster")
    )
    assigned = store(candidates.join(assignments, "text_id"))
    cluster_sizes = assigned.groupBy("cluster").agg(F.count("*").alias("residents"))

    counts = (
        assigned.select("cluster", F.explode("shingles").alias("shingle"))
        .groupBy("cluster", "shingle")
        .count()
    )
    majority_shingles = lookup_join(counts, cluster_sizes, cluster_sizes).filter(
        2 * F.col("count") > F.col("residents")
    )
    centroids = majority_shingles.groupBy("cluster").agg(
        F.collect_list("shingle").alias("centre")
    )
    overlap = F.size(F.array_intersect("shingles", "centre"))
    distance = (1 - overlap / (F.col("size") + F.size("centre") - overlap)).alias(
        "distance"
    )
    distances = lookup_join(assigned, centroids, cluster_sizes).filter(
        F.col("centre").isNotNull()
    )
    distances = store(distances.select("cluster", "text_id", "copies", distance))

    max_distance = (100 - similarity.percent) / 100 - _ROUNDING_TOLERANCE
    distances = distances.filter(
        F.col("distance") <= (max_distance / 2 if count_links else max_distance)
    )
    hub = F.min(F.struct("distance", "text_id")).alias("hub")
    hubs = distances.groupBy("cluster").agg(hub, F.sum("copies").alias("all"))
    linked = lookup_join(distances, hubs, cluster_sizes).filter(
        F.col("distance") + F.col("hub.distance") <= max_distance
    )
    link_count = (F.col("all") - F.col("copies")).alias("links")
    return linked.select(
        "text_id", "cluster", link_count, F.col("hub.text_id").alias("reach")
    )


def _tiles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replicate texts to each block pair (tile) that needs comparing, partitioned and sorted for ``join_tiles``.

    An oversized bucket is split into ``inner`` blocks for its largest cluster, and index-side (``hosts``) and
    probe-only (``guests``) blocks for the rest. Index-side blocks are paired with every block; the others only with
    blocks of a different kind. Any other bucket is a single block.
    """
    members = sets.withColumn("bucket", F.explode("buckets"))
    members = members.withColumn("is_host", F.array_contains("hosted", F.col("bucket")))
    stats = _blocks_per_bucket(members, similarity)
    oversized = stats.filter(F.col("blocks") > 1).drop("blocks", "texts")
    rows = lookup_join(members, oversized, stats.select("bucket", "texts")).fillna(
        {"hosts": 1, "inner": 0, "guests": 0}
    )

    host_blocks = F.col("hosts")
    inner_blocks = F.col("inner")
    guest_blocks = F.col("guests")
    is_inner = F.col("cluster") == F.col("largest")
    is_guest = ~F.col("is_host") & (guest_blocks > 0)
    block_offset = (
        F.when(is_inner, host_blocks)
        .when(is_guest, host_blocks + inner_blocks)
        .otherwise(0)
    )
    n_skipped = F.when(is_inner, inner_blocks).when(is_guest, guest_blocks).otherwise(0)
    block = block_offset + F.pmod(
        F.xxhash64("text_id"), F.when(n_skipped > 0, n_skipped).otherwise(host_blocks)
    )
    n_partners = host_blocks + inner_blocks + guest_blocks - n_skipped
    rows = rows.filter(n_partners > 0).withColumn(
        "number", F.explode(F.sequence(F.lit(0), n_partners - 1))
    )
    partner_block = F.col("number") + F.when(
        F.col("number") >= block_offset, n_skipped
    ).otherwise(0)
    rows = rows.withColumns({"block": block, "partner": partner_block})

    def get_prior_buckets(column_name: str) -> Column:
        prior_buckets = F.filter(column_name, lambda bucket: bucket < F.col("bucket"))
        return F.array_compact(F.array_append(prior_buckets, F.bitwise_not("cluster")))

    tile = F.array(
        "bucket", F.least("block", "partner"), F.greatest("block", "partner")
    ).alias("tile")
    bucket_columns = get_prior_buckets("buckets").alias("visited"), get_prior_buckets(
        "hosted"
    ).alias("hosted")
    tiles = rows.select(
        tile,
        "block",
        "text_id",
        "size",
        "copies",
        "is_host",
        *bucket_columns,
        "elements",
    )
    return tiles.repartition("tile").sortWithinPartitions("tile")


def _blocks_per_bucket(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each bucket's ``texts`` count, size in ``blocks``, ``largest`` cluster and block count per kind."""
    block_usage = (
        1 + F.size("elements") / _ELEMENTS_PER_BUCKET
    ) / similarity.block_texts
    kinds = {"hosts": F.col("is_host"), "guests": ~F.col("is_host")}
    cluster_stats = members.groupBy("bucket", "cluster").agg(
        F.count("*").alias("texts"),
        F.sum(block_usage).alias("blocks"),
        *(
            F.sum(block_usage * condition.cast("int")).alias(kind)
            for kind, condition in kinds.items()
        ),
    )
    largest = F.max(
        F.when(F.col("cluster").isNotNull(), F.struct("blocks", "cluster", *kinds))
    ).alias("largest")
    totals = (F.sum(name).alias(name) for name in ("texts", "blocks", *kinds))
    bucket_stats = cluster_stats.groupBy("bucket").agg(largest, *totals)
    return bucket_stats.select(
        "bucket",
        "texts",
        "blocks",
        F.col("largest.cluster").alias("largest"),
        F.ceil(F.zeroifnull("largest.blocks")).alias("inner"),
        *(
            F.ceil(F.col(kind) - F.zeroifnull(f"largest.{kind}")).alias(kind)
            for kind in kinds
        ),
    )


def _resolve_linked_components(
    edges: DataFrame, texts: DataFrame, store: Store
) -> DataFrame:
    """Return each linked text's total ``links`` and the ``leader`` of its connected component."""
    components = connected_components(
        edges.select(F.col("text_id").alias("a"), F.col("reach").alias("b"))
    )
    link_counts = edges.groupBy("text_id").agg(F.sum("links").alias("links"))
    members = components.withColumnRenamed("node", "text_id").join(
        link_counts, "text_id"
    )
    members = store(
        members.join(texts.select("text_id", "first_id", "digest"), "text_id")
    )
    sort_key = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "digest")
    leaders = members.groupBy("component").agg(F.min(sort_key).alias("leader"))
    return salted_join(members, leaders, members.groupBy("component").count()).select(
        "text_id", "links", "leader"
    )
