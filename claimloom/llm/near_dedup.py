"""Cluster near-duplicate documents by the weighted Jaccard similarity of their shingles.

Documents whose BagMinHash signatures share a band fall into the same LSH bucket. Buckets can be
huge, so their pairs are never enumerated. Instead:

1. Documents with identical shingle bags are collapsed into one node.
2. Each member is verified against a pivot, the bucket's most central member. This connects a group
   of near duplicates in linear time, and resolves every bucket that then lies within one cluster.
3. Remaining members that share too few shingles with other clusters to match any of them are
   pruned. This empties the buckets caused by shared boilerplate.
4. The rest are compared exactly, in tiles of bounded size that return only spanning edges.

No step loses a connection, so the clusters are the same as from verifying all pairs in each bucket.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.bag_minhash import compute_band_keys
from claimloom.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    map_text_batches,
    concat_ranges,
)
from claimloom.llm.tables import (
    ROW_KEY,
    select_keyed_texts,
    row_sort_keys,
    replicate_documents,
)
from claimloom.llm.words import GOLDEN_GAMMA, Bags, Words, offsets_to_list_indices
from claimloom.operators.components import (
    find_connected_components,
    find_local_components,
)
from claimloom.operators.skew import join_per_key
from claimloom.scratch import materialise_lookup, materialise

# Approximate maximum number of documents and shingles in each of a tile's two blocks.
BLOCK_DOCUMENTS = 400
BLOCK_SHINGLES = 500_000
_SHINGLES_PER_PRODUCT = 4096


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_rows: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Cluster ``documents`` (``doc_id``, ``text``) into connected components of near duplicates.

    Each text is a bag (multiset) of shingles of ``shingle_words`` lower-cased words. Two texts are
    linked if the weighted Jaccard similarity of their bags is at least ``threshold``. A pair with
    similarity ``s`` shares no bucket with probability ``(1 - s ** band_rows) ** bands``: by
    default 1 in 20,000 at the threshold, and 1 in 5 billion at 0.9.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest id in the cluster),
    ``class_size``, ``kept`` (true for one row per cluster, which has that id) and ``text_key``.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts form one
    cluster. Null ids sort last. Repeated rows are treated like any other duplicates. Texts are never
    truncated, other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1.")

    def compute_signatures(texts: pa.Array) -> tuple:
        bags = Bags.of(*Words.of(texts).shingles(shingle_words))
        offsets, shingles = _bags_to_sets(bags)
        digests = [
            hashlib.sha256(shingles[start:end]).digest()[:16]
            for start, end in pairwise(offsets)
        ]
        band_keys = compute_band_keys(bags, bands, band_rows, seed)
        return digests, to_list_array(
            np.arange(len(band_keys) + 1) * bands, band_keys.ravel()
        )

    def compute_shingles(texts: pa.Array) -> tuple:
        return (
            to_list_array(
                *_bags_to_sets(Bags.of(*Words.of(texts).shingles(shingle_words)))
            ),
        )

    texts = select_keyed_texts(documents)
    signatures = map_text_batches(
        texts, compute_signatures, "digest binary, buckets array<long>"
    )
    rows = _with_node_ids(
        materialise(signatures.withColumn("row", F.monotonically_increasing_id()))
    )
    nodes = rows.filter(F.col("node") == F.col("row"))
    members = _build_bucket_members(nodes)

    candidate_ids = members.select(
        F.explode(F.array("node", "pivot")).alias("node")
    ).distinct()
    candidate_keys = materialise_lookup(
        nodes.select("node", *ROW_KEY).join(candidate_ids, "node")
    )
    candidate_texts = (
        join_per_key(texts, candidate_keys, ROW_KEY)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    bags = materialise(
        map_text_batches(candidate_texts, compute_shingles, "shingles array<long>")
    )

    pivot_clusters = _compute_clusters(_find_pivot_edges(members, bags, threshold))
    members = _assign_clusters(
        _assign_clusters(members, pivot_clusters, "node"),
        pivot_clusters,
        "pivot",
        "ring",
    )
    merged_clusters = _compute_clusters(
        _find_cross_cluster_edges(members, bags, threshold)
    )
    rows = _assign_clusters(
        rows.select(*ROW_KEY, "row", "node"), pivot_clusters, "node"
    )
    return _summarise_clusters(_assign_clusters(rows, merged_clusters, "class"))


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Return the row that ``find_near_duplicates`` keeps for each cluster, with all its columns."""
    return replicate_documents(
        documents, find_near_duplicates(documents, **options), F.col("kept")
    )


def _bags_to_sets(bags: Bags) -> tuple[np.ndarray, np.ndarray]:
    """Convert bags to sets by making each occurrence a distinct element, preserving overlaps."""
    occurrence_index = concat_ranges(0, bags.counts).view(np.uint64)
    elements = np.repeat(bags.elements, bags.counts) + occurrence_index * GOLDEN_GAMMA
    return lengths_to_offsets(bags.counts)[bags.offsets], elements


def _with_node_ids(rows: DataFrame) -> DataFrame:
    """Add ``node``, the smallest row id among rows with an identical bag."""
    groups = rows.groupBy("digest").agg(
        F.min("row").alias("node"), F.count("*").alias("rows")
    )
    duplicate_groups = materialise_lookup(groups.filter(F.col("rows") > 1).drop("rows"))
    joined = join_per_key(rows, duplicate_groups, ["digest"], "left")
    return joined.withColumn("node", F.coalesce("node", "row"))


def _build_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return a row of ``bucket``, ``pivot`` and ``node`` for each non-pivot bucket member.

    The pivot is the member whose shared buckets have the largest total size. Among edited copies
    this is the original, which is similar to more of them than they are to one another.
    """
    entries = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialise_lookup(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = materialise(join_per_key(entries, shared_buckets, ["bucket"]))
    centrality = members.groupBy("node").agg(F.sum("count").alias("company"))
    most_central = F.max(F.struct("company", "node"))["node"].alias("pivot")
    pivots = materialise_lookup(
        members.join(centrality, "node").groupBy("bucket").agg(most_central)
    )
    with_pivots = join_per_key(members.drop("count"), pivots, ["bucket"])
    return with_pivots.filter(F.col("node") != F.col("pivot"))


def _find_pivot_edges(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    pairs = members.select("node", "pivot").distinct().join(bags, "node")
    pairs = join_per_key(pairs, bags.toDF("pivot", "pivot_shingles"), ["pivot"])
    overlaps = materialise(
        pairs.select(
            "node",
            "pivot",
            F.size(F.array_intersect("shingles", "pivot_shingles")).alias("overlap"),
            (F.size("shingles") + F.size("pivot_shingles")).alias("total"),
        )
    )
    similarity = F.col("overlap") / (F.col("total") - F.col("overlap"))
    return overlaps.filter(similarity >= threshold).select("node", "pivot")


def _compute_clusters(edges: DataFrame) -> DataFrame:
    return materialise_lookup(find_connected_components(edges, *edges.columns))


def _assign_clusters(
    rows: DataFrame, clusters: DataFrame, node_col: str, name: str = "class"
) -> DataFrame:
    joined = join_per_key(rows, clusters.toDF(node_col, "lowest"), [node_col], "left")
    return joined.withColumn(name, F.coalesce("lowest", node_col)).drop("lowest")


def _find_cross_cluster_edges(
    members: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Find edges between clusters that still share a bucket.

    Buckets whose pivots are in the same cluster are grouped into a ``ring``, so that a document
    is shuffled once per ring instead of once per band.
    """
    members = materialise(_filter_multi_cluster_keys(members, "bucket"))
    unresolved_nodes = materialise_lookup(members.select("node", "class").distinct())
    unresolved_bags = join_per_key(bags, unresolved_nodes, ["node"])
    shingles = unresolved_bags.select("*", F.size("shingles").alias("size")).select(
        "node", "class", "size", F.explode("shingles").alias("shingle")
    )
    cross_cluster_counts = (
        _filter_multi_cluster_keys(shingles, "shingle").groupBy("node", "size").count()
    )
    candidates = materialise_lookup(
        cross_cluster_counts.filter(F.col("count") / F.col("size") >= threshold).drop(
            "count"
        )
    )
    members = _filter_multi_cluster_keys(
        join_per_key(members, candidates, ["node"]), "bucket"
    )
    tiles = _assign_tiles(
        materialise(members.select("ring", "node", "class", "size").distinct())
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, threshold)

    tiled_bags = bags.join(materialise_lookup(tiles), "node").withColumn(
        "partner", F.explode("partners")
    )
    tile_key = F.sort_array(F.array("block", "partner")).alias("tile")
    return (
        tiled_bags.select("ring", tile_key, "block", "class", "shingles")
        .groupBy("ring", "tile")
        .applyInArrow(verify_tile, "class long, other long")
    )


def _filter_multi_cluster_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs in more than one cluster."""
    key_flags = rows.groupBy(key).agg((F.min("class") < F.max("class")).alias("mixed"))
    return join_per_key(
        rows,
        materialise_lookup(key_flags.filter("mixed").select(key)),
        [key],
        "left_semi",
    )


def _assign_tiles(ring_members: DataFrame) -> DataFrame:
    """Assign each ring member a ``block`` and ``partners``, the blocks to compare it with.

    Members of the pivots' cluster get negative block ids and are not compared with each other.
    """
    in_pivot_cluster = F.col("class") == F.col("ring")
    block_fraction = F.greatest(
        F.col("size") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS)
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.least(block_fraction, F.lit(1.0))).otherwise(0.0))
        )

    block_counts = materialise_lookup(
        ring_members.groupBy("ring").agg(
            count_blocks(in_pivot_cluster).alias("inner"),
            count_blocks(~in_pivot_cluster).alias("outer"),
        )
    )
    node_hash = F.xxhash64("node")
    block = F.when(in_pivot_cluster, -1 - F.pmod(node_hash, "inner")).otherwise(
        F.pmod(node_hash, "outer")
    )
    partners = F.sequence(
        F.when(in_pivot_cluster, 0).otherwise(-F.col("inner")), F.col("outer") - 1
    )
    return join_per_key(ring_members, block_counts, ["ring"]).select(
        "ring", "node", "class", block.alias("block"), partners.alias("partners")
    )


def _find_edges_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare two blocks, or one with itself, and link each cluster to its component's lowest id."""
    bags = tile["shingles"].combine_chunks()
    sizes = bags.value_lengths().to_numpy()
    block_ids = tile["block"].to_numpy()
    left = np.flatnonzero(block_ids == block_ids.min())
    right = np.flatnonzero(block_ids == block_ids.max())

    shingles = bags.flatten().to_numpy()
    order = np.argsort(shingles)
    doc_freqs = np.unique(shingles[order], return_counts=True)[1]
    postings = offsets_to_list_indices(lengths_to_offsets(sizes))[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    posting_offsets = lengths_to_offsets(doc_freqs[doc_freqs > 1])
    overlap = np.zeros((len(left), len(right)))
    for start in range(0, len(posting_offsets) - 1, _SHINGLES_PER_PRODUCT):
        chunk_offsets = posting_offsets[start : start + _SHINGLES_PER_PRODUCT + 1]
        incidence = np.zeros((len(sizes), len(chunk_offsets) - 1), np.float32)
        incidence[
            postings[chunk_offsets[0] : chunk_offsets[-1]],
            offsets_to_list_indices(chunk_offsets),
        ] = 1
        overlap += incidence[left] @ incidence[right].T

    left_matches, right_matches = np.nonzero(
        overlap / (sizes[left, None] + sizes[right] - overlap) >= threshold
    )
    cluster_ids, cluster_index = np.unique(
        tile["class"].to_numpy(), return_inverse=True
    )
    root_ids = cluster_ids[
        find_local_components(
            len(cluster_ids),
            cluster_index[left[left_matches]],
            cluster_index[right[right_matches]],
        )
    ]
    return pa.table(
        {
            "class": cluster_ids[root_ids != cluster_ids],
            "other": root_ids[root_ids != cluster_ids],
        }
    )


def _summarise_clusters(rows: DataFrame) -> DataFrame:
    clusters = rows.groupBy("class").agg(
        F.min(F.struct(*row_sort_keys("row"))).alias("first"),
        F.count("*").alias("rows"),
    )
    representative_cols = F.col("first.doc_id").alias("first_id"), F.col(
        "first.row"
    ).alias("stays")
    duplicate_clusters = materialise_lookup(
        clusters.filter(F.col("rows") > 1).select("class", "rows", *representative_cols)
    )
    return join_per_key(rows, duplicate_clusters, ["class"], "left").select(
        "doc_id",
        F.coalesce("first_id", "doc_id").alias("class_id"),
        F.coalesce("rows", F.lit(1)).alias("class_size"),
        (F.coalesce("stays", "row") == F.col("row")).alias("kept"),
        "text_key",
    )
