"""Group items that are transitively connected by shared links.

Connected components are found by alternating large-star and small-star steps (Kiveris et al.,
"Connected Components in MapReduce and Beyond", 2014), so the number of iterations is logarithmic
in the path length. Edges always point from a ``child`` to a smaller ``parent``.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.skew import join_per_key
from claimloom.scratch import materialise

# Number of Arrow batches that a task contracts at a time: one million edges by default.
BATCHES_PER_BLOCK = 100


def group_linked_items(pairs: DataFrame) -> DataFrame:
    """Group the string column ``item`` by shared ``link`` values, ignoring null links.

    Returns one row per item with ``group_id``, the minimum item in its group, and the group's
    counts of distinct ``items`` and ``links``. Items are only connected to the minimum item of
    each link, so the number of edges is linear rather than quadratic in the items sharing it.
    """
    item, anchor = F.col("item"), F.col("anchor")
    pairs = pairs.select("item", "link").distinct()
    anchors = pairs.groupBy("link").agg(
        F.min(F.when(F.col("link").isNotNull(), item)).alias("anchor")
    )
    edges = materialise(
        join_per_key(pairs, anchors, ["link"], "left").select(item, anchor)
    )
    components = find_connected_components(edges, "item", "anchor").toDF(
        "item", "lowest"
    )
    labelled_items = (
        edges.groupBy("item")
        .agg(F.count_if(item == anchor).alias("anchored_links"))
        .join(components, "item", "left")
        .withColumn("group_id", F.coalesce("lowest", "item"))
    )
    group_counts = labelled_items.groupBy("group_id").agg(
        F.count("*").alias("items"), F.sum("anchored_links").alias("links")
    )
    return join_per_key(
        labelled_items.select("item", "group_id"), group_counts, ["group_id"]
    )


def find_connected_components(
    pairs: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Return each node as ``child``, with the minimum node of its component as ``parent``.

    The minimum node itself has no row. Most components are tiny, so those that have converged
    to a star are excluded from later iterations.
    """
    edges = pairs.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("child"),
        F.least(src_col, dst_col).alias("parent"),
    )
    converged_dfs = []
    schema = edges.schema.toNullable()
    while True:
        rebalanced_edges = edges.hint("rebalance", "parent")
        edges = materialise(rebalanced_edges.mapInArrow(_contract_edge_blocks, schema))
        unconverged = materialise(_find_unconverged_parents(edges))
        if unconverged.isEmpty():
            return reduce(DataFrame.unionByName, converged_dfs, edges)
        converged_dfs.append(join_per_key(edges, unconverged, ["parent"], "left_anti"))
        edges = _small_star(
            _large_star(join_per_key(edges, unconverged, ["parent"], "left_semi"))
        )


def find_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's minimum connected node, for an in-memory graph with zero-based ids."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        endpoint_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _find_unconverged_parents(edges: DataFrame) -> DataFrame:
    """Return the parents that are not yet the centre of an isolated star."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "child")).alias("is_child", "child")
    )
    non_leaf_children = (
        endpoints.groupBy("child")
        .agg(F.count("*").alias("edges"), F.max("is_child").alias("is_child"))
        .filter((F.col("is_child") == 1) & (F.col("edges") > 1))
        .select("child")
    )
    return (
        join_per_key(edges, non_leaf_children, ["child"], "left_semi")
        .select(F.explode(F.array("child", "parent")).alias("parent"))
        .distinct()
    )


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child").agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    grandparents = _get_min_parents(edges).withColumnRenamed("child", "parent")
    return (
        join_per_key(edges, grandparents, ["parent"], "left")
        .select("child", F.coalesce("lowest", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and all its other parents to its minimum parent."""
    new_child = F.when(F.col("parent") == F.col("lowest"), F.col("child")).otherwise(
        F.col("parent")
    )
    return (
        join_per_key(edges, _get_min_parents(edges), ["child"])
        .select(new_child.alias("child"), F.col("lowest").alias("parent"))
        .distinct()
    )


def _contract_edge_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each bounded block of edges into stars with the same connectivity.

    This acts as a combiner. It never increases the edge count, and once few edges remain it
    avoids the many nearly empty iterations that the last long paths would need.
    """
    for block in batched(batches, BATCHES_PER_BLOCK):
        children, parents = pa.Table.from_batches(block).columns
        nodes = pc.unique(pa.chunked_array(children.chunks + parents.chunks)).sort()
        src, dst = (
            pc.index_in(column, nodes).to_numpy() for column in (children, parents)
        )
        roots = find_local_components(len(nodes), src, dst)
        non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"child": nodes.take(non_roots), "parent": nodes.take(roots[non_roots])}
        )
