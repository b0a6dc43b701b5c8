"""Biconnected components (blocks): the maximal subgraphs that stay connected when any one vertex is removed.

Blocks meet at cut vertices and form a tree, so a path between two vertices of a block never leaves it. They are found
using a BFS spanning tree whose edges are identified by their child vertex. Each non-tree edge closes a cycle, and the
tree edges connected by such cycles form one block (Tarjan and Vishkin, 1985). Connected components that fit in a task
are processed with in-memory arrays, and larger ones with distributed joins.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from patronlens.operators.graph import traversal
from patronlens.operators.graph.components import Networks, connected_components
from patronlens.operators.graph.kernels import find_blocks, encode_links
from patronlens.operators.graph.links import LINK_KEY
from patronlens.operators.joins import symmetrize_pairs, join_aggregate
from patronlens.workspace import (
    materialize,
    materialize_with_cleanup,
    materialize_counted,
    materialize_with_metric,
    repartition_by_keys,
)

BLOCK_KEY = ["block_src", "block_dst"]

_BLOCK_COLUMN_TYPES = {
    name: "string" for name in ("component", *LINK_KEY, *BLOCK_KEY)
} | {
    name: "bigint"
    for name in ("block_vertices", "block_links", "src_weight", "dst_weight")
}


def _find_blocks_in_tasks(links: DataFrame) -> DataFrame:
    def label_blocks(table: pa.Table) -> pa.Table:
        table = table.sort_by([("src", "ascending"), ("dst", "ascending")])
        ids, src, dst = encode_links(table)
        first_link, n_vertices, weights = find_blocks(len(ids), src, dst)
        block_keys = [table[end].take(first_link) for end in ("src", "dst")]
        return pa.table(
            [
                *table.columns,
                *block_keys,
                n_vertices,
                np.bincount(first_link)[first_link],
                *weights,
            ],
            names=columns,
        )

    columns = list(_BLOCK_COLUMN_TYPES)
    schema = ", ".join(map(" ".join, _BLOCK_COLUMN_TYPES.items()))
    return (
        repartition_by_keys(links.select("component", *LINK_KEY), "component")
        .groupBy("component")
        .applyInArrow(label_blocks, schema)
    )


def _with_endpoint_columns(
    pairs: DataFrame, vertices: DataFrame, *columns: str
) -> DataFrame:
    """Join the given vertex ``columns`` onto both endpoints, as ``src_<name>`` and ``dst_<name>``."""
    for end in LINK_KEY:
        pairs = pairs.join(
            vertices.select("vertex", *columns).toDF(
                end, *[f"{end}_{name}" for name in columns]
            ),
            end,
        )
    return pairs


def _with_subtree_sizes(tree: DataFrame) -> DataFrame:
    """Add each vertex's subtree ``size``, including itself. Pointer jumping doubles the levels counted per iteration."""
    tree = tree.withColumns({"size": lit(1).cast("bigint"), "above": col("parent")})
    n_active = 1
    while n_active:
        descendant_counts = tree.groupBy(col("above").alias("vertex")).agg(
            F.sum("size").alias("n_below")
        )
        next_ancestors = tree.selectExpr("vertex AS above", "above AS further")
        advanced = tree.where("above IS NOT NULL").join(next_ancestors, "above", "left")
        advanced = advanced.unionByName(
            tree.where("above IS NULL"), allowMissingColumns=True
        )
        tree = advanced.join(descendant_counts, "vertex", "left").select(
            "vertex",
            "parent",
            (col("size") + zeroifnull("n_below")).alias("size"),
            col("further").alias("above"),
        )
        tree, n_active = materialize_with_metric(tree, count("above"))
    return tree


def _find_cycle_link_pairs(non_tree_links: DataFrame, tree: DataFrame) -> DataFrame:
    """Find pairs of tree edges on one cycle by walking each non-tree edge's endpoints to their lowest common ancestor."""
    is_src_deeper = col("src_distance") > col("dst_distance")
    pair_dfs = [
        non_tree_links.select(*LINK_KEY),
        non_tree_links.where(is_src_deeper).select("src", "parent"),
    ]
    frontier = non_tree_links.select(
        when(is_src_deeper, col("parent")).otherwise(col("src")).alias("src"), "dst"
    )
    while True:
        active, n_active = materialize_counted(
            _with_endpoint_columns(frontier, tree, "parent").where(
                "src_parent != dst_parent"
            )
        )
        if not n_active:
            pairs = reduce(DataFrame.union, pair_dfs)
            return materialize(
                pairs.select(least(*LINK_KEY), greatest(*LINK_KEY))
                .toDF(*LINK_KEY)
                .distinct()
            )
        pair_dfs += [active.select(end, f"{end}_parent") for end in LINK_KEY]
        frontier = active.select("src_parent", "dst_parent").toDF(*LINK_KEY).distinct()


def _find_blocks_with_joins(graph: Networks) -> DataFrame:
    depths = traversal.distances(graph.links, graph.members.where("vertex = component"))
    links_with_depths = _with_endpoint_columns(
        graph.links.select("component", "n_vertices", *LINK_KEY), depths, "distance"
    )
    # Orient each edge so that ``src`` is the deeper endpoint, whose tree edge is in the same block.
    oriented = symmetrize_pairs(
        links_with_depths, ("src", "dst"), ("src_distance", "dst_distance")
    )
    oriented = materialize(
        oriented.where(
            "src_distance > dst_distance OR src_distance = dst_distance AND src > dst"
        )
    )
    tree = (
        oriented.where("src_distance > dst_distance")
        .groupBy("src")
        .agg(F.min("dst"))
        .toDF("vertex", "parent")
    )
    tree = _with_subtree_sizes(materialize(tree))
    non_tree_links = oriented.join(
        tree.selectExpr("vertex AS src", "parent"), "src"
    ).where("dst != parent")
    block_labels = connected_components(
        _find_cycle_link_pairs(non_tree_links, tree),
        tree.select("vertex"),
        graph.task_links,
    )
    tree = materialize(
        tree.join(block_labels.selectExpr("vertex", "component AS block"), "vertex")
    )

    # A vertex's weight is its subtree size (the component size for a block's root) minus its child subtrees in the block.
    child_sizes = tree.groupBy("block", "parent").agg(F.sum("size"))
    subtree_sizes = tree.select("block", "vertex", "size")
    links = oriented.join(tree.selectExpr("vertex AS src", "block"), "src")
    links = links.withColumns({"src": least(*LINK_KEY), "dst": greatest(*LINK_KEY)})
    block_stats = links.groupBy("block").agg(
        F.min(struct(*LINK_KEY)).alias("first"), count("*").alias("block_links")
    )
    block_stats = block_stats.join(
        tree.groupBy("block").agg((count("*") + 1).alias("block_vertices")), "block"
    )
    for end in LINK_KEY:
        links = links.join(
            subtree_sizes.toDF("block", end, "size"), ["block", end], "left"
        )
        links = join_aggregate(
            links, child_sizes.toDF("block", end, "n_below"), ["block", end], "left"
        )
        weight = coalesce("size", "n_vertices") - zeroifnull("n_below")
        links = links.withColumn(f"{end}_weight", weight).drop("size", "n_below")
    labeled = join_aggregate(links, block_stats, "block").withColumns(
        {f"block_{end}": col("first")[end] for end in LINK_KEY}
    )
    return labeled.select(*_BLOCK_COLUMN_TYPES)


def find_biconnected_components(graph: Networks) -> DataFrame:
    """Label each edge with its ``component`` and its block, identified by the smallest edge in it (:data:`BLOCK_KEY`).

    ``block_vertices`` and ``block_links`` give the block's size; a single-edge block is a bridge. ``src_weight`` and
    ``dst_weight`` count the vertices whose paths enter the block at that endpoint, including the endpoint itself. The
    weights of a block's vertices therefore sum to the component size, and a weight above 1 indicates a cut vertex.
    """
    blocks = _find_blocks_in_tasks(graph.links.where(graph.fits_task))
    if graph.any_too_large:
        large_components = graph.where(~graph.fits_task)
        blocks = blocks.union(
            materialize_with_cleanup(
                blocks.sparkSession, lambda: _find_blocks_with_joins(large_components)
            )
        )
    return blocks


def build_block_cut_tree(blocks: DataFrame) -> DataFrame:
    """Return one row per cut ``vertex`` and block containing it, with its ``weight`` in that block.

    ``blocks`` is the output of :func:`find_biconnected_components`.
    """
    cut_endpoints = symmetrize_pairs(
        blocks, ("src", "dst"), ("src_weight", "dst_weight")
    ).where("src_weight > 1")
    return cut_endpoints.selectExpr(
        "component", "src AS vertex", *BLOCK_KEY, "src_weight AS weight"
    ).distinct()


def find_cut_vertices(blocks: DataFrame) -> DataFrame:
    """Find each ``vertex`` whose removal splits its ``component`` into ``n_parts``.

    ``blocks`` is the output of :func:`find_biconnected_components`. ``n_cut_off`` counts the vertices left outside
    the largest part, and ``n_pairs_cut`` counts the vertex pairs that become disconnected.
    """
    weight = col("weight").cast("decimal(18,0)")
    n_parts = col("n_parts")
    vertex_stats = (
        build_block_cut_tree(blocks)
        .groupBy("vertex", "component")
        .agg(
            count("*").alias("n_parts"),
            F.min("weight").alias("least"),
            F.sum(weight).alias("total"),
            F.sum(weight * weight).alias("squares"),
        )
    )
    # In a component of n vertices, the part on a block's side has n - weight vertices, and the parts sum to n - 1.
    n = expr("(total - 1) div (n_parts - 1)").cast("decimal(12,0)")
    sum_squared_sizes = (
        n_parts.cast("decimal(12,0)") * n * n - 2 * n * col("total") + col("squares")
    )
    return vertex_stats.select(
        "vertex",
        "component",
        "n_parts",
        (col("least") - 1).alias("n_cut_off"),
        (((n - 1) * (n - 1) - sum_squared_sizes) / 2)
        .cast("bigint")
        .alias("n_pairs_cut"),
    )
