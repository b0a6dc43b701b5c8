"""Shortest paths and the centrality measures derived from them.

Searches from different sources are independent. A component that fits in a task is replicated to one task per
batch of sources; larger components are traversed with distributed joins. Both strategies give the same result.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    greatest,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from patronlens.functions.numeric import snap_to_zero
from patronlens.operators.graph import traversal
from patronlens.operators.graph.blocks import BLOCK_KEY, find_biconnected_components
from patronlens.operators.graph.components import Networks
from patronlens.operators.graph.flows import (
    SOURCES_PER_TASK,
    build_demands,
    compute_link_flows,
)
from patronlens.operators.graph.kernels import (
    compute_link_credits,
    encode_links,
    encode_vertices,
    build_path_table,
    iter_bfs_batches,
)
from patronlens.operators.graph.links import LINK_KEY, degrees
from patronlens.operators.joins import join_aggregate
from patronlens.operators.numbering import IdMapping
from patronlens.operators.ranking import top_k_per_group
from patronlens.workspace import materialize, repartition_by_keys

# Target output size for tasks that emit one row per (source, vertex); source batches are sized to match.
_PATH_ROWS_PER_TASK = 1_000_000

_Kernel = Callable[[pa.Array, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def search_from_sources(
    graph: Networks,
    sources: DataFrame,
    n_batches: Column,
    kernel: _Kernel,
    distributed_search: Callable[[DataFrame, DataFrame], DataFrame],
    schema: str,
) -> DataFrame:
    """Search from ``sources``, a subset of ``graph.members``.

    Uses ``kernel`` for components that fit in a task and ``distributed_search`` for the rest.
    """

    def run_kernel(links: pa.Table, batch_sources: pa.Table) -> pa.Table:
        ids, src, dst = encode_links(links)
        return kernel(
            ids, src, dst, np.sort(encode_vertices(batch_sources["vertex"], ids))
        )

    task_keys = ["component", "batch"]
    batches = sources.where(graph.fits_task & (col("n_links") > 0)).select(
        col("component").alias("component"),
        pmod(xxhash64("vertex"), n_batches).alias("batch"),
        "vertex",
    )
    tasks = batches.selectExpr("component AS component", "batch AS batch").distinct()
    replicated_links = join_aggregate(
        graph.links.where(graph.fits_task).select("component", *LINK_KEY),
        tasks,
        "component",
    )
    replicated_links, batches = (
        repartition_by_keys(df, *task_keys).groupBy(*task_keys)
        for df in (replicated_links, batches)
    )
    result = replicated_links.cogroup(batches).applyInArrow(run_kernel, schema)
    if graph.any_too_large:
        too_large = ~graph.fits_task
        result = result.unionByName(
            distributed_search(graph.links.where(too_large), sources.where(too_large))
        )
    return result


def compute_distances(graph: Networks, sources: DataFrame) -> DataFrame:
    """Compute the ``distance`` from each ``source`` to every ``vertex`` in its component.

    ``sources`` must have a ``vertex`` column.
    """

    def compute_batch_distances(
        ids: pa.Array, src: np.ndarray, dst: np.ndarray, source_indices: np.ndarray
    ) -> pa.Table:
        distances = np.concatenate(
            [
                batch.distance
                for batch in iter_bfs_batches(len(ids), src, dst, source_indices)
            ]
        )
        source, vertex = np.divmod(np.arange(len(distances)), len(ids))
        return pa.table(
            {
                "source": ids.take(source_indices[source]),
                "vertex": ids.take(vertex),
                "distance": distances,
            }
        )

    source_members = graph.members.join(sources, "vertex", "left_semi")
    schema = "source string, vertex string, distance int"
    return search_from_sources(
        graph,
        source_members,
        num_path_batches(),
        compute_batch_distances,
        traversal.distances,
        schema,
    )


def num_path_batches() -> Column:
    """Return the number of source batches per component, assuming up to one output row per source and vertex."""
    return ceil(col("n_vertices") * col("n_vertices") / _PATH_ROWS_PER_TASK)


def shortest_paths(graph: Networks, sources: DataFrame | None = None) -> DataFrame:
    """Compute ``distance`` and ``n_paths`` from each ``source_id`` to every other ``target_id`` in its component.

    ``sources`` must have a ``vertex`` column and defaults to all vertices. To query specific pairs,
    :mod:`~patronlens.operators.graph.hub_labels` gives the same results from a much smaller table.
    """

    def count_paths(
        ids: pa.Array, src: np.ndarray, dst: np.ndarray, source_indices: np.ndarray
    ) -> pa.Table:
        return build_path_table(
            ids, iter_bfs_batches(len(ids), src, dst, source_indices)
        )

    source_members = (
        graph.members
        if sources is None
        else graph.members.join(sources, "vertex", "left_semi")
    )
    schema = "source_id string, target_id string, distance int, n_paths bigint"
    return search_from_sources(
        graph,
        source_members,
        num_path_batches(),
        count_paths,
        traversal.path_counts,
        schema,
    )


def build_block_demands(blocks: DataFrame) -> DataFrame:
    """Build the flow demands for computing betweenness within each block.

    Each vertex is weighted by the number of vertices whose paths enter the block through it.
    """
    # Halve the source weights because every pair is counted in both directions.
    weights = [col("src_weight") / 2, col("dst_weight") / 2, "src_weight", "dst_weight"]
    return build_demands(
        blocks,
        struct(*BLOCK_KEY),
        ["block_vertices", "block_links", "block_vertices"],
        weights,
    )


def _compute_exact_credits(graph: Networks) -> DataFrame:
    blocks = materialize(find_biconnected_components(graph))
    is_bridge = col("block_links") == 1
    bridges = blocks.where(is_bridge).select(
        *LINK_KEY, col("src_weight").cast("double") * col("dst_weight")
    )
    return compute_link_flows(
        build_block_demands(blocks.where(~is_bridge)), graph
    ).union(bridges)


def _compute_sampled_credits(
    graph: Networks, n_sources: int, seed: int, id_mapping: IdMapping | None
) -> DataFrame:
    def compute_batch_credits(
        ids: pa.Array, src: np.ndarray, dst: np.ndarray, source_indices: np.ndarray
    ) -> pa.Table:
        credit = compute_link_credits(len(ids), src, dst, source_indices)
        return pa.table({"src": ids.take(src), "dst": ids.take(dst), "credit": credit})

    members = graph.members.withColumn("name", col("vertex"))
    members = members if id_mapping is None else id_mapping.decode(members, "name")
    sources = top_k_per_group(
        members, ["component"], [xxhash64(lit(seed), "name"), "vertex"], n_sources
    ).drop("name")
    n_batches = ceil(least("n_vertices", lit(n_sources)) / SOURCES_PER_TASK)
    schema = "src string, dst string, credit double"
    return search_from_sources(
        graph, sources, n_batches, compute_batch_credits, traversal.link_credits, schema
    )


def edge_betweenness(
    graph: Networks,
    n_sources: int | None = None,
    seed: int = 0,
    id_mapping: IdMapping | None = None,
) -> DataFrame:
    """Compute each link's ``betweenness``: the fraction of shortest paths using it, summed over all connected pairs.

    Each search is restricted to one of the :mod:`~patronlens.operators.graph.blocks`, and bridges need no search. The
    cost is therefore vertices times links per block, regardless of component size (Puzis et al., 2012).

    With ``n_sources``, that many sources are sampled from each component and the sums are scaled up. The estimate
    is unbiased, and exact for components with at most ``n_sources`` vertices. If the vertices are encoded with
    ``id_mapping``, sampling is based on their original ids.
    """
    if n_sources is None:
        credits = _compute_exact_credits(graph)
        scale = lit(1)
    else:
        credits = _compute_sampled_credits(graph, n_sources, seed, id_mapping)
        scale = greatest(col("n_vertices") / n_sources, lit(1)) / 2
    return (
        credits.groupBy(*LINK_KEY)
        .agg(F.sum("credit").alias("credit"))
        .join(graph.links, LINK_KEY)
        .select(*graph.links.columns, (col("credit") * scale).alias("betweenness"))
    )


def centrality(graph: Networks) -> DataFrame:
    """Compute ``degree``, ``n_reachable``, within-component ``closeness`` and ``betweenness`` for each ``vertex``."""

    def compute_vertex_credits(
        ids: pa.Array, src: np.ndarray, dst: np.ndarray, source_indices: np.ndarray
    ) -> pa.Table:
        credit = np.zeros(len(ids))
        distance = np.zeros(len(ids), np.int64)
        for batch in iter_bfs_batches(len(ids), src, dst, source_indices):
            credit += batch.credits(len(src))[1].reshape(-1, len(ids)).sum(axis=0)
            distance += batch.distance.reshape(-1, len(ids)).sum(axis=0)
        return pa.table({"vertex": ids, "credit": credit, "distance": distance})

    n_batches = ceil(col("n_vertices") / SOURCES_PER_TASK)
    schema = "vertex string, credit double, distance bigint"
    n_reachable = col("n_vertices") - 1
    return (
        search_from_sources(
            graph,
            graph.members,
            n_batches,
            compute_vertex_credits,
            traversal.vertex_credits,
            schema,
        )
        .groupBy("vertex")
        .agg(F.sum("credit").alias("credit"), F.sum("distance").alias("distance"))
        .join(graph.members, "vertex")
        .join(degrees(graph.links), "vertex")
        .select(
            "vertex",
            "degree",
            n_reachable.alias("n_reachable"),
            (n_reachable / col("distance")).alias("closeness"),
            snap_to_zero(col("credit") / 2).alias("betweenness"),
        )
    )
