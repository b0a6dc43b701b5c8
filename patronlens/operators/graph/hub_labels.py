"""A hub labeling index for looking up the distance and shortest-path count of any vertex pair without a traversal.

Vertices are ranked by descending centrality, and the *hub* of a path is its highest-ranked vertex. A vertex's label
lists each hub it reaches by shortest paths that end at their own hub, with the length and count of those paths. Every
shortest path splits at its hub into two such paths, so joining two labels counts it exactly once (Zhang and Yu, 2020).
Few paths avoid all central vertices, so there are far fewer label entries than vertex pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    floor,
    log2,
    min_by,
    try_sum,
    xxhash64,
)

from patronlens.operators.graph import traversal
from patronlens.operators.graph.components import Networks
from patronlens.operators.graph.kernels import build_path_table, iter_bfs_batches
from patronlens.operators.graph.links import LINK_KEY
from patronlens.operators.graph.paths import (
    edge_betweenness,
    search_from_sources,
    num_path_batches,
)
from patronlens.operators.joins import join_shared_values
from patronlens.operators.numbering import IdMapping
from patronlens.operators.ranking import add_row_numbers
from patronlens.workspace import materialize

# Source vertices sampled per component to estimate centrality. The ranking affects only the size of the index.
_NUM_RANKING_SOURCES = 32


def _rank_vertices(graph: Networks) -> DataFrame:
    """Return the materialized members with a zero-based ``rank``, ordered by the sampled betweenness of their links."""
    scores = edge_betweenness(graph, _NUM_RANKING_SOURCES)
    scores_by_vertex = scores.select(
        explode(array(*LINK_KEY)).alias("vertex"), "betweenness"
    ).groupBy("vertex")
    # Order randomly within log2 buckets. A strict order would give a path graph labels of half its length.
    centrality_buckets = materialize(
        scores_by_vertex.agg(
            floor(log2(F.round(F.sum("betweenness")) + 1.5)).alias("grade")
        )
    )
    ranks = add_row_numbers(
        centrality_buckets, [desc("grade"), xxhash64("vertex"), "vertex"], "rank"
    )
    return materialize(graph.members.join(ranks.drop("grade"), "vertex"))


def build_hub_labels(graph: Networks) -> DataFrame:
    """Return one row per ``vertex`` and ``hub``, with their ``distance`` and the ``n_paths`` between them with that hub."""

    def compute_labels(
        ids: pa.Array, src: np.ndarray, dst: np.ndarray, hubs: np.ndarray
    ) -> pa.Table:
        return build_path_table(
            ids,
            (
                batch.above_sources()
                for batch in iter_bfs_batches(len(ids), src, dst, hubs, pruned=True)
            ),
        )

    members = _rank_vertices(graph)
    links = graph.links.select("component", "n_vertices", "n_links", *LINK_KEY)
    vertex_ranks = members.select("vertex", "rank")
    for endpoint in LINK_KEY:
        links = (
            links.join(vertex_ranks.toDF(endpoint, "rank"), endpoint)
            .withColumn(endpoint, col("rank"))
            .drop("rank")
        )
    hubs = members.withColumn("vertex", col("rank"))
    ranked_graph = Networks(
        hubs, materialize(links), graph.most_links, graph.task_links
    )
    schema = "source_id bigint, target_id bigint, distance int, n_paths bigint"
    labels = search_from_sources(
        ranked_graph,
        hubs,
        num_path_batches(),
        compute_labels,
        traversal.hub_path_counts,
        schema,
    )
    labels = labels.join(vertex_ranks.toDF("hub", "source_id"), "source_id").join(
        vertex_ranks.toDF("vertex", "target_id"), "target_id"
    )
    self_labels = members.selectExpr(
        "vertex", "vertex AS hub", "0 AS distance", "1L AS n_paths"
    )
    return self_labels.union(labels.select(*self_labels.columns))


def look_up_paths(labels: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return ``distance`` and ``n_paths`` for each distinct, connected pair of ``source_id`` and ``target_id``.

    ``labels`` is the materialized output of :func:`build_hub_labels`. Each vertex in the graph has one path of
    length 0 to itself.
    """
    pair_key = ["source_id", "target_id"]
    id_mapping = IdMapping.of(labels, "vertex", "hub")
    labels = materialize(
        id_mapping.encode(
            labels.select("vertex", "hub", "distance", "n_paths"), "hub", "vertex"
        )
    )
    pairs = materialize(
        id_mapping.encode(pairs.select(*pair_key), *pair_key).distinct()
    )
    endpoint_labels = [
        labels.toDF(endpoint, "hub", f"distance_{i}", f"n_paths_{i}")
        for i, endpoint in enumerate(pair_key, 1)
    ]
    paths_via_hubs = join_shared_values(pairs, *endpoint_labels, *pair_key, "hub")
    # Counts of longer paths through other hubs can overflow a bigint even when the shortest-path count fits.
    n_paths = try_sum(
        col("n_paths_1").cast("decimal(19,0)") * col("n_paths_2").cast("decimal(19,0)")
    )
    shortest_paths = (
        paths_via_hubs.groupBy(
            *pair_key, expr("distance_1 + distance_2").alias("distance")
        )
        .agg(n_paths.alias("n_paths"))
        .groupBy(*pair_key)
        .agg(
            F.min("distance").alias("distance"),
            min_by("n_paths", "distance").cast("bigint").alias("n_paths"),
        )
    )
    return id_mapping.decode(shortest_paths, *pair_key)
