"""Jobs on the user co-occurrence graph (users with businesses in common), including checkpointed edge removal."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from patronlens import filesystem
from patronlens.jobs.inputs import JobInputs, get_rejects_path
from patronlens.operators.graph.blocks import (
    BLOCK_KEY,
    find_cut_vertices,
    find_biconnected_components,
)
from patronlens.operators.graph.components import Networks
from patronlens.operators.graph.cut_trace import CUT_SCHEMA, iter_cuts
from patronlens.operators.graph.girvan_newman import MAX_CUTS, ScoreOn, girvan_newman
from patronlens.operators.graph.hub_labels import build_hub_labels
from patronlens.operators.graph.links import LINK_KEY, build_cooccurrence_graph
from patronlens.operators.graph.partitions import list_communities
from patronlens.operators.graph.paths import edge_betweenness
from patronlens.operators.graph.quotient import QuotientGraph
from patronlens.operators.graph.relay import MessagePassingGraph
from patronlens.sources.csv_files import Dialect, read_interactions
from patronlens.sources.reports import write_betweenness, write_communities
from patronlens.sources.stored import VersionedTable, VersionedFolder
from patronlens.workspace import run_in_parallel, materialize, materialize_with_cleanup


def report_betweenness(
    spark: SparkSession,
    min_shared: int,
    input_path: str,
    output_path: str,
    *,
    count_repeats: bool = False,
    strict: bool = False,
    dialect: Dialect = "plain",
) -> DataFrame:
    """Link users with enough businesses in common and write each edge's betweenness in descending order."""
    inputs = JobInputs(spark, output_path, strict, dialect)

    def compute_betweenness() -> DataFrame:
        edges = build_cooccurrence_graph(
            inputs.csv("interactions", input_path), min_shared, count_repeats
        )
        return edge_betweenness(Networks.of(edges)).select(*LINK_KEY, "betweenness")

    scores = materialize_with_cleanup(spark, compute_betweenness)
    write_betweenness(scores, output_path)
    return scores


def report_communities(
    spark: SparkSession,
    min_shared: int,
    input_path: str,
    betweenness_path: str,
    output_path: str,
    *,
    max_cuts: int = MAX_CUTS,
    score_on: ScoreOn = "original",
    count_repeats: bool = False,
    strict: bool = False,
    dialect: Dialect = "plain",
) -> DataFrame:
    """Write the original graph's edge betweenness and the communities found by Girvan-Newman."""
    filesystem.require_paths_absent(spark, betweenness_path)
    inputs = JobInputs(spark, output_path, strict, dialect)

    def detect_communities() -> DataFrame:
        graph = Networks.of(
            build_cooccurrence_graph(
                inputs.csv("interactions", input_path), min_shared, count_repeats
            )
        )
        scores = materialize(edge_betweenness(graph))
        _, membership = run_in_parallel(
            spark,
            lambda: write_betweenness(scores, betweenness_path),
            lambda: girvan_newman(graph, max_cuts, score_on, scores=scores),
        )
        return list_communities(membership)

    communities = materialize_with_cleanup(spark, detect_communities)
    write_communities(communities, output_path)
    return communities


def _load_interactions(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    strict: bool,
    dialect: Dialect,
) -> DataFrame:
    rejects_path = get_rejects_path(output_path, "interactions")
    return read_interactions(
        spark, input_path, dialect=dialect, rejects_path=rejects_path, strict=strict
    )


def _load_networks(
    spark: SparkSession,
    min_shared: int,
    input_path: str,
    output_path: str,
    strict: bool,
    dialect: Dialect,
) -> Networks:
    return Networks.of(
        build_cooccurrence_graph(
            _load_interactions(spark, input_path, output_path, strict, dialect),
            min_shared,
        )
    )


def store_weak_points(
    spark: SparkSession,
    min_shared: int,
    input_path: str,
    output_path: str,
    *,
    strict: bool = False,
    dialect: Dialect = "plain",
) -> DataFrame:
    """Find the graph's bridges and cut vertices, and publish the ``links`` and ``cut_users`` tables.

    Each edge is labelled with its block (biconnected component), the maximal subgraph containing it that stays
    connected when any one user is removed. A rerun publishes a new version of both tables. Returns ``links``.
    """
    blocks = materialize_with_cleanup(
        spark,
        lambda: find_biconnected_components(
            _load_networks(spark, min_shared, input_path, output_path, strict, dialect)
        ),
    )
    flag_exprs = [
        "block_links = 1 AS is_bridge",
        "src_weight > 1 AS src_is_cut",
        "dst_weight > 1 AS dst_is_cut",
    ]
    edges, _ = VersionedFolder(spark, output_path).publish_tables(
        links=blocks.selectExpr(
            *LINK_KEY, *BLOCK_KEY, "block_vertices AS block_users", *flag_exprs
        ),
        cut_users=find_cut_vertices(blocks).withColumnRenamed("vertex", "user_id"),
    )
    return edges


def store_path_index(
    spark: SparkSession,
    min_shared: int,
    input_path: str,
    output_path: str,
    *,
    strict: bool = False,
    dialect: Dialect = "plain",
) -> DataFrame:
    """Publish the ``labels`` table, a hub label index for distance and shortest-path queries between users."""
    graph = _load_networks(spark, min_shared, input_path, output_path, strict, dialect)
    (labels,) = VersionedFolder(spark, output_path).publish_tables(
        labels=build_hub_labels(graph)
    )
    return labels


def store_crowd_communities(
    spark: SparkSession,
    min_shared: int,
    input_path: str,
    output_path: str,
    *,
    iterations: int = 10,
    count_repeats: bool = False,
    strict: bool = False,
    dialect: Dialect = "plain",
) -> DataFrame:
    """Detect communities by label propagation when popular businesses produce too many edges to materialize.

    Publishes the quotient graph as the ``class_links`` and ``class_members`` tables, each user's community as
    ``users``, and each community's size and modularity contribution as ``communities``. Returns ``communities``.
    """
    graph = QuotientGraph.of(
        _load_interactions(spark, input_path, output_path, strict, dialect),
        min_shared,
        count_repeats,
    )
    message_graph = MessagePassingGraph.of(graph)
    membership = message_graph.propagate_labels(iterations)
    *_, communities = VersionedFolder(spark, output_path).publish_tables(
        class_links=graph.links,
        class_members=graph.membership().withColumnRenamed("vertex", "user_id"),
        users=membership.withColumnRenamed("vertex", "user_id"),
        communities=message_graph.community_scores(membership),
    )
    return communities


def checkpoint_edge_cuts(
    graph: Networks, path: str, max_cuts: int = MAX_CUTS
) -> DataFrame:
    """Remove the highest-betweenness edges until the table at ``path`` holds ``max_cuts`` cuts, and return those cuts.

    Each cut is checkpointed before the next is computed. An interrupted run resumes after the last checkpoint,
    and a completed run can be extended by increasing ``max_cuts``.
    """
    spark = graph.links.sparkSession
    cuts_table = VersionedTable(spark, path, CUT_SCHEMA)
    for cut in iter_cuts(graph, max_cuts, done=sorted(cuts_table.read().collect())):
        cuts_table.add(
            spark.createDataFrame(pa.Table.from_pylist([cut._asdict()])), cut.cut_no
        )
    return cuts_table.read().where(col("cut_no") <= max_cuts)
