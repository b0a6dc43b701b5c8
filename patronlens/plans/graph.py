"""Analyses of the user graph, where an edge joins users with at least ``threshold`` reviewed businesses in common."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from patronlens.functions.text import format_comma_list
from patronlens.jobs.graph import checkpoint_edge_cuts
from patronlens.operators.graph import (
    blocks,
    communities,
    components,
    girvan_newman,
    links,
    partitions,
    paths,
    sweep,
)
from patronlens.operators.graph.components import Networks
from patronlens.operators.graph.decremental import update_betweenness
from patronlens.operators.graph.hub_labels import build_hub_labels, look_up_paths
from patronlens.operators.graph.links import LINK_KEY
from patronlens.operators.graph.quotient import QuotientGraph
from patronlens.operators.graph.relay import MessagePassingGraph
from patronlens.operators.joins import join_aggregate, with_group_size
from patronlens.operators.ranking import top_k_per_group
from patronlens.sources.stored import VersionedFolder
from patronlens.sources.tables import read_table, read_tables
from patronlens.workspace import (
    run_in_parallel,
    materialize,
    materialize_with_cleanup,
    new_scratch_path,
)

MIN_SHARED_BUSINESSES = 4


def _load_links(spark: SparkSession, data_dir: str, threshold: int) -> DataFrame:
    return links.build_cooccurrence_graph(
        read_table(spark, data_dir, "coreviews"), threshold
    )


def _load_component_graph(
    spark: SparkSession, data_dir: str, threshold: int
) -> Networks:
    return Networks.of(_load_links(spark, data_dir, threshold))


def _load_component_members(
    spark: SparkSession, data_dir: str, threshold: int
) -> DataFrame:
    spanning_edges = links.build_spanning_links(
        read_table(spark, data_dir, "coreviews"), threshold
    )
    return components.connected_components(spanning_edges).drop("n_links")


def _load_quotient_graph(
    spark: SparkSession, data_dir: str, threshold: int
) -> QuotientGraph:
    return QuotientGraph.of(
        read_table(spark, data_dir, "coreviews"), threshold, count_repeats=True
    )


def _select_with_user_id(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(col("vertex").alias("user_id"), *columns)


def _with_sizes(membership: DataFrame) -> DataFrame:
    return _select_with_user_id(
        with_group_size(membership, ["community"], "community_size"),
        "community",
        "community_size",
    )


def graph_adjacency(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    threshold: int = MIN_SHARED_BUSINESSES,
) -> DataFrame:
    """Write the graph's edges and vertices, and return the adjacency list of each user in the graph."""
    edges = _load_links(spark, data_dir, threshold)
    output_folder = VersionedFolder(
        spark, output_path or new_scratch_path(spark, "graph")
    )
    edges, _ = output_folder.publish_tables(
        links=edges, vertices=links.get_vertices(edges)
    )
    return _select_with_user_id(
        links.build_adjacency_lists(edges).withColumn(
            "neighbours", format_comma_list("neighbours")
        ),
        "neighbours",
        "degree",
    )


def links_counting_repeats(
    spark: SparkSession, data_dir: str, threshold: int = MIN_SHARED_BUSINESSES
) -> DataFrame:
    """Return the graph's edges when repeated reviews count, so repeat reviewers of a single business can be adjacent.

    A popular business has too many user pairs to enumerate, so each row connects two equivalence classes of users.
    """
    return _load_quotient_graph(spark, data_dir, threshold).links.withColumnsRenamed(
        {"src": "src_class", "dst": "dst_class"}
    )


def link_class_members(
    spark: SparkSession, data_dir: str, threshold: int = MIN_SHARED_BUSINESSES
) -> DataFrame:
    """List the users of each equivalence class, for expanding :func:`links_counting_repeats` to user-level edges."""
    return _select_with_user_id(
        _load_quotient_graph(spark, data_dir, threshold).membership(),
        "level",
        "class_id",
    )


def networks_counting_repeats(
    spark: SparkSession, data_dir: str, threshold: int = MIN_SHARED_BUSINESSES
) -> DataFrame:
    """Return each user's degree and component in :func:`links_counting_repeats`, without enumerating its edges."""
    graph = _load_quotient_graph(spark, data_dir, threshold)
    users = graph.degrees().join(
        graph.components().withColumnRenamed("n_vertices", "component_size"), "vertex"
    )
    return _select_with_user_id(users, "degree", "component", "component_size")


def communities_counting_repeats(
    spark: SparkSession,
    data_dir: str,
    threshold: int = MIN_SHARED_BUSINESSES,
    iterations: int = 10,
) -> DataFrame:
    """Run label propagation on :func:`links_counting_repeats`.

    Returns each user's community and that community's contribution to the modularity.
    """
    message_graph = MessagePassingGraph.of(
        _load_quotient_graph(spark, data_dir, threshold)
    )
    membership = message_graph.propagate_labels(iterations)
    scores = message_graph.community_scores(membership).withColumnRenamed(
        "n_users", "community_size"
    )
    users = join_aggregate(membership, scores, "community")
    return _select_with_user_id(
        users, "community", "community_size", "inner_links", "contribution"
    )


def paths_counting_repeats(
    spark: SparkSession, data_dir: str, threshold: int = MIN_SHARED_BUSINESSES
) -> DataFrame:
    """Compute shortest paths in :func:`links_counting_repeats` from each component's highest-degree user."""
    graph = _load_quotient_graph(spark, data_dir, threshold)
    message_graph, members = run_in_parallel(
        spark, lambda: MessagePassingGraph.of(graph), graph.components
    )
    sources = top_k_per_group(
        members.join(message_graph.degrees(), "vertex"),
        ["component"],
        [desc("degree"), "vertex"],
        1,
    )
    return message_graph.shortest_paths(sources.select("vertex"))


def centrality_counting_repeats(
    spark: SparkSession,
    data_dir: str,
    threshold: int = MIN_SHARED_BUSINESSES,
    n_sources: int = 32,
) -> DataFrame:
    """Estimate each user's centrality in :func:`links_counting_repeats`, sampling ``n_sources`` users per component."""
    graph = _load_quotient_graph(spark, data_dir, threshold)
    message_graph, members = run_in_parallel(
        spark,
        lambda: MessagePassingGraph.of(graph),
        lambda: materialize(graph.components()),
    )
    estimates = materialize_with_cleanup(
        spark, lambda: message_graph.centrality(members, n_sources)
    )
    return estimates.toDF("user_id", "est_closeness", "est_betweenness")


def connected_components(
    spark: SparkSession, data_dir: str, threshold: int = MIN_SHARED_BUSINESSES
) -> DataFrame:
    """Label each user in the graph with their connected component."""
    members = _load_component_members(spark, data_dir, threshold)
    return _select_with_user_id(
        members.withColumnRenamed("n_vertices", "component_size"),
        "component",
        "component_size",
    )


def graph_threshold_sweep(
    spark: SparkSession, data_dir: str, lowest: int = 2, highest: int = 8
) -> DataFrame:
    """Report the graph's size and connectivity at each threshold, to help choose one for community detection."""
    return sweep.sweep_thresholds(
        read_table(spark, data_dir, "coreviews"), range(lowest, highest + 1)
    )


def network_favourite_businesses(
    spark: SparkSession,
    data_dir: str,
    threshold: int = MIN_SHARED_BUSINESSES,
    k: int = 3,
) -> DataFrame:
    """Return each component's top ``k`` businesses by the number of members who reviewed them."""
    members = _load_component_members(spark, data_dir, threshold)
    return partitions.get_top_shared_businesses(
        members, read_table(spark, data_dir, "coreviews"), k
    )


def shortest_path_counts(
    spark: SparkSession, data_dir: str, threshold: int = MIN_SHARED_BUSINESSES
) -> DataFrame:
    """Return the distance and number of shortest paths for every pair of connected users."""
    return paths.shortest_paths(_load_component_graph(spark, data_dir, threshold))


def acquaintance_path_counts(
    spark: SparkSession,
    data_dir: str,
    threshold: int = MIN_SHARED_BUSINESSES,
    acquainted: int = 2,
) -> DataFrame:
    """Look up distances and shortest-path counts in a hub label index.

    Only pairs of users who share at least ``acquainted`` businesses are queried.
    """
    pairs = materialize(
        links.weighted_links(
            read_table(spark, data_dir, "coreviews"), min(acquainted, threshold)
        )
    )
    graph = Networks.of(pairs.where(col("n_shared") >= threshold).select(*LINK_KEY))
    labels = materialize_with_cleanup(spark, lambda: build_hub_labels(graph))
    query_pairs = pairs.where(col("n_shared") >= acquainted).selectExpr(
        "src AS source_id", "dst AS target_id"
    )
    return look_up_paths(labels, query_pairs)


def cut_user_impact(
    spark: SparkSession, data_dir: str, threshold: int = MIN_SHARED_BUSINESSES
) -> DataFrame:
    """Find the cut vertices (articulation points) and measure the impact of removing each one.

    Reports how many parts the component splits into, and how many users and user pairs become disconnected.
    """
    cut_vertices = blocks.find_cut_vertices(
        blocks.find_biconnected_components(
            _load_component_graph(spark, data_dir, threshold)
        )
    )
    return cut_vertices.withColumnRenamed("vertex", "user_id")


def betweenness_after_top_cuts(
    spark: SparkSession, data_dir: str, threshold: int = MIN_SHARED_BUSINESSES
) -> DataFrame:
    """Remove each component's highest-betweenness edge and return the other edges' betweenness before and after."""
    graph = _load_component_graph(spark, data_dir, threshold)
    scores = materialize(paths.edge_betweenness(graph))
    removed_edges = materialize(girvan_newman.get_top_links(scores).select(*LINK_KEY))
    updated_scores = update_betweenness(
        scores, removed_edges, graph.without(removed_edges)
    ).selectExpr(*LINK_KEY, "betweenness AS betweenness_after")
    return scores.selectExpr(*LINK_KEY, "betweenness AS betweenness_before").join(
        updated_scores, LINK_KEY
    )


def sampled_edge_betweenness(
    spark: SparkSession,
    data_dir: str,
    threshold: int = MIN_SHARED_BUSINESSES,
    n_sources: int = 128,
) -> DataFrame:
    """Estimate each edge's betweenness from ``n_sources`` randomly sampled users per component."""
    scores = paths.edge_betweenness(
        _load_component_graph(spark, data_dir, threshold), n_sources
    )
    return scores.select(*LINK_KEY, col("betweenness").alias("est_betweenness"))


def user_centrality(
    spark: SparkSession, data_dir: str, threshold: int = MIN_SHARED_BUSINESSES
) -> DataFrame:
    """Compute each user's betweenness and closeness centrality within their component."""
    return paths.centrality(
        _load_component_graph(spark, data_dir, threshold)
    ).withColumnRenamed("vertex", "user_id")


def edge_cut_trace(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    threshold: int = MIN_SHARED_BUSINESSES,
    max_cuts: int = girvan_newman.MAX_CUTS,
) -> DataFrame:
    """Record each Girvan-Newman edge removal and the resulting modularity, resuming from any existing checkpoint."""
    path = output_path or new_scratch_path(spark, "cut-trace")
    return checkpoint_edge_cuts(
        _load_component_graph(spark, data_dir, threshold), path, max_cuts
    )


def first_cut_communities(
    spark: SparkSession, data_dir: str, threshold: int = MIN_SHARED_BUSINESSES
) -> DataFrame:
    """Run Girvan-Newman on the whole graph, measuring modularity against the graph left after the first cut."""
    membership = girvan_newman.girvan_newman(
        _load_component_graph(spark, data_dir, threshold), score_on="first_cut"
    )
    return _select_with_user_id(membership, "community")


def home_state_modularity(
    spark: SparkSession, data_dir: str, threshold: int = MIN_SHARED_BUSINESSES
) -> DataFrame:
    """Group users into communities by home state and return each state's contribution to the modularity."""
    edges = _load_links(spark, data_dir, threshold)
    home_states = materialize(
        partitions.assign_home_states(
            edges, *read_tables(spark, data_dir, "coreviews", "businesses")
        )
    )
    return partitions.community_scores(edges, home_states).withColumnRenamed(
        "community", "home_state"
    )


def communities_per_component(
    spark: SparkSession, data_dir: str, threshold: int = MIN_SHARED_BUSINESSES
) -> DataFrame:
    """Run Girvan-Newman on each component independently, so that cuts reach every part of a large graph."""
    graph = _load_component_graph(spark, data_dir, threshold)
    membership = girvan_newman.girvan_newman_per_component(graph)
    return _select_with_user_id(
        membership.join(graph.members, "vertex"), "component", "community"
    )


def approx_divisive_communities(
    spark: SparkSession, data_dir: str, threshold: int = 2
) -> DataFrame:
    """Split large components by removing batches of edges ranked by sampled betweenness.

    Returns one row per user in the graph.
    """
    graph = _load_component_graph(spark, data_dir, threshold)
    return _with_sizes(
        materialize_with_cleanup(
            spark, lambda: communities.detect_divisive_communities(graph)
        )
    )


def label_propagation_communities(
    spark: SparkSession,
    data_dir: str,
    threshold: int = MIN_SHARED_BUSINESSES,
    iterations: int = 10,
) -> DataFrame:
    """Run a fixed number of label propagation iterations, for graphs too large to recompute betweenness repeatedly."""
    return _with_sizes(
        communities.propagate_labels(
            _load_links(spark, data_dir, threshold), iterations
        )
    )


def community_agreement_report(
    spark: SparkSession, data_dir: str, threshold: int = MIN_SHARED_BUSINESSES
) -> DataFrame:
    """Compare Girvan-Newman with label propagation per component, to show where the cheaper algorithm is sufficient."""
    graph = _load_component_graph(spark, data_dir, threshold)
    divisive, propagated = run_in_parallel(
        spark,
        lambda: materialize_with_cleanup(
            spark, lambda: girvan_newman.girvan_newman_per_component(graph)
        ),
        lambda: materialize_with_cleanup(
            spark, lambda: communities.propagate_labels(graph.links)
        ),
    )
    return partitions.compare_partitions(
        graph, divisive=divisive, propagated=propagated
    )
