"""Community detection algorithms that scale linearly with the number of edges, for graphs of any size."""

import itertools
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    least,
    negative,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from patronlens.operators.graph.components import Networks
from patronlens.operators.graph.links import LINK_KEY, arcs, degrees, get_vertices
from patronlens.operators.graph.paths import edge_betweenness
from patronlens.operators.joins import join_aggregate
from patronlens.operators.numbering import IdMapping
from patronlens.workspace import (
    materialize,
    materialize_with_metric,
    rolling_scratch,
    new_scratch_path,
)

_ITERATIONS_PER_PLAN = 3
# The threshold for a central edge is capped at this multiple of its component's mean betweenness.
_HIGH_BETWEENNESS_FACTOR = 4
# Cuts that leave at least this fraction of a community's total degree in one component are not yet a real split.
_DOMINANT_COMPONENT_FRACTION = 0.9


def propagate_labels(links: DataFrame, iterations: int = 10) -> DataFrame:
    """Return each ``vertex`` and its ``community`` after ``iterations`` rounds of synchronous label propagation.

    Every vertex starts with its id as its label. In each round, it takes the most frequent label among itself
    and its neighbours, with ties going to the smallest label. Votes are pre-aggregated before the shuffle.
    """
    self_loops = get_vertices(links).select("vertex", "vertex")
    voters = materialize(arcs(links).union(self_loops).toDF("vertex", "voter"))
    labels = self_loops.toDF("vertex", "community")
    for iteration in range(1, iterations + 1):
        labels = (
            join_aggregate(voters, labels.toDF("voter", "community"), "voter")
            .groupBy("vertex", "community")
            .count()
            .groupBy("vertex")
            .agg(
                F.min(struct(negative("count"), "community"))["community"].alias(
                    "community"
                )
            )
        )
        if (iterations - iteration) % _ITERATIONS_PER_PLAN == 0:
            labels = materialize(labels)
    return labels


def _select_central_links(
    graph: Networks, n_sources: int, seed: int, id_mapping: IdMapping
) -> DataFrame:
    """Materialize the edges with high sampled betweenness, always including the top edge of each component."""
    scores = materialize(edge_betweenness(graph, n_sources, seed, id_mapping))
    mean = avg("betweenness")
    thresholds = scores.groupBy("component").agg(
        least(_HIGH_BETWEENNESS_FACTOR * mean, sqrt(mean * F.max("betweenness"))).alias(
            "bar"
        )
    )
    return materialize(
        join_aggregate(scores, thresholds, "component")
        .where("betweenness >= bar * (1 - 1e-9)")
        .select(*LINK_KEY)
    )


def _split_if_modularity_improves(users: DataFrame, links: DataFrame) -> DataFrame:
    """Split each ``community`` of ``users`` by ``component`` if that increases modularity.

    Adds ``is_open``: whether further cuts could still increase it. ``m`` is the edge count used to compute modularity.
    """
    for end in LINK_KEY:
        links = links.join(
            users.select("vertex", "community", "component").toDF(
                end, f"{end}_in", f"{end}_piece"
            ),
            end,
        )
    cut_sizes = (
        links.where("src_in = dst_in AND src_piece != dst_piece")
        .groupBy(col("src_in").alias("community"))
        .count()
    )
    components = users.groupBy("community", "component", "m").agg(
        F.sum("degree").cast("decimal(18,0)").alias("part")
    )
    component_degree = col("part")
    community_degree = col("whole")
    community_stats = components.groupBy("community").agg(
        F.sum(component_degree).cast("decimal(18,0)").alias("whole"),
        F.sum(component_degree * component_degree).alias("squares"),
        F.max(component_degree).alias("largest"),
    )
    m = col("m").cast("decimal(18,0)")
    should_split = community_degree * community_degree - col(
        "squares"
    ) > 4 * m * zeroifnull("count")
    # A split cuts at least one edge, so it cannot improve a community whose squared degree sum is at most 4m.
    is_open = when(should_split, component_degree * component_degree > 4 * m).otherwise(
        col("largest") >= _DOMINANT_COMPONENT_FRACTION * community_degree
    )
    assignments = join_aggregate(
        components, community_stats.join(cut_sizes, "community", "left"), "community"
    ).select(
        "component",
        when(should_split, col("component")).otherwise(col("community")),
        is_open,
    )
    return join_aggregate(
        users.drop("community"),
        assignments.toDF("component", "community", "is_open"),
        "component",
    )


def detect_divisive_communities(
    graph: Networks, n_sources: int = 128, per_component: bool = False
) -> DataFrame:
    """Assign each ``vertex`` a ``community`` by removing batches of central edges until modularity stops increasing.

    Each step estimates betweenness from ``n_sources`` vertices per component and removes the highest-scoring edges.
    A community is split into its components if that increases the modularity of the whole graph, so the partition after
    each step is the best so far. A community is final once a real split fails to increase it. With ``per_component``,
    each input component is scored on its own edges, independently of the others.
    """
    # Every step shuffles all active edges several times, so encode the ids as short strings to reduce shuffle size.
    id_mapping = IdMapping.as_text(graph.members, "vertex")
    members = materialize(id_mapping.encode(graph.members, "component", "vertex"))
    links = id_mapping.encode(graph.links.select(*LINK_KEY), *LINK_KEY).join(
        members.withColumnRenamed("vertex", "src"), "src"
    )
    graph = replace(graph, members=members, links=materialize(links))
    spark = graph.links.sparkSession
    active_graph = graph
    finalized = []
    finalized_path = new_scratch_path(spark, "settled")
    users = graph.members.join(degrees(graph.links), "vertex")
    m = "n_links" if per_component else f"{graph.links.count()}L"
    users = users.selectExpr("vertex", "degree", f"{m} AS m", "component AS community")
    with rolling_scratch(spark) as start_pass:
        for step in itertools.count(1):
            start_pass()
            active_graph = active_graph.without(
                _select_central_links(active_graph, n_sources, step, id_mapping)
            )
            users = users.join(
                active_graph.members.select("vertex", "component"), "vertex", "left"
            )
            users = materialize(
                users.withColumn("component", coalesce("component", "vertex"))
            )
            users, n_open = materialize_with_metric(
                _split_if_modularity_improves(users, graph.links), count_if("is_open")
            )
            finalized.append(
                materialize(
                    users.where("NOT is_open").select("vertex", "community"),
                    f"{finalized_path}/{step}",
                )
            )
            if not n_open:
                return id_mapping.decode(
                    reduce(DataFrame.union, finalized), "vertex", "community"
                )
            users = users.where("is_open")
            active_graph, users = active_graph.matching(
                users.where("vertex = component")
            ), users.drop("component", "is_open")
