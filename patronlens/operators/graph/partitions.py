"""Metrics and summaries for a graph partition, given as a ``membership`` table of ``vertex`` and ``community``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    sort_array,
    when,
)

from patronlens.functions.numeric import snap_to_zero
from patronlens.operators.graph.components import Networks
from patronlens.operators.graph.links import arcs, get_vertices
from patronlens.operators.interactions import get_distinct_pairs
from patronlens.operators.ranking import top_k_per_group
from patronlens.operators.reviews import get_business_states
from patronlens.workspace import materialize


def score_communities_from_degrees(
    user_degrees: DataFrame, n_links: int, by: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`community_scores` from each user's ``community``, ``degree`` and internal degree (``inner``)."""
    m = float(n_links)
    expected_share = col("degree_sum") / (2 * m)
    return (
        user_degrees.groupBy(*by, "community")
        .agg(
            count("*").alias("n_users"),
            expr("sum(inner) div 2").alias("inner_links"),
            F.sum("degree").alias("degree_sum"),
        )
        .withColumn(
            "contribution",
            snap_to_zero(
                col("inner_links") / m - expected_share * expected_share, 1e-15
            ),
        )
    )


def community_scores(
    links: DataFrame,
    membership: DataFrame,
    n_links: int | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_users``, ``inner_links``, ``degree_sum`` and the modularity ``contribution`` of each community.

    If ``links`` is a subgraph, pass the link count of the full graph as ``n_links``. To score several partitions
    at once, pass the ``membership`` columns that identify each partition as ``by``.
    """
    labels = membership.select(*by, "vertex", "community")
    labelled_arcs = (
        arcs(links)
        .join(labels.toDF(*by, "src", "community"), "src")
        .join(labels.toDF(*by, "dst", "other"), [*by, "dst"], "left")
    )
    inner_degree = count_if(col("other") == col("community"))
    user_degrees = labelled_arcs.groupBy(*by, "community", "src").agg(
        count("*").alias("degree"), inner_degree.alias("inner")
    )
    return score_communities_from_degrees(
        user_degrees, links.count() if n_links is None else n_links, by
    )


def modularity(
    links: DataFrame, membership: DataFrame, n_links: int | None = None
) -> float:
    """Return the fraction of links within communities minus that expected by chance (Newman and Girvan, 2004)."""
    return (
        community_scores(links, membership, n_links)
        .agg(F.sum("contribution"))
        .first()[0]
        or 0.0
    )


def compare_partitions(graph: Networks, **partitions: DataFrame) -> DataFrame:
    """Compare two named partitions per ``component``: ``n_users``, community counts, modularities, ``adjusted_rand``.

    The adjusted Rand index (Hubert and Arabie, 1985) is 1 for identical partitions and 0 for chance-level agreement.
    Each component is scored on its own links.
    """

    def n_pairs(size_col: str) -> Column:
        n = col(size_col).cast("decimal(18,0)")
        return (n * (n - 1)).cast("double") / 2

    labelled = graph.members
    report = labelled.where("vertex = component").selectExpr(
        "component", "n_vertices AS n_users", "n_links AS m"
    )
    for name, membership in partitions.items():
        labelled = labelled.join(
            membership.select("vertex", col("community").alias(name)), "vertex"
        )
    labelled = materialize(labelled)
    for name in partitions:
        scores = community_scores(
            graph.links,
            labelled.withColumnRenamed(name, "community"),
            1,
            by=["component"],
        )
        totals = scores.groupBy("component").agg(
            count("*").alias(f"n_{name}"),
            F.sum(n_pairs("n_users")).alias(f"{name}_pairs"),
            F.sum("inner_links").alias("inner"),
            F.sum(F.pow("degree_sum", 2)).alias("squares"),
        )
        modularity_score = snap_to_zero(
            col("inner") / col("m") - col("squares") / F.pow(2 * col("m"), 2), 1e-12
        )
        report = (
            report.join(totals, "component")
            .withColumn(f"{name}_modularity", modularity_score)
            .drop("inner", "squares")
        )
    contingency = (
        labelled.groupBy("component", *partitions).count().groupBy("component")
    )
    report = report.join(
        contingency.agg(
            count("*").alias("n_cells"), F.sum(n_pairs("count")).alias("both")
        ),
        "component",
    )
    pairs_1, pairs_2 = (col(f"{name}_pairs") for name in partitions)
    expected_pairs = pairs_1 * pairs_2 / n_pairs("n_users")
    count_cols = [f"n_{name}" for name in partitions]
    adjusted_rand = snap_to_zero(
        (col("both") - expected_pairs) / ((pairs_1 + pairs_2) / 2 - expected_pairs),
        1e-12,
    )
    adjusted_rand = (
        when(col("n_cells") == least(*count_cols), 1.0)
        .otherwise(adjusted_rand)
        .alias("adjusted_rand")
    )
    return report.select(
        "component",
        "n_users",
        *count_cols,
        *[f"{name}_modularity" for name in partitions],
        adjusted_rand,
    )


def list_communities(membership: DataFrame) -> DataFrame:
    """Return one row per ``community`` with its sorted ``members``, for export."""
    return membership.groupBy("community").agg(
        sort_array(collect_list("vertex")).alias("members")
    )


def assign_home_states(
    links: DataFrame, interactions: DataFrame, businesses: DataFrame
) -> DataFrame:
    """Assign each linked user the most common state among their businesses as ``community``, or 'unknown' if none."""
    business_states = get_business_states(businesses).where("state != ''").distinct()
    counts = (
        get_distinct_pairs(interactions)
        .join(business_states, "business_id")
        .groupBy("user_id", "state")
        .count()
    )
    home_states = top_k_per_group(
        counts, ["user_id"], [desc("count"), "state"], 1
    ).withColumnRenamed("user_id", "vertex")
    return (
        get_vertices(links)
        .join(home_states, "vertex", "left")
        .select("vertex", coalesce("state", lit("unknown")).alias("community"))
    )


def get_top_shared_businesses(
    members: DataFrame, interactions: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` businesses per ``component`` by user count, with the fraction of members sharing each."""
    counts = (
        get_distinct_pairs(interactions)
        .join(members.withColumnRenamed("vertex", "user_id"), "user_id")
        .groupBy("component", "n_vertices", "business_id")
        .agg(count("*").alias("n_users"))
    )
    return top_k_per_group(
        counts, ["component"], [desc("n_users"), "business_id"], k
    ).select(
        "component",
        "place",
        "business_id",
        "n_users",
        (col("n_users") / col("n_vertices")).alias("member_share"),
    )
