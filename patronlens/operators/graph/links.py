"""Construction of the user co-occurrence graph, and basic views such as degrees and adjacency lists."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
)

from patronlens.operators.interactions import (
    compute_cooccurrence,
    build_member_counts,
    build_member_sets,
)
from patronlens.operators.joins import symmetrize_pairs, salted_join, add_column_suffix
from patronlens.operators.overlap import find_shared_members, deduplicate_sets
from patronlens.workspace import materialize

LINK_KEY = ["src", "dst"]


def weighted_links(
    interactions: DataFrame, threshold: int, involving: DataFrame | None = None
) -> DataFrame:
    """Return links between users who share at least ``threshold`` distinct businesses, counted in ``n_shared``."""
    pairs = compute_cooccurrence(interactions, "user", threshold, involving)
    return pairs.select("id_1", "id_2", "n_shared").toDF(*LINK_KEY, "n_shared")


def _build_single_business_links(member_counts: DataFrame, threshold: int) -> DataFrame:
    """Return user pairs whose row counts at a single business have a product of at least ``threshold``.

    The join key includes the minimum count required by the user with more rows, so only qualifying pairs are generated.
    """
    sqrt_threshold = math.ceil(math.sqrt(threshold))
    high_counts = member_counts.where(col("n_rows") >= sqrt_threshold).withColumn(
        "enough", ceil(threshold / col("n_rows"))
    )
    candidates = member_counts.withColumn(
        "enough", explode(sequence(lit(1), least("n_rows", lit(sqrt_threshold))))
    )
    join_keys = ["member", "enough"]
    pairs = salted_join(
        add_column_suffix(high_counts, "_1", join_keys),
        add_column_suffix(candidates, "_2", join_keys),
        join_keys,
    ).where("id_1 != id_2")
    return pairs.select(least("id_1", "id_2"), greatest("id_1", "id_2"))


def build_links_by_row_pairs(member_counts: DataFrame, threshold: int) -> DataFrame:
    """Link ids whose ``n_rows`` products, summed over each shared ``member``, are at least ``threshold``.

    ``member_counts`` should already be materialized.
    """
    overlaps = (
        find_shared_members(member_counts, 2)
        .groupBy("id_1", "id_2")
        .agg(expr("sum(n_rows_1 * n_rows_2) AS n_row_pairs"))
    )
    multi_business_links = overlaps.where(col("n_row_pairs") >= threshold).select(
        "id_1", "id_2"
    )
    return (
        multi_business_links.union(
            _build_single_business_links(member_counts, threshold)
        )
        .toDF(*LINK_KEY)
        .distinct()
    )


def build_cooccurrence_graph(
    interactions: DataFrame, threshold: int, count_repeats: bool = False
) -> DataFrame:
    """Return materialized links between users who share at least ``threshold`` distinct businesses.

    With ``count_repeats``, a business counts once for every combination of the two users' rows for it.
    If large cliques produce too many links to list, use :class:`~patronlens.operators.graph.quotient.QuotientGraph`.
    """
    if not count_repeats:
        return materialize(weighted_links(interactions, threshold).select(*LINK_KEY))
    return materialize(
        build_links_by_row_pairs(build_member_counts(interactions, "user"), threshold)
    )


def build_spanning_links(interactions: DataFrame, threshold: int) -> DataFrame:
    """Return materialized links with the same connected components as :func:`build_cooccurrence_graph`.

    Use this when only connectivity matters. Large groups of users with identical business sets form cliques in the
    full graph, but here each user is linked only to the first user of the group.
    """
    members, duplicates = deduplicate_sets(
        build_member_sets(interactions, "user"), min_size=threshold
    )
    overlaps = find_shared_members(members, threshold).groupBy("id_1", "id_2").count()
    links = (
        overlaps.where(col("count") >= threshold)
        .drop("count")
        .union(duplicates.selectExpr("originals[0]", "id"))
    )
    return materialize(links.toDF(*LINK_KEY))


def arcs(links: DataFrame) -> DataFrame:
    """Return each link in both directions."""
    return symmetrize_pairs(links.select(*LINK_KEY), ("src", "dst"))


def degrees(links: DataFrame) -> DataFrame:
    """Return the ``degree`` of each ``vertex`` that has at least one link."""
    return (
        arcs(links).groupBy(col("src").alias("vertex")).agg(count("*").alias("degree"))
    )


def get_vertices(links: DataFrame) -> DataFrame:
    """Return each distinct ``vertex`` that has at least one link."""
    return degrees(links).select("vertex")


def build_adjacency_lists(links: DataFrame) -> DataFrame:
    """Return one row per ``vertex`` with its sorted ``neighbours`` and its ``degree``, for export."""
    return (
        arcs(links)
        .groupBy(col("src").alias("vertex"))
        .agg(
            sort_array(collect_list("dst")).alias("neighbours"),
            count("*").alias("degree"),
        )
    )
