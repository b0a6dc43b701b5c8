"""Size and connectivity of the user graph across many thresholds, without enumerating the links of large cliques.

At a low threshold, two popular businesses link all the users they have in common. Users with the same set of popular
businesses are therefore counted as a group, and only pairs that share a less popular business are enumerated.

Both cases produce ``src`` and ``dst`` rows that are valid for thresholds from ``lowest`` to ``highest``. These rows
preserve the connectivity of the full graph, and each represents ``n_ends`` of its link endpoints.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    substring_index,
)

from patronlens.operators.graph.components import connected_components
from patronlens.operators.graph.links import LINK_KEY
from patronlens.operators.interactions import build_member_sets
from patronlens.operators.joins import (
    join_aggregate,
    join_shared_values,
    add_column_suffix,
)
from patronlens.operators.overlap import (
    POPULARITY_THRESHOLD,
    find_shared_members,
    deduplicate_sets,
)
from patronlens.workspace import materialize, materialize_counted

_PAIR_KEY = ["id_1", "id_2"]
_SWEEP_COLUMNS = [*LINK_KEY, "lowest", "highest", "n_ends"]


def _build_popular_links(members: DataFrame, min_threshold: int) -> DataFrame:
    """Build the links that result from the popular businesses in ``members`` alone.

    Users with identical business sets are deduplicated to two representatives before pairing. The second is weighted
    to account for the removed duplicates, each of which is linked directly to it.
    """
    representatives, duplicates = deduplicate_sets(
        members, keep=2, min_size=min_threshold
    )
    duplicates = materialize(duplicates.selectExpr("id AS copy", "originals[1] AS id"))
    weights = materialize(
        duplicates.groupBy("id").agg((count("*") + 1).alias("weight"))
    )
    links = (
        find_shared_members(representatives, min_threshold).groupBy(*_PAIR_KEY).count()
    )
    for suffix in ("_1", "_2"):
        links = links.join(
            add_column_suffix(weights, suffix), f"id{suffix}", "left"
        ).fillna({f"weight{suffix}": 1})
    links = links.selectExpr(*_PAIR_KEY, "1", "count", "2 * weight_1 * weight_2")
    duplicate_links = join_aggregate(
        duplicates,
        representatives.join(weights, "id").groupBy("id", "weight").count(),
        "id",
    )
    return links.union(
        duplicate_links.selectExpr("id", "copy", "1", "count", "weight")
    ).toDF(*_SWEEP_COLUMNS)


def _build_representative_links(
    members: DataFrame, min_threshold: int, popularity_threshold: int
) -> DataFrame:
    """Build rows that represent every link exactly once at each threshold from ``min_threshold`` upwards."""
    popular_businesses, n_popular = materialize_counted(
        members.groupBy("member").count().where(col("count") > popularity_threshold)
    )
    if not n_popular:
        overlaps = (
            find_shared_members(members, min_threshold).groupBy(*_PAIR_KEY).count()
        )
        return overlaps.selectExpr(*_PAIR_KEY, "1", "count", "2").toDF(*_SWEEP_COLUMNS)
    popular_members, rare_members = (
        materialize(members.join(popular_businesses, "member", how))
        for how in ("left_semi", "left_anti")
    )
    overlaps = materialize(
        find_shared_members(rare_members, 1)
        .groupBy(*_PAIR_KEY)
        .agg(count("*").alias("n_rare"))
    )
    join_sides = (
        add_column_suffix(popular_members, suffix, ["member"])
        for suffix in ("_1", "_2")
    )
    popular_overlaps = (
        join_shared_values(
            overlaps.select(*_PAIR_KEY), *join_sides, *_PAIR_KEY, "member"
        )
        .groupBy(*_PAIR_KEY)
        .count()
    )
    overlaps = overlaps.join(popular_overlaps, _PAIR_KEY, "left").fillna({"count": 0})
    return _build_popular_links(popular_members, min_threshold).union(
        overlaps.selectExpr(*_PAIR_KEY, "count + 1", "count + n_rare", "2")
    )


def sweep_thresholds(
    interactions: DataFrame,
    thresholds: range,
    popularity_threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Compute link, user and component counts and the largest component size per ``threshold`` on shared businesses.

    Connected components run once, on the disjoint union of the graphs for all thresholds. A business with more than
    ``popularity_threshold`` users generates no candidate pairs itself, which affects the query plan but not the result.
    """
    min_threshold = min(thresholds)
    threshold_col = explode(lit(list(thresholds))).alias("threshold")
    links = _build_representative_links(
        build_member_sets(interactions, "user"), min_threshold, popularity_threshold
    )
    links = materialize(links.where(col("highest") >= min_threshold))
    threshold_links = links.select("*", threshold_col).where(
        "threshold BETWEEN lowest AND highest"
    )
    membership = connected_components(
        threshold_links.select(
            *[
                concat_ws(":", "threshold", endpoint).alias(endpoint)
                for endpoint in LINK_KEY
            ]
        )
    )
    component_sizes = membership.where("vertex = component").select(
        substring_index("component", ":", 1).cast("int").alias("threshold"),
        "n_vertices",
    )
    all_thresholds = interactions.sparkSession.range(0, 1, numPartitions=1).select(
        threshold_col, lit(0)
    )
    endpoint_counts = threshold_links.select("threshold", "n_ends").union(
        all_thresholds
    )
    return (
        component_sizes.unionByName(endpoint_counts, allowMissingColumns=True)
        .groupBy("threshold")
        .agg(
            expr("sum(n_ends) div 2").alias("n_links"),
            F.sum("n_vertices").alias("n_users"),
            count("n_vertices").alias("n_components"),
            F.max("n_vertices").alias("largest_component"),
        )
        .fillna(0)
    )
