"""Community detection by repeatedly removing the link with the highest betweenness (Girvan and Newman, 2002).

The algorithm is sequential, but a cut only changes betweenness within its own component. Small components therefore
precompute their cut sequences in parallel, one task each, and the sequences are merged in the order that a sequential
run over the whole graph would produce. A large component contributes only its next cut, scored across the cluster,
and the merge stops at that cut until the next iteration. With no large components, one iteration makes all cuts. In
both cases, scores are updated incrementally after a cut (:mod:`~patronlens.operators.graph.decremental`).

A *search* is a subgraph with its own cut budget: either the whole graph or a single component.
For a resumable sequence of cuts, see :mod:`~patronlens.operators.graph.cut_trace`.
"""

from dataclasses import replace
from itertools import islice
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    floor,
    isnull,
    least,
    lit,
    row_number,
    struct,
    when,
)

from patronlens.operators.graph.components import Networks, label_components_in_tasks
from patronlens.operators.graph.decremental import update_betweenness
from patronlens.operators.graph.kernels import (
    iter_girvan_newman_cuts,
    label_components,
    encode_links,
)
from patronlens.operators.graph.links import LINK_KEY
from patronlens.operators.graph.paths import edge_betweenness
from patronlens.operators.ranking import top_k_per_group
from patronlens.workspace import (
    materialize,
    materialize_counted,
    rolling_scratch,
    repartition_by_keys,
)

MAX_CUTS = 50
# Up to this many links, cutting a component in a single task is faster than distributing each cut.
LOOKAHEAD_LINKS = 20_000

# The graph that modularity is measured on. With "first_cut", the first removed link is excluded from degrees
# and intra-community link counts, but still included in the total link count.
ScoreOn = Literal["original", "first_cut"]

_CUT_COLUMNS = ["search", "network", "cut_no", *LINK_KEY, "betweenness"]


def cut_priority() -> Column:
    """Return the sort key for cuts: betweenness rounded to six decimals, descending, with ties broken by link key."""
    return struct((-floor(col("betweenness") * 1e6 + 0.5)).alias("score"), *LINK_KEY)


def _assign_searches(links: DataFrame, per_component: bool) -> DataFrame:
    """Add each link's ``search`` key and its original component, ``network``."""
    search_key = col("component") if per_component else lit("")
    return links.withColumns({"search": search_key, "network": col("component")})


def get_top_links(scores: DataFrame) -> DataFrame:
    """Return the highest-betweenness link in each component, ordered by :func:`cut_priority`."""
    return top_k_per_group(scores, ["component"], [cut_priority()], 1).drop("place")


def _select_candidate_components(
    top_links: DataFrame, cuts: DataFrame, max_cuts: int
) -> DataFrame:
    """Select the components that can still be cut: with ``n`` cuts remaining, the ``n`` whose top links rank highest.

    Adds ``budget``, the maximum number of cuts for the component, and ``floor``, the betweenness below which a cut
    cannot be selected.
    """
    cut_counts = cuts.groupBy("search").agg(count("*").alias("n_done"))
    score_threshold = when(col("budget") == 1, col("betweenness") - 1e-6).otherwise(0.0)
    return (
        top_k_per_group(top_links, ["search"], [cut_priority()], max_cuts)
        .join(cut_counts, "search", "left")
        .fillna({"n_done": 0})
        .withColumn("budget", max_cuts - col("n_done") - col("place") + 1)
        .where("budget > 0")
        .withColumn("floor", F.max(score_threshold).over(Window.partitionBy("search")))
    )


def _compute_next_cuts(
    graph: Networks, candidates: DataFrame, max_cuts: int, lookahead_links: int
) -> DataFrame:
    """Compute the next cuts of each search, stopping at its budget or after the first cut of a large component."""

    def precompute_cuts(links: pa.Table) -> pa.Table:
        links = links.sort_by([("src", "ascending"), ("dst", "ascending")])
        ids, src, dst = encode_links(links)
        cut_indices, scores = [], []
        for link_index, score, _ in islice(
            iter_girvan_newman_cuts(len(ids), src, dst), links["budget"][0].as_py()
        ):
            cut_indices.append(link_index)
            scores.append(score)
            if score < links["floor"][0].as_py():
                break
        cut_columns = {
            col_name: links[col_name].take(cut_indices)
            for col_name in ("component", "src", "dst")
        }
        return pa.table(
            cut_columns | {"betweenness": scores, "step": range(len(cut_indices))}
        )

    is_large = col("n_links") > lookahead_links
    small_component_links = graph.links.select("component", *LINK_KEY).join(
        candidates.where(~is_large).select("component", "budget", "floor"), "component"
    )
    planned_cuts = (
        repartition_by_keys(small_component_links, "component")
        .groupBy("component")
        .applyInArrow(
            precompute_cuts,
            "component string, src string, dst string, betweenness double, step bigint",
        )
        .union(
            candidates.where(is_large).select(
                "component", *LINK_KEY, "betweenness", lit(0)
            )
        )
        .join(
            candidates.select("component", "search", "network", "n_done", "n_links"),
            "component",
        )
    )
    # A cut must follow the earlier cuts in its component, so it sorts by the lowest betweenness in the sequence so far.
    effective_priority = F.max(cut_priority()).over(
        Window.partitionBy("search", "component").orderBy("step")
    )
    merge_window = Window.partitionBy("search").orderBy("due", "step")
    return (
        planned_cuts.withColumn("due", effective_priority)
        .withColumn(
            "cut_no", (col("n_done") + row_number().over(merge_window)).cast("int")
        )
        .withColumn(
            "n_pauses",
            count_if(is_large).over(
                merge_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where((col("cut_no") <= max_cuts) & (col("n_pauses") == 0))
        .select(*_CUT_COLUMNS)
    )


def _compute_all_cuts(
    search_graph: Networks, scores: DataFrame, max_cuts: int, lookahead_links: int
) -> DataFrame:
    """Compute cuts until every search exhausts its budget or links, starting from the uncut graph's ``scores``."""
    scores = (
        materialize(scores) if search_graph.most_links > lookahead_links else scores
    )
    top_links = get_top_links(scores)
    link_counts = search_graph.links.groupBy("search").count()
    n_expected_cuts = (
        link_counts.agg(F.sum(least("count", lit(max_cuts)))).first()[0] or 0
    )
    cuts = top_links.limit(0).withColumn("cut_no", lit(0)).select(*_CUT_COLUMNS)
    remaining_graph = search_graph
    with rolling_scratch(cuts.sparkSession) as start_iteration:
        while True:
            start_iteration()
            candidates = materialize(
                _select_candidate_components(top_links, cuts, max_cuts)
            )
            cuts, n_cuts = materialize_counted(
                cuts.union(
                    _compute_next_cuts(
                        remaining_graph, candidates, max_cuts, lookahead_links
                    )
                )
            )
            if n_cuts >= n_expected_cuts:
                return cuts
            # Prune non-candidate components, since they can never become candidates later.
            remaining_graph = remaining_graph.matching(candidates).without(cuts)
            scores = materialize(update_betweenness(scores, cuts, remaining_graph))
            top_links = get_top_links(scores)


def _with_split_stats(cuts: DataFrame, final_components: DataFrame) -> DataFrame:
    """For each cut that splits a component, add the link count between the two parts (``lost_links``) and their degree sums.

    ``final_components`` are the components after all cuts (the ``*_atom`` columns). Only cut links connect them, so every
    earlier partition of an original component can be reconstructed from its few cuts, without reading its other links.
    """

    def replay_cuts(table: pa.Table) -> pa.Table:
        table = table.sort_by("cut_no")
        ids, src, dst = encode_links(
            table.select(["src_atom", "dst_atom"]).rename_columns(["src", "dst"])
        )
        is_counted = table["counted"].to_numpy()
        degree_sums = np.zeros(len(ids), np.int64)
        degree_sums[src], degree_sums[dst] = (
            2 * table["src_links"].to_numpy(),
            2 * table["dst_links"].to_numpy(),
        )
        np.add.at(degree_sums, np.concatenate([src, dst]), np.tile(is_counted, 2))
        split_stats = np.zeros((3, len(table)), np.int64)
        for i in range(len(table)):
            labels = label_components(len(ids), src[i + 1 :], dst[i + 1 :])
            if labels[src[i]] != labels[dst[i]]:
                on_src_side = labels == labels[src[i]]
                on_dst_side = labels == labels[dst[i]]
                crosses_split = (on_src_side[src] & on_dst_side[dst]) | (
                    on_dst_side[src] & on_src_side[dst]
                )
                split_stats[:, i] = (
                    is_counted[crosses_split].sum(),
                    degree_sums[on_src_side].sum(),
                    degree_sums[on_dst_side].sum(),
                )
        output_cols = [*table.column_names, "lost_links", "degree_1", "degree_2"]
        return pa.table([*table.columns, *split_stats], names=output_cols)

    for endpoint in LINK_KEY:
        cuts = cuts.join(
            final_components.select("vertex", "component", "n_links").toDF(
                endpoint, f"{endpoint}_atom", f"{endpoint}_links"
            ),
            endpoint,
        )
    stats_schema = "lost_links bigint, degree_1 bigint, degree_2 bigint"
    return cuts.groupBy("network").applyInArrow(
        replay_cuts, f"{cuts.schema.toNullable().toDDL()}, {stats_schema}"
    )


def _score_cuts(
    search_graph: Networks, cuts: DataFrame, score_on: ScoreOn
) -> tuple[DataFrame, DataFrame]:
    """Return the cuts with the ``merit`` after each one, and the components that result from all cuts.

    ``merit`` is the modularity scaled by (2m)^2. It is an integer, so ties between partitions compare exactly.
    """
    if score_on not in ("original", "first_cut"):
        raise ValueError(
            f"score_on must be 'original' or 'first_cut', got {score_on!r}"
        )
    final_components = materialize(
        search_graph.matching(cuts.select(col("network").alias("component"))).pieces(
            cuts
        )
    )
    is_counted = col("cut_no") > 1 if score_on == "first_cut" else lit(True)
    cuts = cuts.withColumn("counted", is_counted.cast("int"))

    def to_decimal(col_name: str) -> Column:
        return col(col_name).cast("decimal(18,0)")

    def cumulative_sum(column: str | Column) -> Column:
        return F.sum(column).over(Window.partitionBy("search").orderBy("cut_no"))

    initial_totals = (
        search_graph.links.join(
            cuts.where("counted = 0").select(*LINK_KEY, "counted"), LINK_KEY, "left"
        )
        .groupBy("search", "network")
        .agg(count("*").alias("m"), count_if(isnull("counted")).alias("inner"))
        .groupBy("search")
        .agg(
            F.sum("m").alias("m"),
            F.sum("inner").alias("inner"),
            F.sum(4 * to_decimal("inner") * to_decimal("inner")).alias("squares"),
        )
    )
    inner_links = col("inner") - cumulative_sum("lost_links")
    squared_degree_sums = col("squares") - 2 * cumulative_sum(
        to_decimal("degree_1") * to_decimal("degree_2")
    )
    scored_cuts = (
        _with_split_stats(cuts, final_components)
        .join(initial_totals, "search")
        .withColumn("merit", 4 * to_decimal("m") * inner_links - squared_degree_sums)
    )
    return materialize(scored_cuts), final_components


def _find_best_partition(
    graph: Networks,
    scores: DataFrame,
    per_component: bool,
    max_cuts: int,
    score_on: ScoreOn,
    lookahead_links: int,
) -> DataFrame:
    search_graph = replace(graph, links=_assign_searches(graph.links, per_component))
    cuts = _compute_all_cuts(
        search_graph, _assign_searches(scores, per_component), max_cuts, lookahead_links
    )
    scored_cuts, final_components = _score_cuts(search_graph, cuts, score_on)
    best_cut = F.max(struct("merit", "cut_no")).over(Window.partitionBy("search"))
    # When scored on its own, an uncut component has a modularity of 0.
    last_applied_cut_no = (
        when(best_cut["merit"] >= 0, best_cut["cut_no"]).otherwise(0)
        if per_component
        else best_cut["cut_no"]
    )
    inter_component_links = scored_cuts.select(
        "network", "src_atom", "dst_atom", col("cut_no") <= last_applied_cut_no
    )
    merged_components = label_components_in_tasks(
        inter_component_links.toDF("network", *LINK_KEY, "is_cut"), "network"
    )
    membership = final_components.select("vertex", col("component").alias("atom")).join(
        merged_components.select("vertex", "component").toDF("atom", "community"),
        "atom",
    )
    return graph.members.join(membership, "vertex", "left").select(
        "vertex", coalesce("community", "component").alias("community")
    )


def girvan_newman(
    graph: Networks,
    max_cuts: int = MAX_CUTS,
    score_on: ScoreOn = "original",
    lookahead_links: int = LOOKAHEAD_LINKS,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Return ``vertex`` and ``community`` for the highest-modularity partition within ``max_cuts`` total cuts.

    Ties go to the latest partition, and the uncut graph is not a candidate. A community's id is its minimum
    vertex id, and isolated vertices become singleton communities. Pass the graph's materialized
    :func:`~patronlens.operators.graph.paths.edge_betweenness` as ``scores`` to avoid recomputing it.
    """
    scores = edge_betweenness(graph) if scores is None else scores
    return _find_best_partition(
        graph, scores, False, max_cuts, score_on, lookahead_links
    )


def girvan_newman_per_component(
    graph: Networks, max_cuts: int = MAX_CUTS, lookahead_links: int = LOOKAHEAD_LINKS
) -> DataFrame:
    """Like :func:`girvan_newman`, but each component has its own cut budget and modularity, and may remain uncut."""

    def detect_communities(links: pa.Table) -> pa.Table:
        ids, src, dst = encode_links(
            links.sort_by([("src", "ascending"), ("dst", "ascending")])
        )
        best_scaled_modularity = 0
        best_labels = np.zeros(len(ids), np.intp)
        for _, _, labels in islice(
            iter_girvan_newman_cuts(len(ids), src, dst), max_cuts
        ):
            degree_sums = np.bincount(np.concatenate([labels[src], labels[dst]]))
            scaled_modularity = (
                4 * len(src) * np.count_nonzero(labels[src] == labels[dst])
                - degree_sums @ degree_sums
            )
            if scaled_modularity >= best_scaled_modularity:
                best_scaled_modularity = scaled_modularity
                best_labels = labels
        return pa.table({"vertex": ids, "community": ids.take(best_labels)})

    is_large = col("n_links") > lookahead_links
    small_component_links = repartition_by_keys(
        graph.links.where(~is_large).select("component", *LINK_KEY), "component"
    )
    membership = small_component_links.groupBy("component").applyInArrow(
        detect_communities, "vertex string, community string"
    )
    if graph.most_links > lookahead_links:
        large_components = graph.where(is_large)
        large_membership = _find_best_partition(
            large_components,
            edge_betweenness(large_components),
            True,
            max_cuts,
            "original",
            lookahead_links,
        )
        membership = membership.unionByName(large_membership)
    return membership
