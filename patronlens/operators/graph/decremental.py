"""Incremental updates to edge betweenness after a link is removed.

Only vertex pairs with a shortest path through the link are rerouted, and each such pair has one vertex closer to each
endpoint. If the link was on a cycle, paths change only within its block, or biconnected component (Jamour, Skiadopoulos
and Kalnis, 2018). The flow from the block's smaller side to the other side is therefore subtracted, then recomputed
without the link. If the link was a bridge, the flow that crossed it is subtracted starting from each endpoint, which
takes only two traversals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from patronlens.operators.graph.blocks import BLOCK_KEY, find_biconnected_components
from patronlens.operators.graph.components import Networks
from patronlens.operators.graph.flows import build_demands, compute_link_flows
from patronlens.operators.graph.links import LINK_KEY
from patronlens.operators.graph.paths import compute_distances, edge_betweenness
from patronlens.operators.joins import join_aggregate
from patronlens.workspace import run_in_parallel, materialize, materialize_with_metric


def _signed_graph_key(sign: Column) -> Column:
    return struct("component", sign.alias("sign"))


def _build_bridge_cut_demands(graph: Networks, cuts: DataFrame) -> DataFrame:
    bridges = cuts.select(
        "component", struct(*LINK_KEY, "src_weight", "dst_weight").alias("cut")
    )
    remaining_links = graph.links.join(bridges, "component").where(
        "src != cut.src OR dst != cut.dst"
    )
    send_weight_template = "CASE {} WHEN cut.src THEN -cut.dst_weight WHEN cut.dst THEN -cut.src_weight ELSE 0 END"
    weights = [
        *(expr(send_weight_template.format(endpoint)) for endpoint in LINK_KEY),
        lit(1),
        lit(1),
    ]
    return build_demands(
        remaining_links,
        _signed_graph_key(lit(-1)),
        ["n_vertices", "n_links", lit(2).cast("bigint")],
        weights,
    )


def _assign_cut_sides(graph: Networks, cuts: DataFrame) -> DataFrame:
    """Assign each ``vertex`` a ``side``: -1 if closer to the ``src`` of its component's cut, 1 if closer to ``dst``, else 0."""
    endpoints = cuts.select(posexplode(array(*LINK_KEY)).alias("end", "source"))
    distances = compute_distances(graph, endpoints.selectExpr("source AS vertex")).join(
        endpoints, "source"
    )
    return distances.groupBy("vertex").agg(
        expr("sum(if(end = 0, distance, -distance))").alias("side")
    )


def _build_cycle_cut_demands(
    blocks: DataFrame, cuts: DataFrame, sides: DataFrame
) -> DataFrame:
    links = blocks.join(
        cuts.select(*BLOCK_KEY, struct(*LINK_KEY).alias("cut")), BLOCK_KEY
    )
    members = (
        links.select("component", explode(array(*LINK_KEY)).alias("vertex"))
        .distinct()
        .join(sides, "vertex")
    )
    side_counts = members.where("side != 0").groupBy("component", "side").count()
    smaller_sides = side_counts.groupBy("component").agg(
        F.min(struct("count", "side")).alias("senders")
    )
    for endpoint in LINK_KEY:
        links = links.join(sides.toDF(endpoint, f"{endpoint}_side"), endpoint)
    flow_signs = expr(
        "explode(if(src = cut.src AND dst = cut.dst, array(-1), array(-1, 1)))"
    )
    links = join_aggregate(links, smaller_sides, "component").withColumn(
        "sign", flow_signs
    )
    send_weights = [
        expr(f"if({endpoint}_side = senders.side, sign * {endpoint}_weight, 0)")
        for endpoint in LINK_KEY
    ]
    receive_weights = [
        expr(f"if({endpoint}_side = -senders.side, {endpoint}_weight, 0)")
        for endpoint in LINK_KEY
    ]
    return build_demands(
        links,
        _signed_graph_key(col("sign")),
        ["block_vertices", "block_links", "senders.count"],
        send_weights + receive_weights,
    )


def build_rerouting_demands(graph: Networks, cuts: DataFrame) -> DataFrame:
    """Return materialized demands whose flows equal the change in betweenness from removing ``cuts`` (one link per component)."""
    blocks, sides = run_in_parallel(
        cuts.sparkSession,
        lambda: materialize(find_biconnected_components(graph)),
        lambda: materialize(_assign_cut_sides(graph, cuts)),
    )
    cuts, is_bridge = blocks.join(cuts, LINK_KEY, "left_semi"), col("block_links") == 1
    cycle_demands = _build_cycle_cut_demands(blocks, cuts.where(~is_bridge), sides)
    return materialize(
        _build_bridge_cut_demands(graph, cuts.where(is_bridge)).union(cycle_demands)
    )


def update_betweenness(
    scores: DataFrame, cuts: DataFrame, remaining_graph: Networks
) -> DataFrame:
    """Return the :func:`~patronlens.operators.graph.paths.edge_betweenness` of ``remaining_graph``, the graph after ``cuts``.

    ``scores`` is the materialized betweenness before the cuts; cuts that match none of its links are ignored. Components
    with no cuts keep their scores, those with one cut are updated incrementally, and the rest are fully recomputed.
    """
    cuts = scores.join(cuts, LINK_KEY, "left_semi").select(
        "component", "n_links", *LINK_KEY
    )
    cut_counts = cuts.groupBy("component", "n_links").agg(
        count("*").alias("n"), F.min(struct(*LINK_KEY)).alias("cut")
    )
    metrics = array(F.max(when(col("n") == 1, col("n_links"))), count_if(col("n") > 1))
    cut_counts, (max_links, n_stale) = materialize_with_metric(cut_counts, metrics)
    stale_components = cut_counts.where("n > 1")
    partial_scores = scores.join(stale_components, "component", "left_anti").select(
        *LINK_KEY, "betweenness"
    )
    if max_links:
        single_cuts = cut_counts.where("n = 1")
        previous_graph = Networks.of_placed(
            scores.join(single_cuts, "component", "left_semi"),
            max_links,
            remaining_graph.task_links,
        )
        partial_scores = partial_scores.union(
            compute_link_flows(
                build_rerouting_demands(previous_graph, single_cuts.select("cut.*")),
                previous_graph,
            )
        )
    if n_stale:
        stale_links = remaining_graph.links.join(
            scores.join(stale_components, "component", "left_semi"),
            LINK_KEY,
            "left_semi",
        )
        recomputed_scores = edge_betweenness(
            remaining_graph.matching(
                materialize(stale_links.select("component").distinct())
            )
        )
        partial_scores = partial_scores.union(
            recomputed_scores.select(*LINK_KEY, "betweenness")
        )
    return remaining_graph.links.join(
        partial_scores.groupBy(*LINK_KEY).agg(
            F.sum("betweenness").alias("betweenness")
        ),
        LINK_KEY,
    )
