"""A sequential, resumable variant of :mod:`~patronlens.operators.graph.girvan_newman`.

Each cut is yielded before the next is computed, so the caller can persist it. Each step cuts and rescores one
component on the cluster. The driver collects one row per component that has been cut or is still a candidate, so the
collected size is bounded by the number of cuts. Scores of large components are materialized and updated
incrementally after each cut.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    explode,
    from_json,
    lit,
)
from pyspark.sql.pandas.types import from_arrow_schema

from patronlens.filesystem import TemporaryFolder
from patronlens.operators.graph.components import Networks
from patronlens.operators.graph.decremental import update_betweenness
from patronlens.operators.graph.girvan_newman import (
    LOOKAHEAD_LINKS,
    MAX_CUTS,
    ScoreOn,
    cut_priority,
    get_top_links,
)
from patronlens.operators.graph.kernels import (
    iter_girvan_newman_cuts,
    label_components,
    encode_links,
)
from patronlens.operators.graph.links import LINK_KEY
from patronlens.operators.graph.partitions import community_scores
from patronlens.operators.graph.paths import edge_betweenness
from patronlens.workspace import materialize, new_scratch_path, scratch_scope

CUT_SCHEMA = "cut_no int, src string, dst string, betweenness double, n_components bigint, modularity double"

# Per-component modularity terms, measured on the uncut graph, and the highest-betweenness link if any links remain.
_COMPONENT_STATS_SCHEMA = pa.schema(
    {
        "component": pa.string(),
        "inner_links": pa.int64(),
        "degree_sum": pa.int64(),
        "src": pa.string(),
        "dst": pa.string(),
        "betweenness": pa.float64(),
    }
)


class Cut(NamedTuple):
    """A removed link with its betweenness, and the component count and modularity after its removal."""

    cut_no: int
    src: str
    dst: str
    betweenness: float
    n_components: int
    modularity: float


def remove_top_edge(graph: Networks) -> DataFrame:
    """Return all links except the one with the highest betweenness."""
    return graph.links.where(~_is_cut_link(list(iter_cuts(graph, 1)))).select(*LINK_KEY)


def _is_cut_link(cuts: Sequence[Cut | Row]) -> Column:
    cut_keys = from_json(
        lit(json.dumps([[cut.src, cut.dst] for cut in cuts])), "array<array<string>>"
    )
    return array_contains(cut_keys, array(*LINK_KEY))


def _rescore_components_in_task(links: DataFrame) -> DataFrame:
    """Single-task equivalent of :meth:`_LargeComponent.stale_pieces`, for a component known to be small."""

    def compute_stats(table: pa.Table) -> pa.Table:
        table = table.sort_by([("src", "ascending"), ("dst", "ascending")])
        ids, src, dst = encode_links(table)
        is_cut, is_new, is_counted = (
            table[col_name].to_numpy() for col_name in ("is_cut", "is_new", "counted")
        )
        labels = label_components(len(ids), src[~is_cut], dst[~is_cut])
        rows = []
        for label in np.unique(labels[np.append(src[is_new], dst[is_new])]):
            is_member = labels == label
            n_endpoints, (uncut_indices,) = (
                is_counted * (1 * is_member[src] + is_member[dst]),
                (is_member[src] & ~is_cut).nonzero(),
            )
            row = {
                "component": ids[label].as_py(),
                "inner_links": (n_endpoints == 2).sum(),
                "degree_sum": n_endpoints.sum(),
            }
            if len(uncut_indices):
                local_ids = is_member.cumsum() - 1
                link_index, score, _ = next(
                    iter_girvan_newman_cuts(
                        is_member.sum(),
                        local_ids[src[uncut_indices]],
                        local_ids[dst[uncut_indices]],
                    )
                )
                row |= {
                    endpoint: table[endpoint][uncut_indices[link_index]].as_py()
                    for endpoint in ("src", "dst")
                } | {"betweenness": score}
            rows.append(row)
        return pa.Table.from_pylist(rows, _COMPONENT_STATS_SCHEMA)

    return links.groupBy("component").applyInArrow(
        compute_stats, from_arrow_schema(_COMPONENT_STATS_SCHEMA)
    )


class _LargeComponent:
    """A component processed across many tasks, with its materialized ``scores`` as of the latest cut, if available."""

    def __init__(
        self, network: Networks, scores: DataFrame | None, scores_dir: str
    ) -> None:
        self._network = network
        self._scores = scores
        self._kept_in = scores_dir
        self._folder = None

    def stale_pieces(self, links: DataFrame) -> DataFrame:
        """Remove the ``is_cut`` links, update the scores, and return stats for components incident to an ``is_new`` link."""
        cuts = links.where("is_cut").select(*LINK_KEY)
        remaining_graph = self._network.without(cuts)
        scores = (
            edge_betweenness(remaining_graph)
            if self._scores is None
            else update_betweenness(self._scores, cuts, remaining_graph)
        )
        previous_folder, self._folder = self._folder, TemporaryFolder(
            links.sparkSession, self._kept_in
        )
        self._scores = materialize(scores, f"{self._folder.path}/scores")
        if previous_folder:
            previous_folder.remove()
        endpoints = links.where("is_new").select(
            explode(array(*LINK_KEY)).alias("vertex")
        )
        affected_ids = materialize(
            remaining_graph.members.join(endpoints, "vertex")
            .select("component")
            .distinct()
        )
        modularity_terms = community_scores(
            links.where("counted"),
            remaining_graph.members.withColumnRenamed("component", "community"),
        )
        stats = affected_ids.join(
            modularity_terms.withColumnRenamed("community", "component"),
            "component",
            "left",
        ).fillna(0)
        return stats.join(get_top_links(self._scores), "component", "left")


def iter_cuts(
    graph: Networks,
    max_cuts: int = MAX_CUTS,
    done: Sequence[Cut | Row] = (),
    score_on: ScoreOn = "original",
    task_links: int = LOOKAHEAD_LINKS,
) -> Iterator[Cut]:
    """Yield cuts, resuming after those in ``done``, until the total reaches ``max_cuts`` or no links remain.

    Components with up to ``task_links`` links are rescored in a single task and larger ones across many tasks. The
    result is the same either way.
    """
    if graph.links.where(_is_cut_link(done)).count() != len(done):
        raise ValueError("the earlier cuts were made in another graph")
    if len(done) >= max_cuts:
        return
    n_links = col("n_links").cast("decimal(18,0)")
    initial_totals = (
        graph.members.where("vertex = component")
        .agg(count("*"), F.sum(n_links), F.sum(4 * n_links * n_links))
        .first()
    )
    n_components, m, squared_degree_sums = (int(total or 0) for total in initial_totals)
    cuts, inner_links, stats_by_component, large_components = list(done), m, {}, {}
    scores_dir = new_scratch_path(graph.links.sparkSession, "scores")

    def collect_initial_stats(links: DataFrame) -> list[Row]:
        modularity_exprs = ["n_links AS inner_links", "2 * n_links AS degree_sum"]
        return links.selectExpr(
            "*", *modularity_exprs, "component AS network", "n_links AS network_links"
        ).collect()

    def apply_cuts(parent: Row, new_cuts: Sequence[Cut | Row]) -> None:
        """Replace the stats of ``parent`` with those of the components that remain after ``new_cuts``."""
        nonlocal n_components, inner_links, squared_degree_sums
        subgraph = active_graph.where(col("component") == parent.network)
        excluded_cuts = cuts[:1] if score_on == "first_cut" else []
        flags = {
            "is_cut": _is_cut_link(cuts),
            "is_new": _is_cut_link(new_cuts),
            "counted": ~_is_cut_link(excluded_cuts),
        }
        links, is_small = (
            subgraph.links.withColumns(flags),
            parent.network_links <= task_links,
        )
        if not is_small and parent.network not in large_components:
            initial_scores = (
                None
                if parent in resumed_components
                else scores.where(col("component") == parent.network)
            )
            large_components[parent.network] = _LargeComponent(
                subgraph, initial_scores, scores_dir
            )
        with scratch_scope(links.sparkSession):
            children = (
                _rescore_components_in_task(links)
                if is_small
                else large_components[parent.network].stale_pieces(links)
            )
            children = children.withColumns(
                {
                    col_name: lit(parent[col_name])
                    for col_name in ("network", "network_links")
                }
            ).collect()
        n_components += len(children) - 1
        inner_links += sum(child.inner_links for child in children) - parent.inner_links
        squared_degree_sums += (
            sum(child.degree_sum**2 for child in children) - parent.degree_sum**2
        )
        stats_by_component.update({child.component: child for child in children})

    resumed_components = collect_initial_stats(
        graph.links.where(_is_cut_link(done)).select("component", "n_links").distinct()
    )
    uncut_graph = graph.where(
        ~col("component").isin([row.component for row in resumed_components])
    )
    scores = edge_betweenness(uncut_graph)
    scores = materialize(scores) if graph.most_links > task_links else scores
    candidates = (
        get_top_links(scores).orderBy(cut_priority()).limit(max_cuts - len(done))
    )
    stats_by_component.update(
        {row.component: row for row in collect_initial_stats(candidates)}
    )
    active_graph = graph.where(
        col("component").isin(
            [*stats_by_component, *(row.component for row in resumed_components)]
        )
    )
    active_graph = replace(active_graph, links=materialize(active_graph.links))
    for row in resumed_components:
        apply_cuts(row, done)
    while len(cuts) < max_cuts and (
        components_with_links := [
            stats for stats in stats_by_component.values() if stats.betweenness
        ]
    ):
        top = min(
            components_with_links,
            key=lambda stats: (
                -int(stats.betweenness * 1e6 + 0.5),
                stats.src,
                stats.dst,
            ),
        )
        cuts.append(top)
        apply_cuts(top, [top])
        modularity = (4 * m * inner_links - squared_degree_sums) / (2 * m) ** 2
        yield Cut(
            len(cuts),
            top.src,
            top.dst,
            top.betweenness,
            n_components,
            modularity * (abs(modularity) >= 1e-12),
        )
