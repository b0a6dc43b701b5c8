"""Join-based breadth-first search (BFS) and Brandes' accumulation, for components too large for a single task.

The state is one row per ``source`` and ``vertex``. Each BFS level is materialized, so lineage stays short
and losing an executor requires recomputing at most part of one level.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, pmod, xxhash64, zeroifnull

from patronlens.operators.graph.links import LINK_KEY, arcs
from patronlens.workspace import (
    materialize,
    materialize_counted,
    new_scratch_path,
    scratch_scope,
)

# Approximate number of state rows per batch of sources. Batching bounds scratch storage usage.
STATES_PER_BATCH = 5_000_000_000

_STATE_KEY = ["source", "vertex"]


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _iter_source_batches(sources: DataFrame) -> Iterator[DataFrame]:
    n_states = sources.agg(F.sum("n_vertices")).first()[0] or 1
    n_batches = math.ceil(n_states / STATES_PER_BATCH)
    for batch_index in range(n_batches):
        yield sources.where(pmod(xxhash64("vertex"), lit(n_batches)) == batch_index)


def _levels(
    links: DataFrame, sources: DataFrame, count_type: str, pruned: bool = False
) -> list[DataFrame]:
    """Return one BFS level per distance from 0, with ``n_paths`` per source and vertex. The last level is empty.

    A ``pruned`` search counts only paths on which the source is the lowest vertex, and stops once none remain.
    """
    path_count = (
        col("n_paths") * (col("next") > col("source")).cast("int")
        if pruned
        else col("n_paths")
    )
    adjacency = arcs(links).toDF("vertex", "next")
    initial_frontier = sources.select(
        col("vertex").alias("source"),
        "vertex",
        lit(1).cast(count_type).alias("n_paths"),
    )
    levels = [materialize(initial_frontier)]
    n_reached = 1
    while n_reached:
        frontier = levels[-1]
        if pruned:
            frontier = frontier.join(
                frontier.where("n_paths > 0").select("source").distinct(),
                "source",
                "left_semi",
            )
        reached = (
            frontier.join(adjacency, "vertex")
            .groupBy("source", col("next").alias("vertex"))
            .agg(F.sum(path_count).alias("n_paths"))
        )
        # In an undirected graph, any previously visited neighbour is in one of the last two levels.
        level, n_reached = materialize_counted(
            reached.join(_union_all(levels[-2:]).hint("merge"), _STATE_KEY, "left_anti")
        )
        levels.append(level)
    return levels


def _backpropagate_credits(
    links: DataFrame, levels: list[DataFrame]
) -> list[DataFrame]:
    """Compute per level and source the ``demand``-weighted ``credit`` from each ``child`` to its parent ``vertex``."""
    adjacency = arcs(links).toDF("child", "vertex")
    flows = []
    for parents, children in zip(levels[-2::-1], levels[:0:-1], strict=True):
        received = lit(0.0)
        if flows:
            totals = (
                flows[-1].groupBy(*_STATE_KEY).agg(F.sum("credit").alias("received"))
            )
            children = children.join(totals.hint("merge"), _STATE_KEY, "left")
            received = zeroifnull("received")
        credit_per_path = ((col("demand") + received) / col("n_paths")).alias(
            "per_path"
        )
        level_flows = (
            children.select("source", col("vertex").alias("child"), credit_per_path)
            .join(adjacency, "child")
            .join(parents.hint("merge"), _STATE_KEY)
            .select(
                *_STATE_KEY, "child", (col("per_path") * col("n_paths")).alias("credit")
            )
        )
        flows.append(materialize(level_flows))
    return flows


def _traverse_in_batches(
    links: DataFrame,
    sources: DataFrame,
    summarise: Callable[[DataFrame, DataFrame], DataFrame],
    add_demand: Callable[[DataFrame], DataFrame] = lambda level: level.withColumn(
        "demand", lit(1)
    ),
) -> DataFrame:
    summaries = []
    for batch in _iter_source_batches(sources):
        summary_path = new_scratch_path(links.sparkSession, "credits")
        with scratch_scope(links.sparkSession):
            levels = _levels(links, batch, "double")
            summary = summarise(
                _union_with_distance(levels),
                _union_all(
                    _backpropagate_credits(links, list(map(add_demand, levels)))
                ),
            )
            summaries.append(materialize(summary, summary_path))
    return _union_all(summaries)


def _union_with_distance(levels: list[DataFrame]) -> DataFrame:
    return _union_all(
        [
            level.withColumn("distance", lit(distance))
            for distance, level in enumerate(levels)
        ]
    )


def distances(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``distance`` from each ``source`` to every reachable ``vertex``, including itself."""
    return _union_with_distance(_levels(links, sources, "double")).drop("n_paths")


def path_counts(
    links: DataFrame, sources: DataFrame, pruned: bool = False
) -> DataFrame:
    """Return the ``distance`` and shortest path count ``n_paths`` per ``source_id`` and reachable ``target_id``."""
    return (
        _union_with_distance(_levels(links, sources, "bigint", pruned))
        .where("distance > 0 AND n_paths > 0")
        .withColumnsRenamed({"source": "source_id", "vertex": "target_id"})
    )


def hub_path_counts(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return :func:`path_counts` restricted to shortest paths on which the source is the lowest vertex."""
    return path_counts(links, sources, pruned=True)


def _sum_credits_per_link(_: DataFrame, flows: DataFrame) -> DataFrame:
    undirected_flows = flows.select(
        least("vertex", "child"), greatest("vertex", "child"), "credit"
    ).toDF(*LINK_KEY, "credit")
    return undirected_flows.groupBy(*LINK_KEY).agg(F.sum("credit").alias("credit"))


def link_credits(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return partial sums of each link's betweenness ``credit`` over the shortest paths from ``sources``."""
    return _traverse_in_batches(links, sources, _sum_credits_per_link)


def compute_weighted_credits(links: DataFrame, weights: DataFrame) -> DataFrame:
    """Compute :func:`link_credits`, weighting each pair by the source's ``sends`` times the target's ``gets``."""

    def add_demand(level: DataFrame) -> DataFrame:
        weighted = level.join(weights.selectExpr("vertex AS source", "sends"), "source")
        weighted = weighted.join(weights.select("vertex", "gets"), "vertex")
        return weighted.selectExpr(*level.columns, "sends * gets AS demand")

    return _traverse_in_batches(
        links, weights.where("sends != 0"), _sum_credits_per_link, add_demand
    )


def vertex_credits(links: DataFrame, sources: DataFrame) -> DataFrame:
    """Return partial sums per ``vertex`` of its betweenness ``credit`` and its ``distance`` to ``sources``."""

    def summarise(reached: DataFrame, flows: DataFrame) -> DataFrame:
        intermediate_credits = flows.where("vertex != source").select(
            "vertex", "credit", lit(0).alias("distance")
        )
        return (
            intermediate_credits.unionByName(
                reached.select("vertex", lit(0.0).alias("credit"), "distance")
            )
            .groupBy("vertex")
            .agg(F.sum("credit").alias("credit"), F.sum("distance").alias("distance"))
        )

    return _traverse_in_batches(links, sources, summarise)
