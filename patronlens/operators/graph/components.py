"""Connected components, and a graph representation annotated with them."""

import itertools
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from patronlens.operators.graph.kernels import label_components, encode_links
from patronlens.operators.graph.links import LINK_KEY, arcs
from patronlens.operators.joins import join_aggregate
from patronlens.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metric,
    rolling_scratch,
    new_scratch_path,
)

# Maximum number of links processed by a single task.
MAX_LINKS_PER_TASK = 500_000

_MEMBERS_SCHEMA = "vertex string, component string, n_vertices bigint, n_links bigint"


def label_components_in_tasks(links: DataFrame, group_key: str | Column) -> DataFrame:
    """Compute :func:`connected_components` per ``group_key``, excluding links flagged ``is_cut``.

    Each group is processed by a single task, so the caller must ensure that groups are small.
    """

    def label_group(table: pa.Table) -> pa.Table:
        ids, src, dst = encode_links(table)
        is_uncut = ~table["is_cut"].to_numpy()
        labels = label_components(len(ids), src[is_uncut], dst[is_uncut])
        return pa.table(
            {
                "vertex": ids,
                "component": ids.take(labels),
                "n_vertices": np.bincount(labels)[labels],
                "n_links": np.bincount(labels[src[is_uncut]], minlength=len(ids))[
                    labels
                ],
            }
        )

    keyed_links = links.withColumn(
        "group", col(group_key) if isinstance(group_key, str) else group_key
    )
    return (
        keyed_links.select("group", *LINK_KEY, "is_cut")
        .groupBy("group")
        .applyInArrow(label_group, _MEMBERS_SCHEMA)
    )


def _contract_graph(
    links: DataFrame, seed: int, path: str
) -> tuple[DataFrame, DataFrame]:
    """Merge each vertex into its ``leader``, the vertex with the lowest hash among itself and its neighbours.

    Returns the vertex-to-leader mapping, materialized at ``path``, and the remaining links between leaders.
    """

    def hash_priority(col_name: str) -> Column:
        return struct(
            xxhash64(lit(seed), col_name).alias("hash"), col(col_name).alias("id")
        )

    leader = least(hash_priority("src"), F.min(hash_priority("dst")))["id"]
    leaders = (
        arcs(links)
        .groupBy("src")
        .agg(leader.alias("leader"), count("*").alias("degree"))
    )
    leaders = materialize(leaders.withColumnRenamed("src", "vertex"), path)
    links_with_leaders = links.select(*LINK_KEY)
    for endpoint in LINK_KEY:
        links_with_leaders = links_with_leaders.join(
            leaders.select("vertex", "leader").toDF(endpoint, f"{endpoint}_leader"),
            endpoint,
        )
    leader_cols = ["src_leader", "dst_leader"]
    contracted_links = links_with_leaders.where("src_leader != dst_leader").select(
        least(*leader_cols), greatest(*leader_cols)
    )
    return leaders, contracted_links.toDF(*LINK_KEY).distinct()


def connected_components(
    links: DataFrame,
    all_vertices: DataFrame | None = None,
    task_links: int = MAX_LINKS_PER_TASK,
) -> DataFrame:
    """Return each ``vertex`` with its ``component`` (minimum vertex id) and that component's ``n_vertices`` and ``n_links``.

    Each random contraction shrinks the graph by a constant factor, regardless of its diameter. Once at most
    ``task_links`` links remain, a single task labels them (Łącki, Mirrokni and Włodarczyk, 2018). Isolated
    vertices in ``all_vertices`` become singleton components.
    """
    contractions = []
    leaders_dir = new_scratch_path(links.sparkSession, "leaders")
    with rolling_scratch(links.sparkSession) as start_iteration:
        for seed in itertools.count():
            start_iteration()
            leaders, contracted_links = _contract_graph(
                links, seed, f"{leaders_dir}/{seed}"
            )
            contractions.append(leaders)
            links, n_links = materialize_counted(contracted_links)
            if n_links <= task_links:
                break
    roots = label_components_in_tasks(
        links.withColumn("is_cut", lit(False)), lit("rest")
    )
    roots = roots.select("vertex", col("component").alias("root"))
    for leaders in reversed(contractions):
        roots = leaders.join(
            roots.select(col("vertex").alias("leader"), "root"), "leader", "left"
        ).select("vertex", "degree", coalesce("root", "leader").alias("root"))
    component_stats = roots.groupBy("root").agg(
        F.min("vertex").alias("component"),
        count("*").alias("n_vertices"),
        expr("sum(degree) div 2").alias("n_links"),
    )
    members = join_aggregate(roots, component_stats, "root").drop("root", "degree")
    if all_vertices is None:
        return members
    isolated_vertices = all_vertices.join(contractions[0], "vertex", "left_anti")
    return members.union(isolated_vertices.select("vertex", "vertex", lit(1), lit(0)))


@dataclass(frozen=True)
class Networks:
    """A graph annotated with its connected components, which share no paths and can be processed independently.

    Components with up to ``task_links`` links are traversed within tasks; larger ones use distributed joins.

    Attributes:
        members: the output of :func:`connected_components`.
        links: the links, with the ``component``, ``n_vertices`` and ``n_links`` of their component.
        most_links: an upper bound on the number of links in any component.
    """

    members: DataFrame
    links: DataFrame
    most_links: int
    task_links: int = MAX_LINKS_PER_TASK

    @classmethod
    def of(cls, links: DataFrame, task_links: int = MAX_LINKS_PER_TASK) -> Self:
        """Build the graph by computing the components of materialized ``links``, preserving any extra columns."""
        return cls._arranged(
            links, connected_components(links, task_links=task_links), task_links
        )

    @classmethod
    def of_placed(
        cls, links: DataFrame, max_links: int, task_links: int = MAX_LINKS_PER_TASK
    ) -> Self:
        """Build the graph from ``links`` that already have ``component``, ``n_vertices`` and ``n_links`` columns."""
        members = links.select(
            explode(array(*LINK_KEY)).alias("vertex"),
            "component",
            "n_vertices",
            "n_links",
        )
        return cls(members.distinct(), links, max_links, task_links)

    @classmethod
    def _arranged(cls, links: DataFrame, members: DataFrame, task_links: int) -> Self:
        members, max_links = materialize_with_metric(members, F.max("n_links"))
        labeled_links = materialize(
            links.join(members.withColumnRenamed("vertex", "src"), "src")
        )
        return cls(members, labeled_links, max_links, task_links)

    @property
    def fits_task(self) -> Column:
        """Whether the component of a member or link is small enough for a single task."""
        return col("n_links") <= self.task_links

    @property
    def any_too_large(self) -> bool:
        """Whether any component may exceed the per-task limit and require distributed joins."""
        return self.most_links > self.task_links

    def where(self, condition: Column) -> Self:
        """Filter to the components whose ``n_vertices`` and ``n_links`` satisfy ``condition``."""
        return replace(
            self,
            members=self.members.where(condition),
            links=self.links.where(condition),
        )

    def matching(self, components: DataFrame, how: str = "left_semi") -> Self:
        """Filter to the components listed in the ``component`` column, or exclude them with ``"left_anti"``."""
        component_ids = components.select("component")
        return replace(
            self,
            members=self.members.join(component_ids, "component", how),
            links=self.links.join(component_ids, "component", how),
        )

    def pieces(self, cuts: DataFrame) -> DataFrame:
        """Compute :func:`connected_components` after removing the links in ``cuts``, retaining isolated vertices."""
        flagged_links = self.links.join(
            cuts.select(*LINK_KEY, lit(True).alias("is_cut")), LINK_KEY, "left"
        )
        flagged_links = flagged_links.fillna({"is_cut": False})
        members = label_components_in_tasks(
            flagged_links.where(self.fits_task), "component"
        )
        if self.any_too_large:
            remaining_links = materialize(
                flagged_links.where(~self.fits_task & ~col("is_cut")).select(*LINK_KEY)
            )
            large_component_vertices = self.members.where(~self.fits_task).select(
                "vertex"
            )
            members = members.unionByName(
                connected_components(
                    remaining_links, large_component_vertices, self.task_links
                )
            )
        return members

    def without(self, cuts: DataFrame) -> Self:
        """Return the graph with the links in ``cuts`` removed and its components recomputed."""
        remaining_links = self.links.join(cuts, LINK_KEY, "left_anti").drop(
            "component", "n_vertices", "n_links"
        )
        return self._arranged(remaining_links, self.pieces(cuts), self.task_links)
