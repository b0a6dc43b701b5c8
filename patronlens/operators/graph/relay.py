"""Community detection, modularity, paths and centrality on a :class:`~patronlens.operators.graph.quotient.QuotientGraph`.

Each algorithm repeatedly sums a value over every user's neighbours. Here the values are aggregated per class, the sums
are sent along the class links, and each user joins the totals of its two classes. An iteration therefore costs a few
rows per user and class link, instead of being quadratic in the size of a ``crowd`` class. The results match those
computed on the explicit edge list.
"""

from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    every,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    md5,
    struct,
    when,
    zeroifnull,
)

from patronlens.functions.numeric import snap_to_zero
from patronlens.operators.graph.partitions import score_communities_from_degrees
from patronlens.operators.graph.quotient import CLASS_KEY, LEVELS, QuotientGraph
from patronlens.operators.joins import join_aggregate
from patronlens.operators.numbering import IdMapping
from patronlens.operators.ranking import top_k_per_group
from patronlens.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metric,
    rolling_scratch,
)

_VERTEX_CLASS_COLUMNS = ["vertex", *LEVELS]


def _explode_by_class(df: DataFrame) -> DataFrame:
    """Explode each user row into one row per ``level`` with a non-null ``class_id``."""
    class_structs = [
        struct(lit(level).alias("level"), col(level).alias("class_id"))
        for level in LEVELS
    ]
    return df.select("*", inline(array(*class_structs))).where("class_id IS NOT NULL")


def _select_level(totals: DataFrame, level: str) -> DataFrame:
    column_mapping = {"class_id": level, "total": f"from_{level}"}
    return (
        totals.where(col("level") == level)
        .drop("level")
        .withColumnsRenamed(column_mapping)
    )


def _sum_across_levels() -> Column:
    return zeroifnull("from_crowd") + zeroifnull("from_twins")


def _join_class_totals(df: DataFrame, totals: DataFrame, key: str) -> DataFrame:
    """Add ``received``, the sum of the :meth:`MessagePassingGraph.send` ``totals`` for each row's classes and ``key``."""
    joined = reduce(
        lambda acc, level: acc.join(_select_level(totals, level), [level, key], "left"),
        LEVELS,
        df,
    )
    return joined.select(*df.columns, _sum_across_levels().alias("received"))


def _vote_sort_key(votes: Column) -> Column:
    """Build a sort key that orders by ``votes`` descending and breaks ties by the smallest ``community``."""
    return struct((-votes).alias("behind"), "community")


@dataclass(frozen=True)
class MessagePassingGraph:
    """A quotient graph prepared for message passing between neighbours.

    Attributes:
        users: materialized table of each linked ``vertex`` with its ``degree``, ``twins`` class and optional ``crowd``
            class. ``echo`` is 1 if one of those classes has a self-loop, so the user receives its own messages, else 0.
        arcs: directed links from each ``class_id`` to every adjacent ``other`` class on a ``level``.
        n_links: the number of links between users.
        ids: the numeric encoding of user and class ids used in both tables and in :meth:`send`.
    """

    users: DataFrame
    arcs: DataFrame
    n_links: int
    ids: IdMapping

    @classmethod
    def of(cls, graph: QuotientGraph) -> Self:
        """Build an instance from ``graph``, materializing its linked users with their classes."""
        classes = graph.numbered_classes
        links = graph.numbered_links.select("level", "src", "dst").toDF(
            *CLASS_KEY, "other"
        )
        self_loops = links.where("class_id = other")
        cross_links = links.where("class_id != other")
        class_cols = [
            F.max(when(col("level") == level, col("class_id"))).alias(level)
            for level in LEVELS
        ]
        users = (
            classes.join(self_loops, CLASS_KEY, "left")
            .groupBy("vertex")
            .agg(*class_cols, count("other").alias("echo"))
        )
        users, degree_sum = materialize_with_metric(
            users.join(graph.numbered_degrees(), "vertex"), F.sum("degree")
        )
        return cls(
            users,
            links.union(cross_links.select("level", "other", "class_id")),
            degree_sum // 2,
            graph.ids,
        )

    def degrees(self) -> DataFrame:
        """Return the ``degree`` of each linked ``vertex``."""
        return self.ids.decode(self.users.select("vertex", "degree"), "vertex")

    def send(self, df: DataFrame, key: str, value: Column) -> DataFrame:
        """Sum ``value`` into a ``total`` per class and ``key``, over the rows of users in adjacent classes."""
        class_sums = (
            _explode_by_class(df)
            .groupBy("level", col("class_id").alias("other"), key)
            .agg(F.sum(value).alias("held"))
        )
        return (
            class_sums.join(self.arcs, ["level", "other"])
            .groupBy(*CLASS_KEY, key)
            .agg(F.sum("held").alias("total"))
        )

    def _vote(self, labelled: DataFrame) -> DataFrame:
        """Compute each user's next ``community`` and an ``is_changed`` flag.

        A ``crowd`` class may receive as many labels as it has neighbours, so only its top label is joined to its users.
        Any other label can win only with votes from the ``twins`` links or from the user itself, and is looked up for
        those candidates. Users with a null ``crowd`` bypass the joins on that column to avoid skew on the null key.
        """
        votes = materialize(self.send(labelled, "community", lit(1)))
        votes_by_level = {level: _select_level(votes, level) for level in LEVELS}

        def join_top_label(
            users: DataFrame, level: str, vote_counts: DataFrame
        ) -> DataFrame:
            top_label = F.min(_vote_sort_key(col(f"from_{level}"))).alias(
                f"{level}_favourite"
            )
            users = users.join(votes_by_level[level], [level, "community"], "left")
            return join_aggregate(
                users, vote_counts.groupBy(level).agg(top_label), level, "left"
            )

        twins_to_crowd = self.users.where(
            "vertex = twins AND crowd IS NOT NULL"
        ).select(*LEVELS)
        combined_votes = (
            votes_by_level["twins"]
            .join(twins_to_crowd, "twins")
            .join(votes_by_level["crowd"], ["crowd", "community"])
        )
        combined_votes = combined_votes.select(
            "twins", "community", _sum_across_levels().alias("from_twins")
        )
        candidates = join_top_label(
            labelled.where("crowd IS NOT NULL"), "crowd", votes_by_level["crowd"]
        )
        candidates = candidates.unionByName(
            labelled.where("crowd IS NULL"), allowMissingColumns=True
        )
        # A label with votes on both levels appears twice in the union; the larger, combined count is the one used.
        candidates = join_top_label(
            candidates, "twins", votes_by_level["twins"].unionByName(combined_votes)
        )
        current_label_key = _vote_sort_key(_sum_across_levels() + 1 - col("echo"))
        new_label = least(current_label_key, "crowd_favourite", "twins_favourite")[
            "community"
        ]
        is_changed = new_label != col("community")
        return candidates.select(
            *_VERTEX_CLASS_COLUMNS,
            "echo",
            new_label.alias("community"),
            is_changed.alias("is_changed"),
        )

    def propagate_labels(self, iterations: int = 10) -> DataFrame:
        """See :func:`~patronlens.operators.graph.communities.propagate_labels`. Stops early once no label changes."""
        labelled = self.users.withColumn("community", col("vertex"))
        with rolling_scratch(labelled.sparkSession) as start_iteration:
            for _ in range(iterations):
                start_iteration()
                labelled, n_changed = materialize_with_metric(
                    self._vote(labelled), count_if("is_changed")
                )
                if not n_changed:
                    break
        return materialize(
            self.ids.decode(
                labelled.select("vertex", "community"), "vertex", "community"
            )
        )

    def community_scores(self, membership: DataFrame) -> DataFrame:
        """See :func:`~patronlens.operators.graph.partitions.community_scores`."""
        membership = self.ids.encode(
            membership.select("vertex", "community").dropna(), "vertex"
        )
        labelled = materialize(self.users.join(membership, "vertex"))
        neighbour_counts = _join_class_totals(
            labelled, self.send(labelled, "community", lit(1)), "community"
        )
        return score_communities_from_degrees(
            neighbour_counts.withColumn("inner", expr("received - echo")), self.n_links
        )

    def _levels(self, sources: DataFrame, count_type: str) -> list[DataFrame]:
        """Return one BFS level per ``distance`` from 0, with ``n_paths`` per ``source`` and user. The last is empty."""
        class_members = _explode_by_class(self.users.select(*_VERTEX_CLASS_COLUMNS))
        sources = self.ids.encode(sources.select("vertex"), "vertex")
        initial_frontier = self.users.join(sources, "vertex", "left_semi").selectExpr(
            "vertex AS source", *_VERTEX_CLASS_COLUMNS
        )
        levels = [
            materialize(
                initial_frontier.withColumns(
                    {"n_paths": lit(1).cast(count_type), "distance": lit(0)}
                )
            )
        ]
        n_reached = 1
        while n_reached:
            reached = class_members.join(
                self.send(levels[-1], "source", col("n_paths")), CLASS_KEY
            )
            # The last two levels contain every visited neighbour, and any user that receives its own message.
            visited = reduce(DataFrame.union, levels[-2:]).select(
                "source", *_VERTEX_CLASS_COLUMNS, lit(None)
            )
            reached = (
                reached.select("source", *_VERTEX_CLASS_COLUMNS, "total")
                .union(visited)
                .groupBy("source", *_VERTEX_CLASS_COLUMNS)
            )
            reached = reached.agg(
                F.sum("total").alias("n_paths"),
                every(isnotnull("total")).alias("is_new"),
            )
            unvisited = reached.where("is_new").drop("is_new")
            level, n_reached = materialize_counted(
                unvisited.withColumn("distance", lit(len(levels)))
            )
            levels.append(level)
        return levels

    def shortest_paths(self, sources: DataFrame) -> DataFrame:
        """See :func:`~patronlens.operators.graph.paths.shortest_paths`. An isolated source produces no rows."""
        reached = self.ids.decode(
            reduce(DataFrame.union, self._levels(sources, "bigint")[1:]),
            "source",
            "vertex",
        )
        return reached.selectExpr(
            "source AS source_id", "vertex AS target_id", "distance", "n_paths"
        )

    def _credits(self, sources: DataFrame) -> DataFrame:
        """Compute the ``distance`` and dependency ``credit`` (Brandes, 2001) of every other user, per ``source``."""
        *levels, empty_level = self._levels(sources, "double")[1:]
        level_credits = [empty_level.withColumn("credit", lit(0.0))]
        for level in reversed(levels):
            propagated = _join_class_totals(
                level,
                self.send(level_credits[-1], "source", expr("(1 + credit) / n_paths")),
                "source",
            )
            level_credits.append(
                materialize(
                    propagated.selectExpr(
                        *level.columns, "received * n_paths AS credit"
                    )
                )
            )
        return reduce(DataFrame.union, level_credits)

    def centrality(self, components: DataFrame, n_sources: int) -> DataFrame:
        """Estimate ``closeness`` and ``betweenness`` per ``vertex`` from ``n_sources`` sampled users of its component.

        ``components`` holds the graph's materialized connected components. The sources are the users with the lowest
        MD5 digests. Both measures are exact for a component with at most ``n_sources`` users.
        """
        if n_sources < 2:
            raise ValueError("n_sources must be at least 2")
        sources = top_k_per_group(
            components, ["component"], [md5("vertex"), "vertex"], n_sources
        )
        closeness = (count("*") / F.sum("distance")).alias("closeness")
        vertex_stats = (
            self._credits(sources)
            .groupBy("vertex")
            .agg(closeness, F.sum("credit").alias("credit"))
        )
        betweenness = snap_to_zero(
            col("credit") * greatest(col("n_vertices") / n_sources, lit(1)) / 2
        )
        vertex_stats = self.ids.decode(vertex_stats, "vertex")
        return vertex_stats.join(components, "vertex").select(
            "vertex", "closeness", betweenness.alias("betweenness")
        )
