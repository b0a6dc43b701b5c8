"""A compressed user graph that merges equivalent users into one weighted vertex, so a clique takes a single row.

Users are grouped into equivalence classes on two levels. A ``crowd`` class has identical row counts at all popular
businesses, and a ``twins`` class has identical row counts at all businesses with more than one user. A link between
two classes, or a self-loop, represents the links between all their users. Links are stored at the ``crowd`` level when
popular businesses alone reach the threshold, and at the ``twins`` level when other businesses are needed, so each link
of the original graph is represented exactly once.
"""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
)

from patronlens.operators.crowds import SkewSplitSets, group_identical_sets
from patronlens.operators.graph.components import connected_components
from patronlens.operators.graph.links import LINK_KEY, build_links_by_row_pairs
from patronlens.operators.interactions import (
    PAIR_KEY,
    build_member_counts,
    drop_null_ids,
)
from patronlens.operators.joins import (
    symmetrize_pairs,
    join_aggregate,
    join_shared_values,
    salted_join,
    add_column_suffix,
)
from patronlens.operators.numbering import IdMapping
from patronlens.operators.overlap import POPULARITY_THRESHOLD
from patronlens.workspace import (
    run_in_parallel,
    materialize,
    materialize_with_metric,
    repartition_by_blocks,
)

LEVELS = ("crowd", "twins")
CLASS_KEY = ["level", "class_id"]
# Target number of row pairs aggregated per block.
_PAIRS_PER_BLOCK = 250_000


def _sum_row_pairs(alias: str) -> Column:
    return F.sum(col("n_rows_1") * col("n_rows_2")).alias(alias)


def _build_self_loops(member_counts: DataFrame, weight_col: str) -> DataFrame:
    """Return a self-loop for each ``id``, weighted by the sum of its squared row counts."""
    return (
        member_counts.groupBy("id")
        .agg(F.sum(col("n_rows") * col("n_rows")).alias(weight_col))
        .select("id", "id", weight_col)
    )


def _build_crowd_links(patterns: DataFrame, threshold: int) -> DataFrame:
    self_loops = _build_self_loops(patterns, "n").where(col("n") >= threshold).drop("n")
    return build_links_by_row_pairs(patterns, threshold).union(self_loops)


def _compute_rare_overlaps(rare_counts: DataFrame) -> DataFrame:
    """Count row pairs at shared rare businesses for users ``id_1 <= id_2``, keeping their crowd ids (``first``).

    Each user's row carries the remaining slice of the business's sorted user list. Pairs are therefore generated in
    the task that aggregates them and are never shuffled. The lists are short because the businesses are rare.
    """
    fields = ["id", "first", "n_rows"]
    user_lists = rare_counts.groupBy("member").agg(
        sort_array(collect_list(struct(*fields))).alias("users")
    )
    user_lists = user_lists.select(*[col("users")[name].alias(name) for name in fields])
    user_lists, n_pairs = materialize_with_metric(
        user_lists, expr("sum(bigint(size(id)) * size(id)) div 2")
    )
    element_exprs = [f"{name}[pos] AS {name}_1" for name in fields]
    slice_exprs = [
        f"slice({name}, pos + 1, size(id) - pos) AS {name}_2" for name in fields
    ]
    exploded = user_lists.select("*", posexplode("id")).selectExpr(
        *element_exprs, *slice_exprs
    )
    exploded = repartition_by_blocks(exploded, 1 + n_pairs // _PAIRS_PER_BLOCK, "id_1")
    pairs = exploded.select(
        *[f"{name}_1" for name in fields],
        inline(arrays_zip(*[f"{name}_2" for name in fields])),
    )
    return pairs.groupBy("id_1", "id_2", "first_1", "first_2").agg(
        _sum_row_pairs("on_rare")
    )


def _build_twin_links(
    split_sets: SkewSplitSets, twin_classes: DataFrame, threshold: int
) -> DataFrame:
    representatives = (
        twin_classes.where("id = first")
        .select("id")
        .join(split_sets.membership.select("id", "first"), "id", "left")
    )
    candidates = _compute_rare_overlaps(split_sets.rare.join(representatives, "id"))
    crowd_keys = ["first_1", "first_2"]
    candidates = materialize(
        candidates.where(
            f"on_rare >= {threshold} OR first_1 IS NOT NULL AND first_2 IS NOT NULL"
        )
    )
    join_sides = (
        add_column_suffix(
            split_sets.patterns.withColumnRenamed("id", "first"), suffix, ["member"]
        )
        for suffix in ("_1", "_2")
    )
    shared_popular = join_shared_values(
        candidates.select(*crowd_keys).dropna().distinct(),
        *join_sides,
        *crowd_keys,
        "member",
    )
    return (
        join_aggregate(
            candidates,
            shared_popular.groupBy(*crowd_keys).agg(_sum_row_pairs("on_popular")),
            crowd_keys,
            "left",
        )
        .fillna({"on_popular": 0})
        .where(f"on_popular < {threshold} AND on_popular + on_rare >= {threshold}")
        .select("id_1", "id_2")
    )


@dataclass(frozen=True)
class QuotientGraph:
    """A graph of user equivalence classes, each identified by its ``level`` and its smallest user id.

    Attributes:
        ids: the mapping to the numeric ids used for users and classes in both tables.
        numbered_classes: :attr:`classes` with numeric ids.
        numbered_links: :attr:`links` with numeric ids, materialized.
    """

    ids: IdMapping
    numbered_classes: DataFrame
    numbered_links: DataFrame

    @classmethod
    def of(
        cls,
        interactions: DataFrame,
        threshold: int,
        count_repeats: bool = False,
        popular: int = POPULARITY_THRESHOLD,
    ) -> Self:
        """Build the compressed equivalent of :func:`~patronlens.operators.graph.links.build_cooccurrence_graph`.

        A business is popular if it has more than ``popular`` users. Row counts per business are capped at
        ``threshold``, since further rows do not affect a user's links and so should not affect the user's classes.
        """
        pairs = drop_null_ids(interactions).select(*PAIR_KEY)
        user_ids, business_ids = (IdMapping.of(pairs, name) for name in PAIR_KEY)
        member_counts = build_member_counts(
            user_ids.encode(business_ids.encode(pairs, "business_id"), "user_id"),
            "user",
        )
        business_sizes = materialize(
            member_counts.groupBy("member").count().where("count > 1")
        )
        capped_n_rows = least("n_rows", lit(threshold if count_repeats else 1))
        member_counts = materialize(
            member_counts.join(business_sizes, "member", "left_semi").withColumn(
                "n_rows", capped_n_rows
            )
        )
        split_sets, twin_classes = run_in_parallel(
            member_counts.sparkSession,
            lambda: SkewSplitSets.of(
                member_counts, "n_rows", business_sizes.where(col("count") > popular)
            ),
            lambda: group_identical_sets(member_counts, "n_rows"),
        )

        def union_levels(crowd_df: DataFrame, twins_df: DataFrame) -> DataFrame:
            return crowd_df.selectExpr("'crowd' AS level", "*").union(
                twins_df.selectExpr("'twins'", "*")
            )

        classes = union_levels(split_sets.membership, twin_classes).select(
            "level", "first", "id", "n_ids"
        )
        classes = classes.toDF(*CLASS_KEY, "vertex", "n_users")
        links = union_levels(
            _build_crowd_links(split_sets.patterns, threshold),
            _build_twin_links(split_sets, twin_classes, threshold),
        )
        for endpoint in LINK_KEY:
            class_sizes = (
                classes.where("vertex = class_id")
                .drop("vertex")
                .toDF("level", endpoint, f"{endpoint}_users")
            )
            links = links.join(class_sizes, ["level", endpoint])
        n_links_expr = "if(src = dst, src_users * (src_users - 1) div 2, src_users * dst_users) AS n_links"
        links = links.selectExpr(
            "level", *LINK_KEY, "src_users", "dst_users", n_links_expr
        ).where("n_links > 0")
        return cls(user_ids, classes, materialize(links))

    @cached_property
    def classes(self) -> DataFrame:
        """Materialized mapping from ``vertex`` and ``level`` to ``class_id``, with the class size as ``n_users``."""
        return materialize(self.ids.decode(self.numbered_classes, "class_id", "vertex"))

    @cached_property
    def links(self) -> DataFrame:
        """Materialized class links: ``level``, ``src <= dst``, both class sizes and the ``n_links`` represented."""
        return materialize(self.ids.decode(self.numbered_links, *LINK_KEY))

    def membership(self) -> DataFrame:
        """Return the rows of ``classes`` whose class has links, with each user's ``n_neighbours`` from those links."""
        return self.ids.decode(self._numbered_membership(), "class_id", "vertex")

    def _numbered_membership(self) -> DataFrame:
        class_arcs = symmetrize_pairs(
            self.numbered_links, ("src", "dst"), ("src_users", "dst_users")
        )
        n_neighbours = expr(
            "sum(if(src = dst, dst_users - 1, 2 * dst_users)) div 2"
        ).alias("n_neighbours")
        linked_classes = class_arcs.groupBy("level", col("src").alias("class_id")).agg(
            n_neighbours
        )
        return join_aggregate(self.numbered_classes, linked_classes, CLASS_KEY)

    def numbered_degrees(self) -> DataFrame:
        """Return :meth:`degrees` with the numeric ids from ``ids``."""
        return (
            self._numbered_membership()
            .groupBy("vertex")
            .agg(F.sum("n_neighbours").alias("degree"))
        )

    def degrees(self) -> DataFrame:
        """Return the ``degree`` of each linked ``vertex``."""
        return self.ids.decode(self.numbered_degrees(), "vertex")

    def components(self) -> DataFrame:
        """Return each linked ``vertex`` with its ``component`` and the component's ``n_vertices``.

        All users of a linked class are connected, so it is enough to link each to the class's smallest user,
        which represents the class.
        """
        spanning_links = self.links.select(*LINK_KEY).union(
            self.membership().select("class_id", "vertex")
        )
        return connected_components(
            materialize(spanning_links.where("src != dst").distinct())
        ).drop("n_links")

    def expanded(self) -> DataFrame:
        """Expand class links into all user-level links. The output can be quadratic in the class size."""
        links = self.links.select("level", *LINK_KEY)
        for endpoint in LINK_KEY:
            users = self.classes.select(*CLASS_KEY, "vertex").toDF(
                "level", endpoint, f"{endpoint}_user"
            )
            links = salted_join(users, links, ["level", endpoint])
        user_cols = ["src_user", "dst_user"]
        return (
            links.where("src != dst OR src_user < dst_user")
            .select(least(*user_cols), greatest(*user_cols))
            .toDF(*LINK_KEY)
        )
