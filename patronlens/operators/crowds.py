"""Skew handling for pairwise set comparisons: sets that are identical on the hot members share one representative.

Sets are rows of ``id``, ``member`` and a value. If two sets share no rare member, comparing them is equivalent to
comparing their patterns, i.e. their values on the hot members. An all-pairs computation can therefore run once per
pair of patterns, and then be corrected for the few pairs that also share a rare member.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_xor,
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    log,
    sequence,
    xxhash64,
)

from patronlens.operators.joins import join_aggregate
from patronlens.operators.overlap import POPULARITY_THRESHOLD
from patronlens.workspace import materialize, materialize_with_metric

# The threshold between rare and hot members can be raised by powers of this factor.
_TIER_FACTOR = 4
# Emitting one row for a pair's shared member costs as much as this many pairs in a dense matrix product.
DENSE_PAIRS_PER_ROW = 50


def _set_signature(value_col: str) -> Column:
    """Return an aggregate expression for a set's row count and a 128-bit hash of its rows."""
    return array(
        count("*"),
        *[bit_xor(xxhash64(lit(seed), "member", value_col)) for seed in (1, 2)]
    )


def group_identical_sets(members: DataFrame, value_col: str) -> DataFrame:
    """Group sets that have identical rows and materialize the result.

    Returns each ``id`` with its ``n_members``, its group's size ``n_ids`` and its group's smallest id ``first``.
    """
    signatures = materialize(
        members.groupBy("id").agg(_set_signature(value_col).alias("pattern"))
    )
    groups = signatures.groupBy("pattern").agg(
        F.min("id").alias("first"), count("*").alias("n_ids")
    )
    grouped = join_aggregate(signatures, groups, "pattern")
    return materialize(
        grouped.selectExpr("id", "first", "n_ids", "pattern[0] AS n_members")
    )


def _choose_popularity_tier(
    members: DataFrame, tiers: DataFrame, value_col: str, allow_dense: bool
) -> int:
    """Choose the lowest tier to treat as hot, aiming to minimize the number of set pairs and pattern pairs."""
    exploded = members.join(tiers, "member").withColumn(
        "line", explode(sequence(lit(0), "tier"))
    )
    patterns = exploded.groupBy("line", "id").agg(
        _set_signature(value_col)[1].alias("pattern")
    )
    per_member = join_aggregate(exploded, patterns, ["line", "id"]).groupBy(
        "line", "member", "tier", "n_sets"
    )
    per_member = per_member.agg(
        F.pow(approx_count_distinct("pattern"), 2).alias("n_pairs")
    )
    # One row per tier. The member with the most patterns is excluded from pair generation, so it adds no cost.
    costs = per_member.groupBy("line").agg(
        F.sum("n_pairs") - F.max("n_pairs"),
        expr("sum(if(tier = line, pow(n_sets, 2), 0))"),
    )
    best_tier = 0
    best_cost = float("inf")
    rare_cost = 0.0
    dense_cost = (
        members.select("id").distinct().count() ** 2 / DENSE_PAIRS_PER_ROW
        if allow_dense
        else float("inf")
    )
    for tier, sparse_cost, tier_pairs in sorted(costs.collect()):
        pattern_cost = min(sparse_cost, dense_cost)
        if 2 * (rare_cost + pattern_cost) < best_cost:
            best_tier = tier
            best_cost = rare_cost + pattern_cost
        rare_cost += tier_pairs
    return best_tier


def find_hot_members(
    members: DataFrame,
    value_col: str,
    popular: int = POPULARITY_THRESHOLD,
    max_dense_members: int = 0,
) -> tuple[DataFrame, int]:
    """Return the hot ``member`` values to group sets by, and their count. Each occurs in more than ``popular`` sets.

    Including many members just above the threshold would fragment the groups formed by the few hottest ones into one
    pattern per set, so they are excluded when that at least halves the number of pairs. Patterns over at most
    ``max_dense_members`` members are costed as a dense matrix product when that is cheaper.
    """
    counts = (
        members.groupBy("member")
        .agg(count("*").alias("n_sets"))
        .where(col("n_sets") > popular)
    )
    tiers = counts.withColumn(
        "tier", floor(log(float(_TIER_FACTOR), col("n_sets") / popular))
    )
    tiers, (n_hot, min_tier, max_tier) = materialize_with_metric(
        tiers, expr("array(count(*), min(tier), max(tier))")
    )
    if n_hot > 2 and min_tier < max_tier:
        tiers = tiers.where(
            col("tier")
            >= _choose_popularity_tier(
                members, tiers, value_col, n_hot <= max_dense_members
            )
        )
        n_hot = tiers.count()
    return tiers.select("member"), n_hot


@dataclass(frozen=True)
class SkewSplitSets:
    """Sets split into their hot-member and rare-member rows. All three DataFrames are materialized.

    Attributes:
        membership: :func:`group_identical_sets` over the hot members. Each group is identified by its ``first`` id.
        patterns: the hot-member rows of each group's ``first`` id.
        rare: the rows of all other members.
    """

    membership: DataFrame
    patterns: DataFrame
    rare: DataFrame

    @classmethod
    def of(cls, members: DataFrame, value_col: str, hot_members: DataFrame) -> Self:
        """Group the sets in the materialized ``members`` by their ``value_col`` values on ``hot_members``."""
        hot, rare = (
            members.join(hot_members, "member", how)
            for how in ("left_semi", "left_anti")
        )
        membership = group_identical_sets(hot, value_col)
        patterns = hot.join(membership.where("id = first"), "id", "left_semi")
        return cls(membership, materialize(patterns), materialize(rare))
