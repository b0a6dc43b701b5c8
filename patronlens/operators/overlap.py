"""Find pairs of sets that share several members, without a quadratic self-join on popular members.

Sets are given in long format, one row per ``id`` and ``member``. If a pair must share ``t`` members, each
set can exclude any ``t - 1`` members that come last in a global ordering: the pair's first shared
member is then excluded by neither set (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
Here each set excludes its most popular members from candidate generation. They are looked up afterwards
for the candidate pairs generated from rarer members, so the counts stay exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_sort,
    array_union,
    bit_xor,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    when,
    xxhash64,
)

from patronlens.operators.joins import (
    ROWS_PER_SALT,
    expanding_join,
    join_aggregate,
    join_shared_values,
    salted_join,
    add_column_suffix,
    with_group_size,
)
from patronlens.operators.ranking import top_k_per_group
from patronlens.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metric,
)

# A member that occurs in more sets than this is popular. Below it, a self-join is cheaper than a lookup.
POPULARITY_THRESHOLD = 500
# Larger groups of identical sets are deduplicated rather than self-joined when the result does not list pairs.
DUPLICATE_SET_THRESHOLD = 50


def flag_ids(members: DataFrame, ids: DataFrame, flag_col: str) -> DataFrame:
    """Add the boolean column ``flag_col``: whether the row's ``id`` is in ``ids``, which must be distinct."""
    flagged = join_aggregate(
        members, ids.select("id", lit(True).alias(flag_col)), "id", "left"
    )
    return flagged.fillna({flag_col: False})


def deduplicate_sets(
    members: DataFrame, keep: int = 1, min_size: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Reduce each large group of identical sets with at least ``min_size`` members to its ``keep`` smallest ids.

    Returns the remaining members, and each dropped ``id`` with the sorted ``originals`` that represent
    it. Sets are considered identical if they have the same size and the same 128-bit hash of their members.
    """
    hashes = [bit_xor(xxhash64(lit(seed), "member")) for seed in (1, 2)]
    fingerprints = members.groupBy("id").agg(array(count("*"), *hashes).alias("print"))
    fingerprints = fingerprints.where(col("print")[0] >= min_size)
    identical_sets, n_identical = materialize_counted(
        with_group_size(fingerprints, ["print"], "n").where(
            col("n") > DUPLICATE_SET_THRESHOLD
        )
    )
    representatives = (
        top_k_per_group(identical_sets, ["print"], ["id"], keep)
        .groupBy("print")
        .agg(sort_array(collect_list("id")).alias("originals"))
    )
    duplicates = (
        join_aggregate(identical_sets, representatives, "print")
        .where("NOT array_contains(originals, id)")
        .drop("print", "n")
    )
    if not n_identical:
        return members, duplicates.limit(0)
    return materialize(members.join(duplicates, "id", "left_anti")), duplicates


def _self_join_pairs(df: DataFrame, keys: list[str], salted: bool) -> DataFrame:
    """Self-join on ``keys``, smaller id first. If ``_wanted`` is present, keep only pairs with a flagged id."""
    join_fn = salted_join if salted else expanding_join
    left = add_column_suffix(df, "_1", keys)
    right = add_column_suffix(df, "_2", keys)
    is_ordered = col("id_1") < col("id_2")
    if "_wanted" not in df.columns:
        return join_fn(left, right, keys).where(is_ordered)
    ordered_cols = [
        when(is_ordered, col(name + suffix))
        .otherwise(col(name + other_suffix))
        .alias(name + suffix)
        for name in df.drop("_wanted", *keys).columns
        for suffix, other_suffix in (("_1", "_2"), ("_2", "_1"))
    ]
    pairs = join_fn(left.where("_wanted_1"), right, keys)
    return pairs.where(is_ordered | ~col("_wanted_2")).select(*keys, *ordered_cols)


def find_shared_members(
    members: DataFrame,
    min_shared: int,
    within: Sequence[str] = (),
    involving: DataFrame | None = None,
    popular: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return one row per pair ``id_1 < id_2`` and shared ``member``.

    The result is complete for every pair that shares at least ``min_shared`` members. Other pairs may be
    missing, so callers should group by the pair and keep counts of at least ``min_shared``.

    Args:
        members: materialized, distinct rows of ``id`` and ``member``. Any additional column is returned twice,
            suffixed ``_1`` and ``_2``.
        min_shared: the minimum overlap the caller needs.
        within: grouping columns. Sets are only paired within the same group.
        involving: distinct ``id`` values. If given, only pairs that include one of them are generated.
        popular: the number of sets above which a member is subject to prefix filtering.
    """
    if min_shared < 1:
        raise ValueError("sets must share at least 1 member")
    return _join_shared_members(
        members,
        min_shared,
        within,
        involving,
        *_find_popular_members(members, within, popular)
    )


def _find_popular_members(
    members: DataFrame, within: Sequence[str], popular: int
) -> tuple[DataFrame, int]:
    counts = members.groupBy(*within, "member").agg(count("*").alias("_n_sets"))
    return materialize_counted(counts.where(col("_n_sets") > popular))


def _join_shared_members(
    members: DataFrame,
    min_shared: int,
    within: Sequence[str],
    involving: DataFrame | None,
    popular_members: DataFrame,
    n_popular: int,
) -> DataFrame:
    id_key = [*within, "id"]
    member_key = [*within, "member"]
    df = members if involving is None else flag_ids(members, involving, "_wanted")
    if not n_popular or min_shared == 1:
        return _self_join_pairs(df, member_key, salted=n_popular > 0)

    excluded_members = (
        top_k_per_group(
            members.join(popular_members, member_key),
            id_key,
            [desc("_n_sets"), "member"],
            min_shared - 1,
        )
        .groupBy(*id_key)
        .agg(array_sort(collect_list("member")).alias("_held"))
    )
    in_prefix = col("_held").isNull() | ~array_contains("_held", col("member"))
    is_popular = col("_n_sets").isNotNull()
    annotated, n_popular_in_prefix = materialize_with_metric(
        join_aggregate(
            df.join(popular_members, member_key, "left"),
            excluded_members,
            id_key,
            "left",
        ),
        count_if(in_prefix & is_popular),
    )
    prefix_rows = annotated.where(in_prefix).drop("_n_sets")
    salted = n_popular_in_prefix > ROWS_PER_SALT

    popular_rows = annotated.where(is_popular).select(*members.columns)
    excluded_matches = (
        _self_join_pairs(
            prefix_rows.where(col("_held").isNotNull()), member_key, salted
        )
        .select(
            *within,
            "id_1",
            "id_2",
            explode(array_union("_held_1", "_held_2")).alias("member")
        )
        .distinct()
        .join(add_column_suffix(popular_rows, "_1", member_key), [*member_key, "id_1"])
        .join(add_column_suffix(popular_rows, "_2", member_key), [*member_key, "id_2"])
    )
    return _self_join_pairs(prefix_rows.drop("_held"), member_key, salted).unionByName(
        excluded_matches
    )


def find_shared_members_for_queries(
    members: DataFrame,
    queries: DataFrame,
    popular: int = POPULARITY_THRESHOLD,
    candidate_sets: DataFrame | None = None,
) -> DataFrame:
    """Find the shared members, two or more, between each ``id`` in ``queries`` and the sets with its queried ``member``.

    The prefix filter of :func:`find_shared_members` excludes one popular member per set. A set with a second one would
    still join to every set that contains it, so it is paired directly with the sets that contain its queried members
    whenever that yields fewer pairs. The result may include other pairs too.
    Queried members are looked up in ``candidate_sets`` if given, otherwise in ``members``.
    """
    popular_members, n_popular = _find_popular_members(members, (), popular)
    query_ids = queries.select("id").distinct()
    if n_popular < 2:
        return _join_shared_members(
            members, 2, (), query_ids, popular_members, n_popular
        )

    def estimate_fanout(df: DataFrame, how: str, agg_expr: Column) -> DataFrame:
        return (
            df.join(popular_members, "member", how)
            .fillna({"_n_sets": popular})
            .groupBy("id")
            .agg(agg_expr)
        )

    overlap_cost = estimate_fanout(
        members, "inner", (F.sum("_n_sets") - F.max("_n_sets")).alias("by_overlap")
    )
    direct_cost = estimate_fanout(queries, "left", F.sum("_n_sets").alias("by_asking"))
    costs = overlap_cost.join(direct_cost, "id")
    direct_ids, n_direct = materialize_counted(
        costs.where("by_asking < by_overlap").select("id")
    )
    if not n_direct:
        return _join_shared_members(
            members, 2, (), query_ids, popular_members, n_popular
        )

    overlap_ids = materialize(query_ids.join(direct_ids, "id", "left_anti"))
    direct_queries = add_column_suffix(
        materialize(queries.join(direct_ids, "id", "left_semi")), "_1", ["member"]
    )
    candidate_sets = (
        (members if candidate_sets is None else candidate_sets)
        .select("id", "member")
        .join(overlap_ids, "id", "left_anti")
    )
    pairs = salted_join(
        direct_queries, add_column_suffix(candidate_sets, "_2", ["member"]), ["member"]
    ).where("id_1 != id_2")
    pairs = (
        pairs.select(least("id_1", "id_2"), greatest("id_1", "id_2"))
        .toDF("id_1", "id_2")
        .distinct()
    )
    join_sides = (
        add_column_suffix(members, suffix, ["member"]) for suffix in ("_1", "_2")
    )
    direct_matches = join_shared_values(pairs, *join_sides, "id_1", "id_2", "member")
    return _join_shared_members(
        members, 2, (), overlap_ids, popular_members, n_popular
    ).unionByName(direct_matches)
