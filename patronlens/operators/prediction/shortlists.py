"""Item-based candidate generation that avoids pairing all the businesses rated by prolific users.

Businesses that share a non-prolific rater are scored pairwise. For any other pair, the overlap depends only on their
:mod:`~patronlens.operators.crowds` (groups of businesses with the same prolific raters), and within a crowd a business
with fewer raters is always more similar. Only the smallest few businesses per crowd or per prolific rater therefore
need to be considered.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, lit

from patronlens.operators.crowds import SkewSplitSets, find_hot_members
from patronlens.operators.joins import (
    symmetrize_pairs,
    join_aggregate,
    join_shared_values,
    add_column_suffix,
)
from patronlens.operators.overlap import POPULARITY_THRESHOLD, find_shared_members
from patronlens.operators.ranking import add_row_numbers, top_k_per_group
from patronlens.operators.similarity import ID_PAIR_KEY
from patronlens.workspace import materialize

_CROWD_PAIR_KEY = ["crowd_1", "crowd_2"]
_JACCARD_EXPR = "n_shared / (size_1 + size_2 - n_shared) AS score"


def _join_list_prefixes(
    entries: DataFrame,
    keys: list[str],
    order_by: list[str | Column],
    queries: DataFrame,
) -> DataFrame:
    """Join each row of ``queries`` to the first ``depth`` rows of ``entries`` that match on ``keys``.

    The row number is part of the join key, so a query matches at most ``depth`` rows however long the list is.
    """
    numbered = add_row_numbers(entries, order_by, "_place", by=keys)
    queries = join_aggregate(
        queries, numbered.groupBy(*keys).agg(count("*").alias("_length")), keys
    )
    positions = queries.withColumn(
        "_place", expr("explode(sequence(0, least(depth, _length) - 1))")
    )
    return positions.join(numbered, [*keys, "_place"]).drop("_length", "_place")


def get_top_entries(
    entries: DataFrame, keys: list[str], queries: DataFrame
) -> DataFrame:
    """Return each query's ``user_id`` with its top ``depth`` entries by ``score``, breaking ties by smaller ``id_2``."""
    return _join_list_prefixes(entries, keys, [desc("score"), "id_2"], queries).select(
        "user_id", "id_2", "score"
    )


def _count_shared_raters(members: DataFrame, businesses: DataFrame) -> DataFrame:
    """Count each pair's shared raters in ``members`` as ``n_shared``, and join ``businesses`` to both sides."""
    pairs = (
        find_shared_members(members, 1)
        .groupBy(*ID_PAIR_KEY)
        .agg(count("*").alias("n_shared"))
    )
    return pairs.join(add_column_suffix(businesses, "_1"), "id_1").join(
        add_column_suffix(businesses, "_2"), "id_2"
    )


def _add_prolific_rater_counts(pairs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add shared prolific raters, counted once per pair of crowds, to ``n_shared``. ``pairs`` must be materialized."""
    join_sides = (patterns.toDF(crowd_col, "member") for crowd_col in _CROWD_PAIR_KEY)
    counts = (
        join_shared_values(
            pairs.select(*_CROWD_PAIR_KEY).dropna().distinct(),
            *join_sides,
            *_CROWD_PAIR_KEY,
            "member"
        )
        .groupBy(*_CROWD_PAIR_KEY)
        .count()
    )
    return join_aggregate(pairs, counts, _CROWD_PAIR_KEY, "left").withColumn(
        "n_shared", expr("n_shared + zeroifnull(count)")
    )


def _build_shortlists_from_pairs(pairs: DataFrame, queries: DataFrame) -> DataFrame:
    return get_top_entries(
        symmetrize_pairs(
            materialize(pairs.selectExpr(*ID_PAIR_KEY, _JACCARD_EXPR)),
            tuple(ID_PAIR_KEY),
        ),
        ["id_1"],
        queries,
    )


def _build_shortlists_from_crowds(
    patterns: DataFrame, businesses: DataFrame, queries: DataFrame
) -> DataFrame:
    """Build shortlists from prolific raters only. Businesses with the same crowd and size share one ranking."""
    group_keys = ["crowd_1", "size_1"]
    size_order = ["size_2", "id_2"]
    crowd_queries = queries.join(add_column_suffix(businesses, "_1"), "id_1").groupBy(
        "user_id", "depth", "crowd_1"
    )
    crowd_queries = materialize(crowd_queries.agg(F.min("size_1").alias("size_1")))
    # A rater has already seen every business in their own list, so fetch it only to the depth that other users need.
    deepest_queries = materialize(
        top_k_per_group(crowd_queries, group_keys, [desc("depth"), "user_id"], 2)
    )
    rater_queries = deepest_queries.join(
        patterns.toDF("crowd_1", "member"), "crowd_1"
    ).where("member != user_id")
    rater_queries = rater_queries.groupBy(*group_keys, "member").agg(
        F.max("depth").alias("depth"), lit(1).alias("n_shared")
    )
    candidates = add_column_suffix(businesses, "_2")
    single_rater_matches = _join_list_prefixes(
        candidates.join(patterns.toDF("crowd_2", "member"), "crowd_2"),
        ["member"],
        size_order,
        rater_queries,
    )

    crowd_pairs = symmetrize_pairs(
        find_shared_members(patterns, 2).select(*ID_PAIR_KEY), tuple(ID_PAIR_KEY)
    ).union(patterns.select("id", "id"))
    overlaps = (
        crowd_pairs.groupBy(*ID_PAIR_KEY)
        .count()
        .where("count > 1")
        .toDF(*_CROWD_PAIR_KEY, "n_shared")
    )
    multi_rater_matches = _join_list_prefixes(
        candidates,
        ["crowd_2"],
        size_order,
        deepest_queries.where("place = 1").join(overlaps, "crowd_1"),
    )

    scores = single_rater_matches.selectExpr(*group_keys, "id_2", _JACCARD_EXPR).union(
        multi_rater_matches.selectExpr(*group_keys, "id_2", _JACCARD_EXPR)
    )
    return get_top_entries(
        materialize(
            scores.groupBy(*group_keys, "id_2").agg(F.max("score").alias("score"))
        ),
        group_keys,
        crowd_queries,
    )


def build_similarity_shortlists(
    members: DataFrame,
    sizes: DataFrame,
    queries: DataFrame,
    prolific_threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return candidate rows of ``user_id``, business ``id_2`` and ``score``.

    ``score`` is a lower bound on the candidate's highest Jaccard similarity to a business the user has rated. A row
    with the exact similarity is included for each of the user's top ``depth - n`` unrated businesses, where ``n`` is
    the number of businesses they have rated.

    Args:
        members: materialized, distinct rows of a business ``id`` and a rater ``member``.
        sizes: materialized ``size`` per ``id``.
        queries: one row per ``user_id`` and rated business ``id_1``, with the user's ``depth``.
        prolific_threshold: the number of businesses above which a rater may be treated as prolific. Does not affect
            the top results.
    """
    prolific_raters, n_prolific = find_hot_members(
        members, "member", prolific_threshold
    )
    if not n_prolific:
        return _build_shortlists_from_pairs(
            _count_shared_raters(members, sizes), queries
        )
    split_sets = SkewSplitSets.of(members, "member", prolific_raters)
    patterns = split_sets.patterns.select("id", "member")
    businesses = materialize(
        sizes.join(
            split_sets.membership.selectExpr("id", "first AS crowd"), "id", "left"
        )
    )
    pairs = _add_prolific_rater_counts(
        materialize(_count_shared_raters(split_sets.rare, businesses)), patterns
    )
    return _build_shortlists_from_pairs(pairs, queries).union(
        _build_shortlists_from_crowds(patterns, businesses.dropna(), queries)
    )
