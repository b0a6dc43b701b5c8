"""Time-based train/test splits, and backtesting of recommendations against users' later reviews."""

import datetime
import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from patronlens.operators.interactions import PAIR_KEY, latest_ratings, drop_null_ids
from patronlens.operators.joins import join_aggregate, with_group_size
from patronlens.operators.numbering import IdMapping
from patronlens.operators.overlap import POPULARITY_THRESHOLD
from patronlens.operators.prediction.shortlists import (
    get_top_entries,
    build_similarity_shortlists,
)
from patronlens.operators.ranking import add_row_numbers, top_k_per_group
from patronlens.operators.similarity import compute_set_sizes
from patronlens.workspace import materialize

RECOMMENDERS = ["popular", "similar"]


def hold_out_latest(reviews: DataFrame, test_fraction: float = 0.2) -> DataFrame:
    """Return the latest rating per user-business pair, with a ``split`` column of ``train`` or ``test``.

    The most recent ``test_fraction`` of each user's ratings, rounded down, is ``test``. Every test user therefore has
    training ratings, none of which is later than one of their test ratings.
    ``is_cold`` flags the ratings of businesses that have no training rating.
    """
    if not 0 <= test_fraction < 1:
        raise ValueError("the held-out share must be at least 0 and below 1")
    numerator, denominator = (
        Fraction(test_fraction).limit_denominator().as_integer_ratio()
    )
    numbered = add_row_numbers(
        latest_ratings(reviews), ["posted_at", "review_id"], "place", by=["user_id"]
    )
    is_test = (col("n_ratings") - col("place")) * denominator <= col(
        "n_ratings"
    ) * numerator
    split = when(is_test, "test").otherwise("train").alias("split")
    ratings = materialize(
        with_group_size(numbered, ["user_id"], "n_ratings").select(
            *PAIR_KEY, "review_id", "stars", split
        )
    )
    cold_start_flags = ratings.groupBy("business_id").agg(
        every(col("split") == "test").alias("is_cold")
    )
    return join_aggregate(ratings, cold_start_flags, "business_id").select(
        *ratings.columns, "is_cold"
    )


def split_by_cutoff(
    reviews: DataFrame, cutoff: datetime.datetime
) -> tuple[DataFrame, DataFrame]:
    """Split distinct pairs into those first reviewed before ``cutoff`` and the rest, ignoring undated reviews."""
    is_before = F.min("posted_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")
    pairs = materialize(
        drop_null_ids(reviews)
        .where("posted_at IS NOT NULL")
        .groupBy(*PAIR_KEY)
        .agg(is_before.alias("is_before"))
    )
    return pairs.where("is_before").select(*PAIR_KEY), pairs.where(
        "NOT is_before"
    ).select(*PAIR_KEY)


def recommend_from_histories(
    history: DataFrame,
    users: DataFrame,
    k: int = 10,
    prolific_threshold: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return the top ``k`` businesses not in the user's ``history``, per ``recommender`` and user in ``users``.

    ``popular`` scores a business by the number of users who reviewed it, and ``similar`` by its highest Jaccard
    similarity to a business in the user's history. The rank is in ``place``, with ties broken by the smaller id.
    Each ranking is truncated to ``k`` plus the user's history length, which leaves room for ``k`` unseen businesses.
    Full pair generation may be skipped for users with more than ``prolific_threshold`` businesses; this does not
    affect the result.
    """
    members = history.selectExpr("business_id AS id", "user_id AS member")
    sizes = materialize(compute_set_sizes(members))
    depths = (
        history.groupBy("user_id")
        .agg((count("*") + k).alias("depth"))
        .join(users, "user_id", "left_semi")
    )
    depths = materialize(depths)
    queries = history.join(depths, "user_id").withColumnRenamed("business_id", "id_1")
    popularity_scores = sizes.selectExpr(
        "0 AS list", "id AS id_2", "double(size) AS score"
    )
    popular = get_top_entries(
        popularity_scores, ["list"], depths.withColumn("list", lit(0))
    )
    similar = build_similarity_shortlists(members, sizes, queries, prolific_threshold)
    popular, similar = (
        candidates.select(
            lit(name).alias("recommender"),
            "user_id",
            col("id_2").alias("business_id"),
            "score",
        )
        for name, candidates in zip(RECOMMENDERS, (popular, similar), strict=True)
    )
    # Flag already reviewed businesses with an infinite score, so the max aggregation identifies them in the same shuffle.
    seen = history.join(depths, "user_id", "left_semi").select(
        explode(lit(RECOMMENDERS)), *PAIR_KEY, lit(math.inf)
    )
    scores = (
        popular.union(similar)
        .union(seen)
        .groupBy("recommender", *PAIR_KEY)
        .agg(F.max("score").alias("score"))
    )
    unseen = scores.where(col("score") < math.inf)
    return top_k_per_group(
        unseen, ["recommender", "user_id"], [desc("score"), "business_id"], k
    )


def build_backtest_recommendations(
    history: DataFrame, targets: DataFrame, k: int = 10
) -> DataFrame:
    """Build recommendations for users in both ``history`` and ``targets``; ``is_hit`` flags those matching a target."""
    user_mapping, business_mapping = (
        IdMapping.of(history.select(name).union(targets.select(name)), name)
        for name in PAIR_KEY
    )
    history, targets = (
        materialize(
            user_mapping.encode(
                business_mapping.encode(pairs, "business_id"), "user_id"
            )
        )
        for pairs in (history, targets)
    )
    recommendations = recommend_from_histories(
        history, targets.select("user_id").distinct(), k
    )
    labeled = recommendations.join(
        targets.withColumn("is_hit", lit(True)), PAIR_KEY, "left"
    ).fillna({"is_hit": False})
    labeled = user_mapping.decode(
        business_mapping.decode(labeled, "business_id"), "user_id"
    )
    return labeled.select(
        "user_id", "recommender", "place", "business_id", "score", "is_hit"
    )


def compute_backtest_metrics(
    history: DataFrame, targets: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Compute ``n_users``, ``n_listed``, ``n_hits``, mean ``recall`` and mean reciprocal rank ``mrr`` per recommender.

    A user without a hit counts as 0 in both means, which are null if there are no users.
    """
    users = targets.groupBy("user_id").agg(count("*").alias("n_targets"))
    users = users.join(history.select("user_id").distinct(), "user_id", "left_semi")
    user_metrics = recommendations.groupBy("user_id", "recommender").agg(
        count("*").alias("n_listed"),
        count_if("is_hit").alias("n_hits"),
        F.min(when(col("is_hit"), col("place"))).alias("first_hit"),
    )
    # Add a null placeholder row so that every recommender is reported even when there are no users to evaluate.
    users = users.unionByName(
        users.sparkSession.range(1).select(), allowMissingColumns=True
    )
    n_users = count("user_id")
    return (
        users.withColumn("recommender", explode(lit(RECOMMENDERS)))
        .join(user_metrics, ["user_id", "recommender"], "left")
        .groupBy("recommender")
        .agg(
            n_users.alias("n_users"),
            *[zeroifnull(F.sum(name)).alias(name) for name in ("n_listed", "n_hits")],
            try_divide(
                zeroifnull(F.sum(col("n_hits") / col("n_targets"))), n_users
            ).alias("recall"),
            try_divide(zeroifnull(F.sum(1 / col("first_hit"))), n_users).alias("mrr"),
        )
    )
