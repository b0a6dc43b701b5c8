"""Baseline predictors that use only mean ratings, and so also cover cold-start users and businesses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    when,
)

from patronlens.operators.interactions import (
    ID_KINDS,
    PAIR_KEY,
    merge_ratings,
    select_id_kind,
    unpivot_ids,
    filter_valid_ratings,
    drop_null_ids,
)
from patronlens.operators.joins import join_aggregate
from patronlens.operators.reviews import mean_by_key
from patronlens.workspace import materialize

# The prediction range, and the defaults when no mean exists: one for user-based predictors, one for all others.
STAR_RANGE = (0.0, 5.0)
UNSEEN_USER_STARS = 2.7
DEFAULT_STARS = 2.5


def compute_rating_means(train: DataFrame) -> DataFrame:
    """Materialize ``n_ratings`` and ``mean_stars`` per ``id_kind`` and ``id``, without deduplicating repeat ratings."""
    return materialize(
        unpivot_ids(filter_valid_ratings(train), "stars")
        .groupBy("id_kind", "id")
        .agg(count("*").alias("n_ratings"), avg("stars").alias("mean_stars"))
    )


def with_means(pairs: DataFrame, means: DataFrame) -> DataFrame:
    """Add ``user_ratings``, ``user_mean``, ``business_ratings`` and ``business_mean``; null for an unseen id."""
    for kind in ID_KINDS:
        stats = select_id_kind(means, kind).select(
            f"{kind}_id",
            col("n_ratings").alias(f"{kind}_ratings"),
            col("mean_stars").alias(f"{kind}_mean"),
        )
        pairs = pairs.join(stats, f"{kind}_id", "left")
    return pairs


def fallback_stars(default: float = DEFAULT_STARS) -> Column:
    """Return the business mean, falling back to the user mean, then ``default``. Requires :func:`with_means`."""
    return coalesce("business_mean", "user_mean", lit(default))


def fallback_basis() -> Column:
    """Return a label for the source that :func:`fallback_stars` uses. Requires :func:`with_means`."""
    return (
        when(isnotnull("business_mean"), "business")
        .when(isnotnull("user_mean"), "user")
        .otherwise("default")
    )


def predict_fallback(
    train: DataFrame, pairs: DataFrame, default: float = DEFAULT_STARS
) -> DataFrame:
    """Predict the business mean, falling back to the user mean, then ``default``; ``basis`` records the source."""
    return with_means(drop_null_ids(pairs), compute_rating_means(train)).select(
        *pairs.columns,
        fallback_stars(default).alias("prediction"),
        fallback_basis().alias("basis"),
    )


def predict_user_mean(
    train: DataFrame, pairs: DataFrame, default: float = UNSEEN_USER_STARS
) -> DataFrame:
    """Predict the mean of the user's last rating of each business, or ``default`` for an unseen user."""
    means = mean_by_key(merge_ratings(train, "last"), "user_id", name="user_mean")
    return join_aggregate(drop_null_ids(pairs), means, "user_id", "left").select(
        *pairs.columns, coalesce("user_mean", lit(default)).alias("prediction")
    )


def compute_pair_coverage(train: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each distinct pair's request count, user and business rating counts, and which ids ``train`` lacks."""
    request_counts = (
        drop_null_ids(pairs).groupBy(*PAIR_KEY).agg(count("*").alias("n_requests"))
    )
    is_new_user = isnull("user_ratings")
    is_new_business = isnull("business_ratings")
    coverage = (
        when(is_new_user & is_new_business, "both_new")
        .when(is_new_user, "new_user")
        .when(is_new_business, "new_business")
        .otherwise("known")
    )
    return with_means(request_counts, compute_rating_means(train)).select(
        *request_counts.columns,
        *[
            coalesce(f"{kind}_ratings", lit(0)).alias(f"{kind}_ratings")
            for kind in ID_KINDS
        ],
        coverage.alias("coverage"),
    )
