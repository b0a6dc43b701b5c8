"""Counts, profiles and rankings of reviews.

Reviews are aggregated to one row per id before any join or ranking, so a business with most of
the reviews does not cause data skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    isnull,
    length,
    lit,
    negative,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from patronlens.functions.numeric import finite_or_null, is_finite
from patronlens.functions.text import format_comma_list
from patronlens.operators.interactions import ID_KINDS, unpivot_ids
from patronlens.operators.ranking import add_row_numbers, top_k_per_group
from patronlens.workspace import materialize


def count_useful() -> Column:
    """Aggregate: count the reviews with at least one useful vote."""
    return count_if(col("useful") > 0)


def count_with_stars(stars: float = 5.0) -> Column:
    """Aggregate: count the reviews whose rating equals ``stars``."""
    return count_if(col("stars") == stars)


def max_text_length() -> Column:
    """Aggregate: return the maximum text length in code points."""
    return F.max(length("text")).cast("bigint")


def count_distinct_keys(key: str) -> Column:
    """Aggregate: return the exact number of distinct, non-null values of ``key``."""
    return count_distinct(key)


def count_by_key(df: DataFrame, key: str, name: str = "n_rows") -> DataFrame:
    """Return the row count per non-null ``key``, in the column ``name``."""
    return df.where(col(key).isNotNull()).groupBy(key).agg(count("*").alias(name))


def mean_by_key(
    df: DataFrame, key: str, value_col: str = "stars", name: str = "mean_stars"
) -> DataFrame:
    """Return the mean of the finite values of ``value_col`` per non-null ``key``, in the column ``name``."""
    return (
        df.where(col(key).isNotNull())
        .groupBy(key)
        .agg(avg(finite_or_null(value_col)).alias(name))
    )


def stats_by_key(reviews: DataFrame) -> DataFrame:
    """Compute counts, mean stars and maximum text length per ``id_kind`` and ``id``. Supports streaming input.

    Reviews with a missing id are grouped under a null id, so each kind accounts for all reviews.
    """
    return (
        unpivot_ids(reviews, "stars", "useful", "text")
        .groupBy("id_kind", "id")
        .agg(
            count("*").alias("n_reviews"),
            count_useful().alias("n_useful"),
            count_with_stars().alias("n_5_star"),
            avg(finite_or_null("stars")).alias("mean_stars"),
            max_text_length().alias("n_characters"),
        )
    )


def get_top_keys(
    stats: DataFrame, k: int = 20, count_col: str = "n_reviews"
) -> DataFrame:
    """Return the top ``k`` ids of each kind by ``count_col``, ranked in ``place``. Ties are broken by id."""
    return top_k_per_group(
        stats.where(col("id").isNotNull()), ["id_kind"], [desc(count_col), "id"], k
    )


def compute_kind_totals(stats: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate :func:`stats_by_key` output into profile totals per ``id_kind``, multiplying the sums by ``sign``."""
    return merge_kind_totals(
        stats.withColumn("n_ids", isnotnull("id").cast("int")), sign
    )


def merge_kind_totals(totals: DataFrame, sign: int = 1) -> DataFrame:
    """Merge partial results of :func:`compute_kind_totals`."""
    sums = [
        (sign * F.sum(name)).alias(name) for name in ("n_ids", "n_useful", "n_5_star")
    ]
    return totals.groupBy("id_kind").agg(
        *sums, F.max("n_characters").alias("n_characters")
    )


def build_profile(totals: DataFrame, stats: DataFrame, k: int = 20) -> DataFrame:
    """Build the :func:`review_profile` from :func:`compute_kind_totals` and ``stats`` that include the top ``k`` ids."""
    top_keys = get_top_keys(stats, k).select(
        "id_kind", struct("place", "id", "n_reviews").alias("leader")
    )

    def col_for_kind(kind: str, name: str) -> Column:
        return when(col("id_kind") == kind, col(name))

    def sum_for_kind(kind: str, name: str) -> Column:
        return coalesce(F.sum(col_for_kind(kind, name)), lit(0))

    agg_exprs = [
        sum_for_kind("user", "n_useful").alias("n_review_useful"),
        sum_for_kind("user", "n_5_star").alias("n_review_5_star"),
        F.max("n_characters").alias("n_characters"),
    ]
    for kind in ID_KINDS:
        top_list = transform(
            sort_array(collect_list(col_for_kind(kind, "leader"))),
            lambda x: x.dropFields("place"),
        )
        agg_exprs += [
            sum_for_kind(kind, "n_ids").alias(f"n_{kind}"),
            top_list.alias(f"top{k}_{kind}"),
        ]
    return totals.unionByName(top_keys, allowMissingColumns=True).agg(*agg_exprs)


def review_profile(reviews: DataFrame, k: int = 20) -> DataFrame:
    """Return one row: useful and five-star counts, maximum text length, and each kind's id count and top ``k`` ids."""
    stats = materialize(stats_by_key(reviews))
    return build_profile(compute_kind_totals(stats), stats, k)


def flatten_profile(profile: DataFrame) -> DataFrame:
    """Format the profile's top-k arrays as ``id:count,id:count`` strings."""
    return profile.withColumns(
        {
            name: format_comma_list(
                transform(name, lambda x: concat_ws(":", x["id"], x["n_reviews"]))
            )
            for name, type_name in profile.dtypes
            if type_name.startswith("array")
        }
    )


def get_business_states(businesses: DataFrame) -> DataFrame:
    """Select ``business_id`` and ``state`` where both are non-null, keeping duplicates."""
    return businesses.select("business_id", "state").dropna()


def join_business_state(df: DataFrame, businesses: DataFrame) -> DataFrame:
    """Add ``state`` with an inner join. Unmatched rows are dropped, and duplicate listings produce duplicate rows."""
    return df.join(get_business_states(businesses), "business_id")


def compute_state_averages(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute ``stars_sum``, ``n_reviews`` and mean ``stars`` per state, averaging over reviews, not businesses."""
    per_business = (
        reviews.where(is_finite("stars"))
        .groupBy("business_id")
        .agg(F.sum("stars").alias("stars_sum"), count("*").alias("n_reviews"))
    )
    return merge_state_averages(join_business_state(per_business, businesses))


def merge_state_averages(partial_aggregates: DataFrame) -> DataFrame:
    """Merge the :func:`compute_state_averages` results of disjoint sets of reviews."""
    return (
        partial_aggregates.groupBy("state")
        .agg(
            F.sum("stars_sum").alias("stars_sum"), F.sum("n_reviews").alias("n_reviews")
        )
        .withColumn("stars", col("stars_sum") / col("n_reviews"))
    )


def rank_states(averages: DataFrame) -> DataFrame:
    """Add a 1-based rank ``place``, ordered by stars descending and then by state."""
    numbered = add_row_numbers(averages, [desc("stars"), "state"], "place")
    return numbered.withColumn("place", (col("place") + 1).cast("int"))


def state_ranking(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Rank all states that have a review by their average stars."""
    return rank_states(compute_state_averages(reviews, businesses))


def get_top_states(averages: DataFrame, k: int = 5) -> DataFrame:
    """Return ``place``, ``state`` and ``stars`` for the top ``k`` states, without a full sort."""
    top_states = averages.orderBy(desc("stars"), "state").limit(k)
    sorted_states = sort_array(
        collect_list(struct(negative("stars"), "state", "stars"))
    )
    return (
        top_states.agg(sorted_states.alias("best"))
        .select(posexplode("best"))
        .select((col("pos") + 1).alias("place"), "col.state", "col.stars")
    )


def get_top_businesses(
    reviews: DataFrame, businesses: DataFrame, k: int = 20
) -> DataFrame:
    """Return each state's ``k`` most reviewed businesses. A business counts once in each state it is listed in."""
    per_business = reviews.groupBy("business_id").agg(
        count("*").alias("n_reviews"), avg(finite_or_null("stars")).alias("mean_stars")
    )
    with_state = per_business.join(
        get_business_states(businesses).distinct(), "business_id"
    )
    return top_k_per_group(
        with_state, ["state"], [desc("n_reviews"), "business_id"], k
    ).select("state", "place", "business_id", "n_reviews", "mean_stars")


def audit_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Return ``n_rows`` per data quality ``finding``: reviews that downstream jobs would skip, drop or double-count."""
    quality_checks = {
        "null_user": isnull("user_id"),
        "null_business": isnull("business_id"),
        "null_useful": isnull("useful"),
        "null_text": isnull("text"),
        "unusable_stars": ~is_finite("stars"),
    }
    per_business = reviews.groupBy("business_id").agg(
        count("*").alias("n"),
        *[
            count_if(condition).alias(name)
            for name, condition in quality_checks.items()
        ],
    )
    with_listing_counts = per_business.join(
        count_by_key(businesses, "business_id", "n_listings"), "business_id", "left"
    )
    duplicate_count = reviews.agg(
        (count("*") - count_distinct("review_id")).alias("repeated_delivery")
    )
    counts = with_listing_counts.select(
        *quality_checks,
        when(isnotnull("business_id") & isnull("n_listings"), col("n")).alias(
            "unlisted_business"
        ),
        when(col("n_listings") > 1, col("n")).alias("multiply_listed_business"),
    ).unionByName(duplicate_count, allowMissingColumns=True)
    totals = counts.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns]
    )
    return totals.unpivot([], totals.columns, "finding", "n_rows")
