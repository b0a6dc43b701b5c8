"""Operators to clean, deduplicate, aggregate and pair user-business interactions.

An *interaction* has ``user_id`` and ``business_id``; a *rating* also has ``stars``. Both may contain duplicates.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_entries,
    max_by,
    sort_array,
    struct,
    when,
)

from patronlens.functions.numeric import is_finite
from patronlens.operators.joins import join_shared_values, add_column_suffix
from patronlens.operators.numbering import IdMapping
from patronlens.operators.overlap import find_shared_members
from patronlens.workspace import materialize

IdKind = Literal["user", "business"]
ID_KINDS: tuple[IdKind, IdKind] = ("user", "business")
PAIR_KEY = ["user_id", "business_id"]
# Minimum row count at which it is worth encoding ids as integers before generating pairs.
ID_ENCODING_THRESHOLD = 100_000


def get_id_columns(kind: IdKind) -> tuple[str, str]:
    """Return the id column name for ``kind``, followed by that of the other kind."""
    if kind not in ID_KINDS:
        raise ValueError(f"expected one of {ID_KINDS}, got {kind!r}")
    return ("user_id", "business_id") if kind == "user" else ("business_id", "user_id")


def drop_null_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``business_id``."""
    return df.where(col("user_id").isNotNull() & col("business_id").isNotNull())


def filter_valid_ratings(df: DataFrame) -> DataFrame:
    """Keep rows with non-null ids and finite ``stars``. Zero stars is a valid rating."""
    return drop_null_ids(df).where(is_finite("stars"))


def to_ratings(
    df: DataFrame,
    user_col: str,
    business_col: str,
    stars_col: str,
    order_col: str | None = None,
) -> DataFrame:
    """Map the given columns to the ratings schema and keep the valid rows. ``order_col`` becomes ``row_id``."""
    return filter_valid_ratings(
        df.select(
            *([col(order_col).alias("row_id")] if order_col else []),
            col(user_col).cast("string").alias("user_id"),
            col(business_col).cast("string").alias("business_id"),
            col(stars_col).try_cast("double").alias("stars"),
        )
    )


def get_distinct_pairs(df: DataFrame) -> DataFrame:
    """Return the distinct user-business pairs with non-null ids."""
    return drop_null_ids(df).select(*PAIR_KEY).distinct()


def build_member_sets(df: DataFrame, by: IdKind) -> DataFrame:
    """Materialize each user's businesses, or each business's users, as distinct ``id`` and ``member`` rows."""
    return materialize(
        get_distinct_pairs(df).select(*get_id_columns(by)).toDF("id", "member")
    )


def rename_pair_ids(pairs: DataFrame, kind: IdKind) -> DataFrame:
    """Prefix the ``id_1`` and ``id_2`` column names with ``kind``, e.g. ``user_id_1``."""
    return pairs.withColumnsRenamed({"id_1": f"{kind}_id_1", "id_2": f"{kind}_id_2"})


def unpivot_ids(df: DataFrame, *columns: str | Column) -> DataFrame:
    """Unpivot the user and business ids into ``id_kind`` and ``id``, producing two rows per input row.

    This lets one aggregation cover both kinds in a single scan. The id may be null.
    """
    id_structs = [
        struct(lit(kind).alias("id_kind"), col(f"{kind}_id").alias("id"))
        for kind in ID_KINDS
    ]
    return df.select(inline(array(*id_structs)), *columns)


def select_id_kind(df: DataFrame, kind: IdKind) -> DataFrame:
    """Filter to one ``id_kind`` and rename ``id`` to ``user_id`` or ``business_id``."""
    return (
        df.where(col("id_kind") == kind)
        .drop("id_kind")
        .withColumnRenamed("id", f"{kind}_id")
    )


def aggregate_ratings(ratings: DataFrame) -> DataFrame:
    """Aggregate valid ratings into ``n_ratings``, ``stars_sum`` and ``stars_last`` per user and business.

    The last rating is the one with the highest ``row_id``. If that column is missing, the maximum ``stars`` is used.
    """
    last_stars = (
        max_by("stars", "row_id") if "row_id" in ratings.columns else F.max("stars")
    )
    return (
        filter_valid_ratings(ratings)
        .groupBy(*PAIR_KEY)
        .agg(
            count("*").alias("n_ratings"),
            F.sum("stars").alias("stars_sum"),
            last_stars.alias("stars_last"),
        )
    )


def merge_ratings(ratings: DataFrame, how: Literal["sum", "last"]) -> DataFrame:
    """Deduplicate ratings per user and business, either summing the stars or keeping the last rating."""
    if how not in ("sum", "last"):
        raise ValueError(f"how must be 'sum' or 'last', got {how!r}")
    return aggregate_ratings(ratings).select(
        *PAIR_KEY, col(f"stars_{how}").alias("stars")
    )


def latest_ratings(reviews: DataFrame) -> DataFrame:
    """Return ``posted_at``, ``review_id`` and ``stars`` of the latest valid review per user and business.

    A null ``posted_at`` sorts earliest, and ties go to the higher ``review_id``. Also supports streaming DataFrames.
    """
    latest = F.max(struct("posted_at", "review_id", "stars")).alias("latest")
    return (
        filter_valid_ratings(reviews)
        .groupBy(*PAIR_KEY)
        .agg(latest)
        .select(*PAIR_KEY, "latest.*")
    )


def diff_ratings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each rating in ``after`` with its ``outcome`` relative to ``before``: inserted, updated or unchanged."""
    outcome = (
        when(col("old_stars").isNull(), "inserted")
        .when(col("old_stars") != col("stars"), "updated")
        .otherwise("unchanged")
    )
    joined = after.join(
        before.select(*PAIR_KEY, col("stars").alias("old_stars")), PAIR_KEY, "left"
    )
    return joined.select(*PAIR_KEY, "stars", outcome.alias("outcome"))


def build_baskets(interactions: DataFrame, by: IdKind = "user") -> DataFrame:
    """Build one row per user or business: ``basket_id``, sorted distinct ``items`` and ``n_rows`` including duplicates.

    This is an export format, in which each basket must fit in one row. The mining operators take baskets
    in long format and have no such limit.
    """
    basket_col, item_col = get_id_columns(by)
    return (
        drop_null_ids(interactions)
        .groupBy(col(basket_col).alias("basket_id"), item_col)
        .count()
        .groupBy("basket_id")
        .agg(
            sort_array(collect_list(item_col)).alias("items"),
            F.sum("count").alias("n_rows"),
        )
    )


def build_rating_vectors(ratings: DataFrame, by: IdKind) -> DataFrame:
    """Build a ``vector`` per ``id`` that maps the other kind's ids to their last rating, along with ``mean_stars``.

    Like :func:`build_baskets`, this is an export format that no predictor depends on.
    """
    id_col, other_id_col = get_id_columns(by)
    entries = sort_array(collect_list(struct(other_id_col, "stars")))
    return (
        merge_ratings(ratings, "last")
        .groupBy(col(id_col).alias("id"))
        .agg(
            map_from_entries(entries).alias("vector"), avg("stars").alias("mean_stars")
        )
    )


def build_member_counts(interactions: DataFrame, by: IdKind) -> DataFrame:
    """Like :func:`build_member_sets`, but also include the row count ``n_rows`` per ``id`` and ``member``."""
    return materialize(
        drop_null_ids(interactions)
        .groupBy(*get_id_columns(by))
        .count()
        .toDF("id", "member", "n_rows")
    )


def _count_overlaps(
    members: DataFrame, min_shared: int, filter_ids: DataFrame | None
) -> DataFrame:
    return (
        find_shared_members(members, min_shared, involving=filter_ids)
        .groupBy("id_1", "id_2")
        .agg(
            count("*").alias("n_shared"),
            F.sum(col("n_rows_1") * col("n_rows_2")).alias("n_row_pairs"),
        )
        .where(col("n_shared") >= min_shared)
    )


def compute_cooccurrence(
    interactions: DataFrame,
    by: IdKind = "user",
    min_shared: int = 2,
    filter_ids: DataFrame | None = None,
) -> DataFrame:
    """Find user pairs ``id_1 < id_2`` with at least ``min_shared`` businesses in common, or vice versa.

    ``n_shared`` counts distinct shared members, and ``n_row_pairs`` counts all matching row combinations, including
    duplicates. ``filter_ids`` holds distinct ``id`` values and limits the result to pairs containing at least one.
    """
    members = build_member_counts(interactions, by)
    if members.count() < ID_ENCODING_THRESHOLD:
        return _count_overlaps(members, min_shared, filter_ids)
    id_mapping = IdMapping.of(members, "id")
    if filter_ids is not None:
        filter_ids = materialize(id_mapping.encode(filter_ids.select("id"), "id"))
    return id_mapping.decode(
        _count_overlaps(
            materialize(id_mapping.encode(members, "id")), min_shared, filter_ids
        ),
        "id_1",
        "id_2",
    )


def join_corated_stars(
    ratings: DataFrame, pairs: DataFrame, by: IdKind = "business"
) -> DataFrame:
    """Join ``pairs`` of businesses (or users) to ``stars_1`` and ``stars_2`` for each user (or business) they share.

    ``pairs`` must have ``id_1`` and ``id_2``; its other columns are preserved. Duplicate ratings resolve to the last.
    """
    id_col, join_key = get_id_columns(by)
    last_ratings = materialize(
        merge_ratings(ratings, "last").withColumnRenamed(id_col, "id")
    )
    return join_shared_values(
        pairs,
        add_column_suffix(last_ratings, "_1", [join_key]),
        add_column_suffix(last_ratings, "_2", [join_key]),
        "id_1",
        "id_2",
        join_key,
    )
