"""Prepare visits and ratings for mining: deduplication, dictionary encoding, grouping and co-occurrence."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, get, lit, map_entries, size, transform

from patronlens.functions.numeric import is_finite
from patronlens.functions.text import format_comma_list, format_one_decimal
from patronlens.jobs.tables import DictionaryTable, RatingTable
from patronlens.operators import dictionaries, interactions
from patronlens.operators.interactions import ID_KINDS, rename_pair_ids
from patronlens.operators.itemsets import to_itemsets
from patronlens.sources.stored import VersionedFolder, publish_table
from patronlens.sources.tables import read_table, read_tables
from patronlens.workspace import new_scratch_path


def merge_repeated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings to one row per user and business, with both the sum of stars and the last value."""
    return interactions.aggregate_ratings(read_table(spark, data_dir, "ratings"))


def upsert_ratings_from_reviews(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write one rating per user-business pair, upsert each pair's latest review, and return the outcome per pair."""
    ratings, reviews = read_tables(spark, data_dir, "ratings", "reviews")
    rating_table = RatingTable(spark, output_path or new_scratch_path(spark, "ratings"))
    rating_table.start_from(ratings)
    return rating_table.merge_reviews(reviews)


def build_id_dictionaries(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Assign dense integer indexes to the users and businesses in the ratings, and write both dictionaries."""
    id_dictionaries = dictionaries.build_dictionaries(
        read_table(spark, data_dir, "ratings")
    )
    output_folder = VersionedFolder(
        spark, output_path or new_scratch_path(spark, "dictionaries")
    )
    tables = output_folder.publish_tables(
        **{kind: id_dictionaries.where(col("id_kind") == kind) for kind in ID_KINDS}
    )
    return reduce(DataFrame.union, tables)


def extend_id_dictionaries(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the id dictionaries for the ratings, then append unseen ids from the test pairs, flagged ``is_new``."""
    ratings, test_pairs = read_tables(spark, data_dir, "ratings", "test_pairs")
    dictionary_table = DictionaryTable(
        spark, output_path or new_scratch_path(spark, "dictionaries")
    )
    dictionary_table.extend(ratings)
    existing_ids = dictionary_table.read()
    return existing_ids.withColumn("is_new", lit(False)).union(
        dictionary_table.extend(test_pairs).withColumn("is_new", lit(True))
    )


def encode_and_decode_ratings(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the ratings as an integer-indexed sparse matrix, then decode the ids from the written tables."""
    ratings = read_table(spark, data_dir, "ratings")
    id_dictionaries = dictionaries.build_dictionaries(ratings)
    encoded_ratings = dictionaries.encode_ids(
        ratings.where(is_finite("stars")), id_dictionaries
    )
    matrix_cols = ["row_id", "user_idx", "business_idx", "stars"]
    output_folder = VersionedFolder(
        spark, output_path or new_scratch_path(spark, "matrix")
    )
    matrix, published_dictionaries = output_folder.publish_tables(
        matrix=encoded_ratings.select(*matrix_cols), dictionaries=id_dictionaries
    )
    return dictionaries.decode_ids(matrix, published_dictionaries).select(
        *matrix_cols, "user_id", "business_id"
    )


def build_baskets(spark: SparkSession, data_dir: str, threshold: int = 8) -> DataFrame:
    """Group visits into per-user and per-business baskets, flagging those with more than ``threshold`` rows."""
    visits = read_table(spark, data_dir, "visits")
    basket_dfs = [
        interactions.build_baskets(visits, kind).select(
            lit(kind).alias("basket_kind"),
            "basket_id",
            format_comma_list("items").alias("members"),
            size("items").cast("bigint").alias("n_members"),
            "n_rows",
            (col("n_rows") > threshold).alias("is_large"),
        )
        for kind in ID_KINDS
    ]
    return reduce(DataFrame.union, basket_dfs)


def rating_vectors(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write each user's and business's ratings as a map, and return them as ``id:stars`` entries with their mean."""
    ratings = read_table(spark, data_dir, "ratings")
    vector_dfs = [
        interactions.build_rating_vectors(ratings, kind).withColumn(
            "id_kind", lit(kind)
        )
        for kind in ID_KINDS
    ]
    vectors = publish_table(
        reduce(DataFrame.union, vector_dfs),
        output_path or new_scratch_path(spark, "vectors"),
    )
    entries = transform(
        map_entries("vector"),
        lambda x: concat_ws(":", x["key"], format_one_decimal(x["value"])),
    )
    return vectors.select(
        "id_kind",
        "id",
        format_comma_list(entries).alias("entries"),
        size("vector").cast("bigint").alias("n_entries"),
        "mean_stars",
    )


def user_cooccurrence(
    spark: SparkSession, data_dir: str, min_shared: int = 2
) -> DataFrame:
    """Count the businesses shared by each pair of users, with and without duplicate rows."""
    pairs = interactions.compute_cooccurrence(
        read_table(spark, data_dir, "coreviews"), "user", min_shared
    )
    return rename_pair_ids(pairs, "user")


def corated_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each watched set of two businesses, return the two ratings of every user who rated both."""
    watched_sets, ratings = read_tables(spark, data_dir, "watched_sets", "ratings")
    pairs = to_itemsets(watched_sets, "business_ids").where(size("items") == 2)
    pairs = pairs.select(
        "set_id", get("items", 0).alias("id_1"), get("items", 1).alias("id_2")
    )
    coratings = interactions.join_corated_stars(ratings, pairs).select(
        "set_id", "user_id", "id_1", "id_2", "stars_1", "stars_2"
    )
    return rename_pair_ids(coratings, "business")
