"""Set similarity plans. Businesses are represented by their raters, and users by the businesses they rated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, count, size, sort_array

from patronlens.functions.text import format_comma_list
from patronlens.jobs.similarity import BusinessSimilarityStore
from patronlens.operators import minhash, similarity
from patronlens.operators.interactions import build_member_sets, rename_pair_ids
from patronlens.sources.stored import publish_table
from patronlens.sources.tables import read_table, read_tables
from patronlens.workspace import new_scratch_path


def _read_business_user_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_member_sets(read_table(spark, data_dir, "ratings"), "business")


def characteristic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted integer indexes of each business's raters."""
    matrix_df, _ = minhash.build_characteristic_matrix(
        _read_business_user_sets(spark, data_dir)
    )
    return matrix_df.groupBy(col("id").alias("business_id")).agg(
        format_comma_list(sort_array(collect_list("idx"))).alias("members"),
        count("*").alias("n_members"),
    )


def minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MinHash signature of each business's rater set."""
    signatures_df = minhash.compute_signatures(
        _read_business_user_sets(spark, data_dir)
    )
    return signatures_df.select(
        col("id").alias("business_id"),
        format_comma_list("signature").alias("signature"),
    )


def lsh_shared_buckets(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Publish the LSH band index and return the buckets that contain more than one business."""
    bands_df = minhash.build_lsh_bands(
        minhash.compute_signatures(_read_business_user_sets(spark, data_dir))
    )
    index_df = publish_table(
        bands_df, output_path or new_scratch_path(spark, "lsh-index")
    )
    return minhash.find_shared_buckets(index_df).select(
        "band",
        "value_1",
        "value_2",
        size("ids").cast("bigint").alias("n_businesses"),
        format_comma_list("ids").alias("members"),
    )


def lsh_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the business pairs that match on at least one LSH band, with their exact Jaccard similarity."""
    return rename_pair_ids(
        minhash.score_lsh_candidates(_read_business_user_sets(spark, data_dir)).drop(
            "n_shared"
        ),
        "business",
    )


def lsh_similar_businesses(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find similar businesses with MinHash LSH. There are no false positives, but false negatives are possible."""
    return rename_pair_ids(
        minhash.similar_items(
            _read_business_user_sets(spark, data_dir), threshold
        ).drop("n_shared"),
        "business",
    )


def lsh_recall_report(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Measure LSH recall against the exact similar pairs, in similarity bins of width 0.1."""
    return minhash.compute_recall_by_similarity_bin(
        _read_business_user_sets(spark, data_dir), threshold
    )


def exact_similar_businesses(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find all business pairs whose rater sets have a Jaccard similarity of at least ``threshold``."""
    return rename_pair_ids(
        similarity.similar_pairs(_read_business_user_sets(spark, data_dir), threshold),
        "business",
    )


def similar_users(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find all user pairs whose sets of rated businesses have a Jaccard similarity of at least ``threshold``."""
    user_sets_df = build_member_sets(read_table(spark, data_dir, "ratings"), "user")
    return rename_pair_ids(
        similarity.similar_pairs(user_sets_df, threshold).drop("n_shared"), "user"
    )


def nearest_businesses(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return each business's ``k`` nearest neighbours by Jaccard similarity of their rater sets."""
    neighbours_df = similarity.find_nearest_sets(
        _read_business_user_sets(spark, data_dir), k
    )
    return neighbours_df.select(
        col("id").alias("business_id"), "place", "neighbour_id", "similarity"
    )


def similar_business_groups(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Cluster businesses into connected components of the similarity graph, e.g. to find duplicate listings."""
    return similarity.cluster_similar_sets(
        _read_business_user_sets(spark, data_dir), threshold
    ).withColumnRenamed("id", "business_id")


def refresh_similar_businesses(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Build the similarity store from the ratings, add the test pairs as an incremental batch, and return the diff."""
    ratings_df, batch_df = read_tables(spark, data_dir, "ratings", "test_pairs")
    store = BusinessSimilarityStore(
        spark, output_path or new_scratch_path(spark, "similar-businesses")
    )
    store.add_ratings(ratings_df)
    previous_pairs_df = store.read()
    store.add_ratings(batch_df)
    return rename_pair_ids(
        similarity.diff_pairs(previous_pairs_df, store.read()), "business"
    )
