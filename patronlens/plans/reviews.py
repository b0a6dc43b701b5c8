"""Plans that analyse the reviews and businesses tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull, year

from patronlens.jobs.tables import export_by_state, read_export
from patronlens.operators import reviews, sketches
from patronlens.sources.stored import VersionedTable
from patronlens.sources.tables import read_table, read_tables
from patronlens.workspace import new_scratch_path


def audit_review_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews that would be skipped, dropped or double-counted, with one row per data quality check."""
    return reviews.audit_reviews(*read_tables(spark, data_dir, "reviews", "businesses"))


def review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all reviews in one row: useful and five-star counts, maximum text length, distinct and top IDs."""
    return reviews.flatten_profile(
        reviews.review_profile(read_table(spark, data_dir, "reviews"))
    )


def review_stats_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review counts and average stars per user and per business."""
    return reviews.stats_by_key(read_table(spark, data_dir, "reviews")).where(
        isnotnull("id")
    )


def state_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all states by the average stars of their reviews."""
    ranking_df = reviews.state_ranking(
        *read_tables(spark, data_dir, "reviews", "businesses")
    )
    return ranking_df.select("state", "stars", "n_reviews", "place")


def top_states(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Return the ``k`` states with the highest average review stars."""
    return reviews.get_top_states(
        reviews.compute_state_averages(
            *read_tables(spark, data_dir, "reviews", "businesses")
        ),
        k,
    )


def top_businesses_per_state(
    spark: SparkSession, data_dir: str, k: int = 20
) -> DataFrame:
    """Return each state's ``k`` most reviewed businesses with their average stars."""
    return reviews.get_top_businesses(
        *read_tables(spark, data_dir, "reviews", "businesses"), k
    )


def export_state_interactions(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Export user-business interactions as CSV partitioned by state, then read them back and return per-state counts."""
    path = output_path or new_scratch_path(spark, "state-export")
    export_by_state(*read_tables(spark, data_dir, "reviews", "businesses"), path)
    return (
        read_export(spark, path)
        .groupBy("state")
        .agg(
            count("*").alias("n_lines"),
            reviews.count_distinct_keys("user_id").alias("n_users"),
            reviews.count_distinct_keys("business_id").alias("n_businesses"),
        )
    )


def approx_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ID counts and review text lengths in a single pass with bounded memory."""
    return sketches.estimate_profile(read_table(spark, data_dir, "reviews"))


def approx_top_keys(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Estimate the top ``k`` users and businesses by review count without keeping a count for every ID."""
    return sketches.estimate_top_keys(read_table(spark, data_dir, "reviews"), k)


def approx_state_reach(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Append one sketch per state and review year, and estimate distinct users per state from all stored sketches.

    Idempotent: reprocessing reviews from an earlier run does not change the estimates.
    """
    path = output_path or new_scratch_path(spark, "state-reach")
    sketch_table = VersionedTable(spark, path, "state string, batch int, sketch binary")
    sketch_table.add(
        sketches.build_reach_sketches(
            *read_tables(spark, data_dir, "reviews", "businesses"), year("posted_at")
        )
    )
    return sketches.estimate_reach(sketch_table.read())
