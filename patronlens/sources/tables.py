"""Schemas and readers for the review site's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

INTERACTIONS_SCHEMA = "user_id string, business_id string"
RATINGS_SCHEMA = "row_id bigint, user_id string, business_id string, stars double"
REVIEWS_SCHEMA = (
    "review_id bigint, user_id string, business_id string, stars double, useful bigint, text string, "
    "posted_at timestamp_ntz"
)
LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"

SCHEMAS = {
    "reviews": REVIEWS_SCHEMA,
    "businesses": "business_id string, business_name string, city string, state string",
    "ratings": RATINGS_SCHEMA,
    "test_pairs": RATINGS_SCHEMA,
    "visits": INTERACTIONS_SCHEMA,
    "coreviews": INTERACTIONS_SCHEMA,
    "watched_sets": "set_id bigint, business_ids array<string>",
    "review_lines": LINES_SCHEMA,
    "business_lines": LINES_SCHEMA,
    "rating_lines": LINES_SCHEMA,
    "visit_lines": LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from the file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same directory."""
    return [read_table(spark, data_dir, name) for name in names]
