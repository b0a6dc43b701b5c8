"""Jobs that prepare and run evaluations on JSON-lines review files. A rerun publishes new versions of the outputs."""

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from patronlens.jobs.inputs import get_rejects_path
from patronlens.operators.prediction.backtest import (
    build_backtest_recommendations,
    compute_backtest_metrics,
    hold_out_latest,
    split_by_cutoff,
)
from patronlens.sources.json_lines import read_json_lines
from patronlens.sources.reports import RATING_HEADER, write_delimited
from patronlens.sources.stored import VersionedFolder
from patronlens.workspace import run_in_parallel, materialize_with_cleanup

_DATED_REVIEW_SCHEMA = (
    StructType()
    .add("review_id", "long")
    .add("user_id", "string")
    .add("business_id", "string")
    .add("stars", "double", metadata={"optional": True})
    .add("posted_at", "string", metadata={"optional": True})
)


def _read_dated_reviews(
    spark: SparkSession, input_path: str, output_path: str, strict: bool
) -> DataFrame:
    """Read the valid review records, setting ``posted_at`` to null if it cannot be parsed as a timestamp."""
    reviews = read_json_lines(
        spark,
        input_path,
        _DATED_REVIEW_SCHEMA,
        get_rejects_path(output_path, "reviews"),
        strict,
    )
    return reviews.withColumn("posted_at", col("posted_at").try_cast("timestamp_ntz"))


def write_train_test_split(
    reviews: DataFrame, share: float, train_path: str, test_path: str
) -> DataFrame:
    """Publish the train and test ratings as quoted CSV files, and return all ratings with a ``split`` column."""
    spark = reviews.sparkSession
    ratings = materialize_with_cleanup(spark, lambda: hold_out_latest(reviews, share))

    def publish_split(split: str, path: str) -> None:
        split_df = ratings.where(col("split") == split)
        VersionedFolder(spark, path).publish(
            lambda folder: write_delimited(split_df, folder, RATING_HEADER, quoted=True)
        )

    run_in_parallel(
        spark,
        partial(publish_split, "train", train_path),
        partial(publish_split, "test", test_path),
    )
    return ratings


def split_ratings(
    spark: SparkSession,
    share: float,
    input_path: str,
    train_path: str,
    test_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Split reviews into training and test files for the prediction jobs, holding out each user's latest ratings."""
    return write_train_test_split(
        _read_dated_reviews(spark, input_path, train_path, strict),
        share,
        train_path,
        test_path,
    )


def write_backtest(
    reviews: DataFrame, cutoff: datetime.datetime, list_length: int, path: str
) -> DataFrame:
    """Run a backtest on ``reviews``, publish the ``lists`` and ``report`` tables, and return the report."""
    spark, (history, targets) = reviews.sparkSession, split_by_cutoff(reviews, cutoff)
    recommendations = materialize_with_cleanup(
        spark, lambda: build_backtest_recommendations(history, targets, list_length)
    )
    return VersionedFolder(spark, path).publish_tables(
        lists=recommendations,
        report=compute_backtest_metrics(history, targets, recommendations),
    )[1]


def backtest_recommendations(
    spark: SparkSession,
    cutoff: datetime.datetime,
    list_length: int,
    input_path: str,
    output_path: str,
    *,
    strict: bool = False,
) -> DataFrame:
    """Recommend businesses using the reviews before a cutoff, and evaluate the results against later reviews."""
    return write_backtest(
        _read_dated_reviews(spark, input_path, output_path, strict),
        cutoff,
        list_length,
        output_path,
    )
