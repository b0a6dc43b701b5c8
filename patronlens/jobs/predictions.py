"""Rating prediction for CSV files of test pairs, and incremental updates to a saved factor model."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from patronlens.jobs.inputs import JobInputs
from patronlens.operators.interactions import PAIR_KEY, get_distinct_pairs
from patronlens.operators.prediction.averages import predict_user_mean
from patronlens.operators.prediction.factors import FactorModel, predict_als
from patronlens.operators.prediction.neighbourhood import (
    predict_item_cf,
    predict_user_cf,
)
from patronlens.sources.csv_files import Dialect
from patronlens.sources.reports import PREDICTION_HEADER, write_delimited
from patronlens.workspace import (
    run_in_parallel,
    materialize_with_cleanup,
    scratch_scope,
)

METHODS = {
    "als": predict_als,
    "user_mean": predict_user_mean,
    "user_cf": predict_user_cf,
    "item_cf": lambda train, pairs: predict_item_cf(train, get_distinct_pairs(pairs)),
}


def report_predictions(
    spark: SparkSession,
    train_path: str,
    test_path: str,
    method: Literal["als", "user_mean", "user_cf", "item_cf"],
    output_path: str,
    *,
    strict: bool = False,
    dialect: Dialect = "plain",
) -> DataFrame:
    """Write predicted ratings for the test pairs.

    ``als`` scores the test rows whose user and business were seen in training, ``user_mean`` and ``user_cf``
    score every row, and ``item_cf`` scores every distinct pair. Ratings in the test files are ignored.
    """
    predict = METHODS[method]
    inputs = JobInputs(spark, output_path, strict, dialect)
    train, test_pairs = run_in_parallel(
        spark,
        lambda: inputs.csv("train", train_path, rated=True, numbered=True),
        lambda: inputs.csv("test", test_path, numbered=True),
    )
    predictions = materialize_with_cleanup(spark, lambda: predict(train, test_pairs))
    write_delimited(predictions, output_path, PREDICTION_HEADER)
    return predictions


def fold_in_reviews(reviews: DataFrame, model_path: str) -> FactorModel:
    """Fold unseen users and businesses from ``reviews`` into a saved model, and return the reloaded model.

    Redelivered reviews are deduplicated. Nothing is written if the reviews contain no new user or business.
    """
    spark = reviews.sparkSession
    with scratch_scope(spark):
        saved_model = FactorModel.load(spark, model_path)
        updated_model = saved_model.fold_in(
            reviews.select("review_id", *PAIR_KEY, "stars").distinct()
        )
        if updated_model is not saved_model:
            updated_model.save(model_path)
    return FactorModel.load(spark, model_path)
