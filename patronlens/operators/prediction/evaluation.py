"""Error metrics for rating predictors, measured against held-out ratings."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit

from patronlens.functions.numeric import root_mean_square
from patronlens.operators.interactions import PAIR_KEY, filter_valid_ratings
from patronlens.workspace import run_in_parallel

Predictor = Callable[[DataFrame, DataFrame], DataFrame]


def evaluate_predictors(
    train: DataFrame, held_out: DataFrame, predictors: Mapping[str, Predictor]
) -> DataFrame:
    """Compute ``n_scored``, ``rmse``, ``mae`` and ``n_within_1`` (errors of at most one star) per ``predictor``."""
    ground_truth = filter_valid_ratings(held_out).select(
        *PAIR_KEY, col("stars").alias("true_stars")
    )
    abs_error = F.abs(col("prediction") - col("true_stars"))

    def compute_metrics(name: str) -> DataFrame:
        return predictors[name](train, ground_truth).agg(
            lit(name).alias("predictor"),
            count("*").alias("n_scored"),
            root_mean_square(abs_error).alias("rmse"),
            avg(abs_error).alias("mae"),
            count_if(F.round(abs_error, 6) <= 1).alias("n_within_1"),
        )

    reports = run_in_parallel(
        train.sparkSession, *[partial(compute_metrics, name) for name in predictors]
    )
    return reduce(DataFrame.unionByName, reports)
