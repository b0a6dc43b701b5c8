"""Plans that train rating predictors, score the test pairs and expose intermediate results."""

import dataclasses
import datetime
import json

from pyspark.sql import DataFrame, SparkSession

from patronlens import filesystem
from patronlens.jobs.evaluation import write_backtest, write_train_test_split
from patronlens.jobs.predictions import fold_in_reviews
from patronlens.operators.dictionaries import encode_inputs
from patronlens.operators.interactions import (
    PAIR_KEY,
    get_distinct_pairs,
    rename_pair_ids,
    filter_valid_ratings,
)
from patronlens.operators.prediction import averages, neighbourhood
from patronlens.operators.prediction.blend import predict_blended
from patronlens.operators.prediction.evaluation import evaluate_predictors
from patronlens.operators.prediction.factors import (
    WELL_REGULARISED,
    FactorModel,
    als_fit,
    search_parameters,
)
from patronlens.operators.prediction.recommend import recommend_top_k
from patronlens.sources.stored import VersionedFolder
from patronlens.sources.tables import read_table, read_tables
from patronlens.workspace import new_scratch_path

BACKTEST_CUTOFF = datetime.datetime(2023, 7, 1)


def _load_train_and_pairs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the training ratings and the distinct test pairs."""
    train_df, test_pairs_df = read_tables(spark, data_dir, "ratings", "test_pairs")
    return train_df, get_distinct_pairs(test_pairs_df)


def _load_train_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the training ratings and all test rows, without the test set's ``stars`` label."""
    train_df, test_pairs_df = read_tables(spark, data_dir, "ratings", "test_pairs")
    return train_df, test_pairs_df.select("row_id", *PAIR_KEY)


def classify_test_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each distinct test pair by whether its user and business appear in the training data."""
    return averages.compute_pair_coverage(*_load_train_and_requests(spark, data_dir))


def user_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation and co-rated means for user pairs with at least two co-rated businesses."""
    return rename_pair_ids(
        neighbourhood.user_similarity(read_table(spark, data_dir, "ratings")), "user"
    )


def item_pearson_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for business pairs with at least two raters in common."""
    return rename_pair_ids(
        neighbourhood.item_similarity(read_table(spark, data_dir, "ratings")),
        "business",
    )


def item_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the neighbour businesses and weights used for each item-based prediction."""
    return neighbourhood.item_neighbours(*_load_train_and_requests(spark, data_dir))


def fallback_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each distinct test pair from mean ratings only, so cold-start IDs also get a prediction."""
    return averages.predict_fallback(*_load_train_and_pairs(spark, data_dir))


def top_neighbour_predictions(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Predict ratings from the ``k`` most highly correlated businesses that the user rated."""
    return neighbourhood.predict_from_top_neighbours(
        *_load_train_and_pairs(spark, data_dir), k
    )


def similar_business_predictions(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Predict from the user's ratings of businesses whose rater sets are similar to the test business's."""
    return neighbourhood.predict_from_similar_businesses(
        *_load_train_and_pairs(spark, data_dir), threshold
    )


def state_cf_predictions(
    spark: SparkSession, data_dir: str, popular: int = 20
) -> DataFrame:
    """Predict stars for each (user, state) in the test set, using user-based collaborative filtering over states."""
    businesses_df = read_table(spark, data_dir, "businesses")
    return neighbourhood.predict_state_stars(
        *_load_train_and_pairs(spark, data_dir), businesses_df, popular
    )


def prediction_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test set error metrics for the mean-based and neighbourhood predictors."""
    predictors = {
        "user_mean": averages.predict_user_mean,
        "user_cf": neighbourhood.predict_user_cf,
        "item_cf": neighbourhood.predict_item_cf,
        "fallback": averages.predict_fallback,
    }
    train_df, test_pairs_df = read_tables(spark, data_dir, "ratings", "test_pairs")
    return evaluate_predictors(
        *encode_inputs(train_df, test_pairs_df.select(*PAIR_KEY, "stars")), predictors
    )


def als_factors(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit the default rank-2 ALS model, save it with its ID dictionaries, and return the reloaded factors."""
    path = output_path or new_scratch_path(spark, "factor-model")
    als_fit(read_table(spark, data_dir, "ratings")).save(path)
    model = FactorModel.load(spark, path)
    return model.table.select("id_kind", "id", "n_ratings", *model.factor_columns())


def als_fold_in_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Save the default ALS model, fold in the reviews' new users and businesses, and return the reloaded factors."""
    train_df, reviews_df = read_tables(spark, data_dir, "ratings", "reviews")
    path = output_path or new_scratch_path(spark, "factor-model")
    als_fit(train_df).save(path)
    model = fold_in_reviews(reviews_df, path)
    return model.table.select(
        "id_kind", "id", "origin", "n_ratings", *model.factor_columns()
    )


def als_cold_start_predictions(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Save an ALS model and score every test row, falling back to mean ratings for cold-start users and businesses."""
    train_df, requests_df = _load_train_and_requests(spark, data_dir)
    path = output_path or new_scratch_path(spark, "factor-model")
    als_fit(train_df, **WELL_REGULARISED).save(path)
    return FactorModel.load(spark, path).score_or_fall_back(requests_df)


def als_top_recommendations(
    spark: SparkSession, data_dir: str, output_path: str | None = None, k: int = 10
) -> DataFrame:
    """Publish each user's top ``k`` unrated businesses, along with the user and business factors."""
    train_df = read_table(spark, data_dir, "ratings")
    model = als_fit(train_df, **WELL_REGULARISED)
    recommendations_df, _, _ = VersionedFolder(
        spark, output_path or new_scratch_path(spark, "top-businesses")
    ).publish_tables(
        recommendations=recommend_top_k(model, filter_valid_ratings(train_df), k),
        user_factors=model.vectors("user"),
        business_factors=model.vectors("business"),
    )
    return recommendations_df


def als_parameter_search(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Evaluate a 3x3 grid of rank and regularisation on the test set, and save the best model."""
    train_df, holdout_df = read_tables(spark, data_dir, "ratings", "test_pairs")
    report_df, best_model = search_parameters(
        train_df, holdout_df, ranks=(2, 4, 8), regularisations=(0.01, 0.1, 0.3)
    )
    best_model.save(output_path or new_scratch_path(spark, "factor-model"))
    return report_df


def blended_predictions(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Fit a blend of the predictors on holdout ratings, save it as ``blend.json``, and score every test row."""
    predictions_df, blend = predict_blended(*_load_train_and_requests(spark, data_dir))
    output_dir = output_path or new_scratch_path(spark, "blend")
    filesystem.write_text_atomic(
        spark,
        f"{output_dir}/blend.json",
        json.dumps(dataclasses.asdict(blend), indent=2),
    )
    return predictions_df


def train_test_split_job(
    spark: SparkSession,
    data_dir: str,
    train_path: str | None = None,
    test_path: str | None = None,
    share: float = 0.2,
) -> DataFrame:
    """Write the reviews as training and test files, holding out the latest ``share`` of each user's ratings."""
    paths = train_path or new_scratch_path(
        spark, "train"
    ), test_path or new_scratch_path(spark, "test")
    return write_train_test_split(read_table(spark, data_dir, "reviews"), share, *paths)


def recommendation_backtest_job(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    cutoff: datetime.datetime = BACKTEST_CUTOFF,
    list_length: int = 10,
) -> DataFrame:
    """Backtest the popularity and similarity recommenders, trained before ``cutoff``, on the remaining reviews."""
    path = output_path or new_scratch_path(spark, "backtest")
    return write_backtest(
        read_table(spark, data_dir, "reviews"), cutoff, list_length, path
    )
