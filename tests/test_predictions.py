"""Test predictors against hand-computed ratings, and check factor model invariants and holdout error."""

import itertools
import json
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, stddev_pop

from patronlens.jobs.predictions import fold_in_reviews
from patronlens.operators.interactions import (
    PAIR_KEY,
    to_ratings,
    merge_ratings,
    filter_valid_ratings,
)
from patronlens.operators.prediction.averages import predict_user_mean
from patronlens.plans import predictions
from patronlens.sources.stored import VersionedFolder
from patronlens.sources.tables import read_table
from patronlens.workspace import materialize
from tests.support import assert_rows, get_data_dir, rows_of


def rmse(scored_df, prediction_col="prediction"):
    return scored_df.agg(expr(f"sqrt(avg(pow({prediction_col} - stars, 2)))")).first()[
        0
    ]


def brute_force_recommendations(user_factors, business_factors, rated_pairs, k):
    """Return each user's top-k recommendations by scoring every business they have not rated."""
    expected = []
    for user, p in user_factors.items():
        scores = [
            (-sum(a * b for a, b in zip(p, q)), b)
            for b, q in business_factors.items()
            if (user, b) not in rated_pairs
        ]
        expected += [
            (user, rank, business, -score)
            for rank, (score, business) in enumerate(sorted(scores)[:k], 1)
        ]
    return expected


def test_converts_custom_schema_to_ratings(frame):
    orders = frame(
        [(1, 7, "5", 1), (1, 7, "2", 2), (1, 8, "n/a", 3)],
        "who int, what int, score string, at int",
    )
    assert_rows(
        merge_ratings(to_ratings(orders, "who", "what", "score", "at"), "last"),
        [("1", "7", 2.0)],
    )
    assert_rows(
        merge_ratings(to_ratings(orders, "who", "what", "score"), "last"),
        [("1", "7", 5.0)],
    )
    assert_rows(
        merge_ratings(to_ratings(orders, "who", "what", "score"), "sum"),
        [("1", "7", 7.0)],
    )


def solve_least_squares(observations):
    """Return the regularized least-squares factor vector for (fixed factor vector, rating) pairs."""
    q, stars = (np.array(column) for column in zip(*observations, strict=True))
    return np.linalg.solve(q.T @ q + 0.01 * len(stars) * np.eye(2), q.T @ stars)


def test_fold_in_adds_new_ids_once_and_preserves_existing_factors(spark, tmp_path):
    data_dir = get_data_dir("sf0.001")
    model_path = str(tmp_path)
    actual = {
        row[:2]: row[2:]
        for row in rows_of(predictions.als_fold_in_job(spark, data_dir, model_path))
    }
    fitted_factors = {
        key: vector
        for key, (origin, _, *vector) in actual.items()
        if origin == "fitted"
    }
    reviews = read_table(spark, data_dir, "reviews")
    observations_by_key = {}
    for _, user, business, stars in set(
        rows_of(filter_valid_ratings(reviews).select("review_id", *PAIR_KEY, "stars"))
    ):
        for target_key, fixed_key in itertools.permutations(
            [("user", user), ("business", business)]
        ):
            if target_key not in fitted_factors and fixed_key in fitted_factors:
                observations_by_key.setdefault(target_key, []).append(
                    (fitted_factors[fixed_key], stars)
                )
    assert (
        observations_by_key
        and observations_by_key.keys() == actual.keys() - fitted_factors.keys()
    )
    for key, observations in observations_by_key.items():
        assert actual[key][1:] == pytest.approx(
            (len(observations), *solve_least_squares(observations)), abs=1e-5
        )

    model = fold_in_reviews(reviews, model_path)
    extended_path, initial_path = (
        version.path for version in VersionedFolder(spark, model_path).versions()
    )
    for name in ("dictionaries", "factors"):
        initial_df = spark.read.parquet(f"{initial_path}/{name}")
        assert set(rows_of(initial_df)) < set(
            rows_of(
                spark.read.parquet(f"{extended_path}/{name}").select(initial_df.columns)
            )
        )
    assert all(
        row[1] == row[2] + 1
        for row in rows_of(model.table.groupBy("id_kind").agg(count("*"), F.max("idx")))
    )


def test_saved_factors_fit_ratings_and_user_factors_are_optimal(spark):
    data_dir = get_data_dir("sf0.01")
    vectors = {
        (kind, id_): np.array(p)
        for kind, id_, _, *p in rows_of(predictions.als_factors(spark, data_dir))
    }
    train = filter_valid_ratings(read_table(spark, data_dir, "ratings")).toPandas()
    residuals = []
    for user, rows in train.groupby("user_id"):
        q = np.array([vectors["business", b] for b in rows.business_id])
        stars = rows.stars.to_numpy()
        optimum = np.linalg.solve(q.T @ q + 0.01 * len(rows) * np.eye(2), q.T @ stars)
        assert vectors["user", user] == pytest.approx(optimum, abs=1e-4)
        residuals.extend(stars - q @ optimum)
    assert np.median(np.abs(residuals)) < 0.8


def test_cold_start_covers_every_row_and_outperforms_global_mean(spark):
    data_dir = get_data_dir("sf0.01")
    test_pairs = read_table(spark, data_dir, "test_pairs")
    predictions_df = materialize(
        predictions.als_cold_start_predictions(spark, data_dir)
    )
    assert predictions_df.count() == test_pairs.dropna(subset=PAIR_KEY).count()
    model_scored_df = predictions_df.where("basis = 'model'").join(
        filter_valid_ratings(test_pairs), "row_id"
    )
    assert (
        rmse(model_scored_df)
        < 0.8 * model_scored_df.agg(stddev_pop("stars")).first()[0]
    )
    fallback_df = (
        predictions_df.where("basis != 'model'")
        .select(*PAIR_KEY, "prediction", "basis")
        .distinct()
    )
    cold_start_pairs = predictions.classify_test_pairs(spark, data_dir).where(
        "coverage != 'known'"
    )
    assert_rows(
        fallback_df,
        rows_of(
            predictions.fallback_predictions(spark, data_dir).join(
                cold_start_pairs, PAIR_KEY, "left_semi"
            )
        ),
    )


def test_recommendations_match_brute_force_on_saved_factors(spark, odd_dir, tmp_path):
    actual = predictions.als_top_recommendations(spark, odd_dir, str(tmp_path))
    user_factors, business_factors = VersionedFolder(spark, str(tmp_path)).read_tables(
        "user_factors", "business_factors"
    )
    rated_pairs = set(
        rows_of(
            filter_valid_ratings(read_table(spark, odd_dir, "ratings")).select(
                *PAIR_KEY
            )
        )
    )
    assert_rows(
        actual,
        brute_force_recommendations(
            dict(rows_of(user_factors)),
            dict(rows_of(business_factors)),
            rated_pairs,
            10,
        ),
    )


def test_blend_outperforms_mean_baseline_on_holdout_ratings(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    test_pairs = read_table(spark, data_dir, "test_pairs")
    blended_df = materialize(
        predictions.blended_predictions(spark, data_dir, str(tmp_path))
    )
    assert (
        blended_df.where("prediction between 0 and 5").count()
        == test_pairs.dropna(subset=PAIR_KEY).count()
    )
    ground_truth = filter_valid_ratings(test_pairs)
    baseline_df = predictions.fallback_predictions(spark, data_dir).join(
        ground_truth, PAIR_KEY
    )
    assert rmse(blended_df.join(ground_truth, "row_id")) < 0.9 * rmse(baseline_df)
    assert json.loads((tmp_path / "blend.json").read_text())["weights"]["factors"] > 0
