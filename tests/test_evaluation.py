"""Tests for the time-based train/test split and the recommendation backtest. Inline reviews are synthetic."""

import datetime
import json
import math
import random

import pytest

from patronlens.cli import main
from patronlens.operators.prediction.backtest import (
    hold_out_latest,
    recommend_from_histories,
)
from patronlens.plans import predictions
from patronlens.sources.csv_files import read_interactions
from patronlens.sources.stored import VersionedFolder
from patronlens.sources.tables import INTERACTIONS_SCHEMA, REVIEWS_SCHEMA
from patronlens.workspace import materialize
from tests import brute_force
from tests.plain_results import ReferenceResults
from tests.support import assert_rows, read_report_text, rows_of, track_rows_shuffled


@pytest.fixture
def review_file(tmp_path):
    rows = [
        ("u1", "a", 1, None),
        ("u1", "b", 2, 1),
        ("u1", "c", 3, 3),
        ("u2", "b", 4, 1),
        ("u2", "c", None, 1),
    ]
    rows += [("u2", "d", 5, 1), ("u3", "d", 1, 1)]
    records = [
        {"review_id": i, "user_id": user, "business_id": business, "stars": stars}
        | ({"posted_at": f"2023-0{month}-01 12:00:00"} if month else {})
        for i, (user, business, stars, month) in enumerate(rows)
    ]
    (tmp_path / "reviews.json").write_text("\n".join(map(json.dumps, records)))
    return str(tmp_path / "reviews.json")


def test_split_files_round_trip_and_are_replaced_on_rerun(spark, odd_dir, tmp_path):
    paths = {split: str(tmp_path / split) for split in ("train", "test")}
    predictions.train_test_split_job(spark, odd_dir, *paths.values(), share=0.5)
    ratings = predictions.train_test_split_job(spark, odd_dir, *paths.values())
    for split, path in paths.items():
        written_df = read_interactions(
            spark, VersionedFolder(spark, path).current(), rated=True, dialect="quoted"
        )
        assert_rows(
            written_df,
            rows_of(
                ratings.where(ratings["split"] == split).select(*written_df.columns)
            ),
        )


def test_holdout_fraction_is_exact_and_validated(frame):
    reviews = frame(
        [(i, "u", f"b{i}", 1.0, 0, "", None) for i in range(100)], REVIEWS_SCHEMA
    )
    test_df = hold_out_latest(reviews, 0.29).where("split = 'test'")
    assert_rows(
        test_df.select("review_id", "is_cold"), [(i, True) for i in range(71, 100)]
    )
    with pytest.raises(ValueError, match="share"):
        hold_out_latest(reviews, 1)


def test_prediction_job_reads_split_files(spark, review_file, tmp_path):
    train_path, test_path, output_path = (
        str(tmp_path / name) for name in ("train", "test", "out")
    )
    main(["split-ratings", "0.5", review_file, train_path, test_path])
    main(
        [
            "predict",
            train_path,
            test_path,
            "user_mean",
            output_path,
            "--dialect",
            "quoted",
        ]
    )
    assert {"u1,c,1.5", "u2,d,4.0"} == set(
        read_report_text(tmp_path / "out").splitlines()
    ) - {"user_id, business_id, prediction"}


def test_backtest_job_writes_recommendations_and_metrics(spark, review_file, tmp_path):
    output_folder = VersionedFolder(spark, str(tmp_path / "out"))
    main(["backtest", "2023-02-01", "1", review_file, output_folder.path])
    recommendations, report = output_folder.read_tables("lists", "report")
    assert_rows(
        recommendations,
        [("u1", "popular", 1, "d", 2.0, False), ("u1", "similar", 1, "c", 0.5, True)],
    )
    assert_rows(
        report, [("popular", 1, 1, 0, 0.0, 0.0), ("similar", 1, 1, 1, 1.0, 1.0)]
    )
    main(["backtest", "2020-01-01", "1", review_file, output_folder.path])
    assert_rows(
        output_folder.read_tables("report")[0],
        [(name, 0, 0, 0, None, None) for name in ("popular", "similar")],
    )


def test_backtest_matches_reference_on_edge_cases_near_cutoff(spark, odd_dir):
    cutoff = datetime.datetime(2021, 2, 1)
    actual = predictions.recommendation_backtest_job(spark, odd_dir, cutoff=cutoff)
    assert_rows(actual, ReferenceResults(odd_dir).recommendation_backtest_job(cutoff))


def make_hot_key_history(n_users: int) -> list[tuple[str, str]]:
    """Generate skewed interactions: one business visited by every user, and one user visiting half the businesses."""
    rng = random.Random(n_users)
    rows = {
        (f"u{i}", business)
        for i in range(n_users)
        for business in ("hot", f"b{i}", f"b{rng.randrange(n_users)}")
    }
    return sorted(
        rows
        | {
            ("everywhere", business)
            for business in ["hot", *(f"b{i}" for i in range(0, n_users, 2))]
        }
    )


def test_recommendations_with_hot_keys_match_brute_force_and_scale_linearly(
    spark, frame
):
    shuffle_counts = []
    for n_users in (150, 1200):
        history = materialize(frame(make_hot_key_history(n_users), INTERACTIONS_SCHEMA))
        with track_rows_shuffled(spark) as rows_shuffled:
            recommendations = materialize(
                recommend_from_histories(history, history.select("user_id"), 3)
            )
        shuffle_counts.append(rows_shuffled())
        if n_users == 150:
            actual = recommendations.select(
                "recommender", "user_id", "place", "business_id"
            )
            assert_rows(
                actual,
                brute_force.compute_recommendations(make_hot_key_history(n_users), 3),
            )
    assert shuffle_counts[1] < 12 * shuffle_counts[0]


def make_multi_hot_user_history(n_users: int) -> list[tuple[str, str]]:
    """Extend the hot-key history with two more hot users who share many businesses."""
    return make_hot_key_history(n_users) + [
        (f"every {step}", f"b{i}") for step in (1, 3) for i in range(6, n_users, step)
    ]


@pytest.mark.parametrize("prolific", [2, 20])
def test_recommendations_with_hot_users_match_brute_force(frame, prolific):
    rng = random.Random(prolific)
    rows = make_multi_hot_user_history(90) + [
        (f"keen{i}", f"b{j}") for i in range(8) for j in rng.sample(range(110), 25)
    ]
    history = materialize(frame(rows, INTERACTIONS_SCHEMA))
    recommendations = recommend_from_histories(
        history, history.select("user_id"), 3, prolific
    )
    assert_rows(
        recommendations.select("recommender", "user_id", "place", "business_id"),
        brute_force.compute_recommendations(rows, 3),
    )


def test_overlapping_hot_users_do_not_cause_quadratic_shuffle(spark, frame):
    n_users = 6_000
    history = materialize(
        frame(make_multi_hot_user_history(n_users), INTERACTIONS_SCHEMA)
    )
    with track_rows_shuffled(spark) as rows_shuffled:
        recommendations = materialize(
            recommend_from_histories(history, history.select("user_id"), 3)
        )
    assert recommendations.where("recommender = 'similar'").count() == 3 * (n_users + 3)
    assert rows_shuffled() < math.comb(n_users // 2, 2) / 2
