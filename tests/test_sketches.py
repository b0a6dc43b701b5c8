"""Compare sketch estimates with exact values."""

import random
from collections import Counter

import pytest

from patronlens.operators.sketches import estimate_top_keys
from patronlens.plans import reviews
from patronlens.sources.tables import INTERACTIONS_SCHEMA
from tests.support import get_data_dir, connect_duckdb, rows_of, settings


@pytest.fixture(params=["sf0.1", "odd rows"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd rows" else get_data_dir(request.param)


def test_profile_estimates_are_within_tolerance(spark, folder):
    estimate = reviews.approx_review_profile(spark, folder).first()
    with connect_duckdb(folder) as conn:
        ((n_reviews, max_length, n_users, n_businesses, quantile_bounds),) = conn.sql(
            """SELECT count(*), max(length(text)), count(DISTINCT user_id), count(DISTINCT business_id),
                      quantile_disc(length(text), [0.495, 0.505, 0.985, 0.995]) FROM reviews"""
        ).fetchall()
    assert (estimate.n_reviews, estimate.n_characters) == (n_reviews, max_length)
    assert (estimate.n_user, estimate.n_business) == pytest.approx(
        (n_users, n_businesses), rel=0.02
    )
    assert quantile_bounds[0] <= estimate.median_characters <= quantile_bounds[1]
    assert quantile_bounds[2] <= estimate.p99_characters <= quantile_bounds[3]


def test_state_reach_does_not_double_count_overlapping_batches(spark, folder, tmp_path):
    with connect_duckdb(folder) as conn:
        exact = conn.sql(
            """SELECT state, count(DISTINCT user_id) FROM reviews JOIN businesses USING (business_id)
               WHERE state IS NOT NULL AND user_id IS NOT NULL GROUP BY state"""
        ).fetchall()
    for _ in range(2):
        estimates = rows_of(reviews.approx_state_reach(spark, folder, str(tmp_path)))
        assert dict(estimates) == pytest.approx(dict(exact), rel=0.03)


def test_top_keys_stay_within_error_bound_when_capacity_is_exceeded(spark, frame):
    rng = random.Random(0)
    rows = [
        (f"u{int(rng.paretovariate(0.4))}", f"b{i}" if i % 10 else None)
        for i in range(20_000)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        actual = rows_of(
            estimate_top_keys(frame(rows, INTERACTIONS_SCHEMA), k=5, capacity=100)
        )
    exact_counts = Counter(id_ for row in rows for id_ in row)
    assert sorted(row[:2] for row in actual) == [
        (kind, i) for kind in ("business", "user") for i in range(1, 6)
    ]
    assert all(
        0 <= exact_counts[id_] - estimate <= len(rows) / 100
        for _, _, id_, estimate in actual
    )
    assert ("user", 1, "u1") in [row[:3] for row in actual]


def test_top_keys_are_exact_within_capacity(spark, odd_dir):
    stats = rows_of(reviews.review_stats_by_key(spark, odd_dir))
    expected = [
        (kind, rank, id_, -count)
        for kind in ("business", "user")
        for rank, (count, id_) in enumerate(
            sorted((-row[2], row[1]) for row in stats if row[0] == kind)[:20], 1
        )
    ]
    assert sorted(rows_of(reviews.approx_top_keys(spark, odd_dir))) == expected
