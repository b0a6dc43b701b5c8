"""Compare user graph statistics across thresholds with a brute-force computation over all user pairs."""

import itertools
import random

import pytest

from patronlens.operators.graph.sweep import sweep_thresholds
from tests.support import assert_rows

THRESHOLDS = range(1, 8)


def compute_graph_stats(baskets: dict[str, set[str]], threshold: int) -> tuple:
    edges = [
        (a, b)
        for a, b in itertools.combinations(baskets, 2)
        if len(baskets[a] & baskets[b]) >= threshold
    ]
    component_by_user = {user: frozenset([user]) for edge in edges for user in edge}
    for a, b in edges:
        if b not in component_by_user[a]:
            merged = component_by_user[a] | component_by_user[b]
            component_by_user.update(dict.fromkeys(merged, merged))
    sizes = [len(users) for users in set(component_by_user.values())]
    return threshold, len(edges), sum(sizes), len(sizes), max(sizes, default=0)


@pytest.mark.parametrize("popular", [4, 100])
def test_graph_stats_are_exact_with_hot_businesses(frame, popular):
    rng = random.Random(popular)
    rare_businesses = [f"rare{i}" for i in range(120)]
    hot_baskets = rng.choices(
        ["abc", "ab", "cd", "a", "abcd", ""], [5, 5, 5, 4, 1, 2], k=330
    )
    baskets = {
        f"u{user}": {*hot_basket, *rng.sample(rare_businesses, rng.randint(0, 4))}
        for user, hot_basket in enumerate(hot_baskets)
    }
    rows = [(user, business) for user, basket in baskets.items() for business in basket]
    visits = frame(
        [*rows, *rows[:50], (None, "a"), ("u1", None)],
        "user_id string, business_id string",
    )
    expected = [compute_graph_stats(baskets, threshold) for threshold in THRESHOLDS]
    assert_rows(sweep_thresholds(visits, THRESHOLDS, popular), expected)


def test_every_threshold_is_reported_for_empty_input(frame):
    visits = frame([], "user_id string, business_id string")
    assert_rows(
        sweep_thresholds(visits, THRESHOLDS),
        [(threshold, 0, 0, 0, 0) for threshold in THRESHOLDS],
    )
