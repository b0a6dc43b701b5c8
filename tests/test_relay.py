"""Compare communities, paths and centrality on user equivalence classes with results on the full edge list."""

import random

import pytest

from patronlens.operators.graph.partitions import community_scores
from patronlens.operators.graph.quotient import QuotientGraph
from patronlens.operators.graph.relay import MessagePassingGraph
from patronlens.sources.tables import INTERACTIONS_SCHEMA
from patronlens.workspace import materialize
from tests import brute_force
from tests.support import assert_rows, track_rows_shuffled

MEMBERSHIP_SCHEMA = "vertex string, community string"


@pytest.fixture(scope="module", params=[(6, True), (2, False)])
def example(frame, request) -> tuple[list, QuotientGraph, MessagePassingGraph]:
    """Build synthetic communities with some cloned users. Half the users also visit hot businesses, some repeatedly."""
    threshold, count_repeats = request.param
    rng = random.Random(threshold)
    rows = [
        (f"u{user}", business)
        for user in range(80)
        for business in [
            *rng.sample([f"b{user // 10 * 3 + i}" for i in range(4)], 3),
            *rng.sample(["hot", "also hot", "third"], rng.choice([0, 0, 1, 2])),
        ]
        for _ in range(rng.choice([1] * 8 + [2] * 4 + [6]))
    ]
    rows += [(f"{user}'s twin", business) for user, business in rows if user < "u2"]
    quotient = QuotientGraph.of(
        frame([*rows, (None, "hot")], INTERACTIONS_SCHEMA),
        threshold,
        count_repeats,
        popular=16,
    )
    edge_types = quotient.links.selectExpr("level", "src = dst").distinct()
    assert (
        edge_types.count() == 4
    ), "both levels should have links within and between classes"
    return (
        brute_force.build_edges_by_row_count(
            rows if count_repeats else set(rows), threshold
        ),
        quotient,
        MessagePassingGraph.of(quotient),
    )


@pytest.mark.parametrize("iterations", [2, 10])
def test_label_propagation_matches_brute_force(example, iterations):
    edges, _, graph = example
    assert_rows(
        graph.propagate_labels(iterations),
        brute_force.propagate_labels(edges, iterations).items(),
    )


def test_arbitrary_community_scores_match_full_edge_list(frame, example):
    edges, _, graph = example
    labels = {user: user[1] for user in brute_force.ends(edges)}
    membership = frame([*labels.items(), ("stranger", "1")], MEMBERSHIP_SCHEMA)
    scores = graph.community_scores(membership)
    assert_rows(
        scores,
        map(
            tuple,
            community_scores(
                frame(edges, "src string, dst string"), membership
            ).collect(),
        ),
    )
    assert_rows(
        scores.groupBy().sum("contribution"),
        [(float(brute_force.compute_modularity(edges, labels)),)],
    )


def test_paths_match_brute_force(frame, example):
    edges, _, graph = example
    sources = ["u1", "u1", "u1's twin", "u45", "u79", "stranger", None]
    expected = [row for row in brute_force.path_counts(edges) if row[0] in sources]
    assert_rows(graph.shortest_paths(frame(zip(sources), "vertex string")), expected)


@pytest.mark.parametrize("n_sources", [5, 1000])
def test_centrality_matches_brute_force(example, n_sources):
    edges, quotient, graph = example
    actual = graph.centrality(materialize(quotient.components()), n_sources)
    assert_rows(actual, brute_force.compute_sampled_centrality(edges, n_sources))


def test_billion_edge_graph_shuffles_bounded_rows_per_user(spark):
    # Three equal groups visit the hot business 1, 2 and 4 times. Paired users also visit their own business twice each.
    group_size = 20_000
    hot_visits_expr = "array_repeat('hot', shiftleft(1, int(id div 20000)))"
    users = spark.range(3 * group_size)
    business_expr = (
        f"explode(concat({hot_visits_expr}, array_repeat(string(id div 2), 2)))"
    )
    graph = MessagePassingGraph.of(
        QuotientGraph.of(
            users.selectExpr(
                "string(id) AS user_id", f"{business_expr} AS business_id"
            ),
            4,
            True,
        )
    )
    assert graph.n_links > 10**9
    with track_rows_shuffled(spark) as get_rows_shuffled:
        assert_rows(
            graph.propagate_labels().groupBy("community").count(),
            [("0", 3 * group_size)],
        )
        scores = graph.community_scores(
            users.selectExpr("string(id) AS vertex", "id div 20000 AS community")
        )
        n_clique_edges = group_size * (group_size - 1) // 2
        assert_rows(
            scores.select("community", "inner_links"),
            [(0, group_size // 2), (1, n_clique_edges), (2, n_clique_edges)],
        )
        paths = (
            graph.shortest_paths(spark.sql("SELECT '0' AS vertex"))
            .groupBy("distance", "n_paths")
            .count()
        )
        assert_rows(
            paths, [(1, 1, group_size + 1), (2, group_size, 2 * group_size - 2)]
        )
    assert get_rows_shuffled() < 100 * 3 * group_size


def test_empty_input(frame):
    quotient = QuotientGraph.of(frame([], INTERACTIONS_SCHEMA), 2)
    graph = MessagePassingGraph.of(quotient)
    components = materialize(quotient.components())
    assert graph.community_scores(graph.propagate_labels()).isEmpty()
    assert (
        graph.shortest_paths(components).isEmpty()
        and graph.centrality(components, 2).isEmpty()
    )
    with pytest.raises(ValueError, match="at least 2"):
        graph.centrality(components, 1)
