"""Compare the quotient graph of user equivalence classes with the full edge list it represents."""

import random
from collections import Counter

import pytest

from patronlens.operators.graph.links import build_cooccurrence_graph
from patronlens.operators.graph.quotient import QuotientGraph
from patronlens.plans import graph, graph_sql
from patronlens.sources.tables import INTERACTIONS_SCHEMA
from tests import brute_force
from tests.support import assert_matches_sql, assert_rows, get_data_dir


@pytest.mark.parametrize(("threshold", "count_repeats"), [(5, True), (3, False)])
def test_quotient_graph_expands_to_each_edge_exactly_once(
    frame, threshold, count_repeats
):
    rng = random.Random(threshold)
    rows = [
        (f"u{user}", business)
        for user in range(90)
        for business in rng.sample(
            ["hot", "also hot", "third", *(f"b{(user + i) // 6}" for i in range(3))], 3
        )
        for _ in range(rng.choice([1] * 12 + [2, 2, 9]))
    ]
    rows += [(f"{user}'s twin", business) for user, business in rows if user < "u2"] + [
        ("u1", "private")
    ] * 9
    edges = brute_force.build_edges_by_row_count(
        rows if count_repeats else set(rows), threshold
    )
    interactions = frame([*rows, (None, "hot"), ("u1", None)], INTERACTIONS_SCHEMA)
    quotient = QuotientGraph.of(interactions, threshold, count_repeats, popular=30)
    assert_rows(quotient.expanded(), edges)
    assert_rows(build_cooccurrence_graph(interactions, threshold, count_repeats), edges)
    assert_rows(
        quotient.links.selectExpr("sum(n_links)", "count(DISTINCT level)"),
        [(len(edges), 2)],
    )
    assert_rows(quotient.degrees(), Counter(brute_force.ends(edges)).items())
    labels = brute_force.components(brute_force.ends(edges), edges)
    assert_rows(quotient.components().drop("n_vertices"), labels.items())


def test_hot_business_edges_compress_to_few_rows(spark):
    # Three equal groups visit the hot business 1, 2 and 4 times. Paired users also visit their own business twice each.
    group_size = 20_000
    hot_visits_expr = "array_repeat('hot', shiftleft(1, int(id div 20000)))"
    business_expr = f"explode(concat({hot_visits_expr}, array_repeat(string(id div 2), 2))) AS business_id"
    quotient = QuotientGraph.of(
        spark.range(3 * group_size).selectExpr("string(id) AS user_id", business_expr),
        4,
        True,
    )
    by_level = quotient.links.groupBy("level").agg({"*": "count", "n_links": "sum"})
    expected = [
        ("crowd", 4, group_size * (group_size - 1) + 2 * group_size**2),
        ("twins", group_size // 2, group_size // 2),
    ]
    assert_rows(by_level.select("level", "count(1)", "sum(n_links)"), expected)
    degrees = [
        (degree, group_size)
        for degree in (group_size + 1, 2 * group_size - 1, 3 * group_size - 1)
    ]
    assert_rows(quotient.degrees().groupBy("degree").count(), degrees)
    assert_rows(
        quotient.components().groupBy("component").count(), [("0", 3 * group_size)]
    )


def test_sample_data_edges_match_sql_and_are_compressed(spark):
    data_dir = get_data_dir("sf0.1")
    actual = graph.links_counting_repeats(spark, data_dir)
    assert_matches_sql(actual, data_dir, graph_sql.LINKS_COUNTING_REPEATS)
    n_rows, n_edges = (
        actual.where("level = 'crowd'").selectExpr("count(*)", "sum(n_links)").first()
    )
    assert n_edges > 1000 * n_rows


def test_empty_input(frame):
    assert QuotientGraph.of(frame([], INTERACTIONS_SCHEMA), 2).expanded().isEmpty()
