"""Tests comparing hub label lookups with all-pairs shortest paths on synthetic graphs."""

from itertools import pairwise, product

import pytest

from patronlens.operators.graph.components import Networks
from patronlens.operators.graph.hub_labels import build_hub_labels, look_up_paths
from patronlens.operators.graph.links import build_cooccurrence_graph
from patronlens.operators.graph.paths import shortest_paths
from patronlens.sources.tables import read_table
from patronlens.workspace import materialize, materialize_counted
from tests import brute_force
from tests.examples import EDGES_SCHEMA, MULTI_COMPONENT_EDGES
from tests.support import assert_rows, get_data_dir, rows_of

PAIRS_SCHEMA = "source_id string, target_id string"


@pytest.mark.parametrize("task_links", [1000, 4], ids=["in tasks", "by joins"])
def test_path_lookup_matches_brute_force_for_all_pairs(frame, task_links):
    labels = materialize(
        build_hub_labels(
            Networks.of(frame(MULTI_COMPONENT_EDGES, EDGES_SCHEMA), task_links)
        )
    )
    query_pairs = [
        *product({*brute_force.ends(MULTI_COMPONENT_EDGES), "unknown", None}, repeat=2),
        ("A", "G"),
    ]
    expected = [
        (paths[0][0], paths[0][-1], len(paths[0]) - 1, len(paths))
        for paths in brute_force.all_shortest_paths(MULTI_COMPONENT_EDGES)
    ]
    assert_rows(look_up_paths(labels, frame(query_pairs, PAIRS_SCHEMA)), expected)


def test_index_covers_all_pairs_with_under_an_eighth_of_the_rows(spark):
    graph = Networks.of(
        build_cooccurrence_graph(
            read_table(spark, get_data_dir("sf0.01"), "coreviews"), 4
        )
    )
    (labels, n_labels), (paths, n_pairs) = map(
        materialize_counted, (build_hub_labels(graph), shortest_paths(graph))
    )
    assert n_labels < n_pairs / 8
    assert_rows(look_up_paths(labels, paths), rows_of(paths))


def test_long_chains_have_compact_labels_and_exact_path_counts(frame):
    diamond_edges = [
        (f"hub{i + step:02}", f"way{i}-{j}")
        for i in range(39)
        for j in range(3)
        for step in (0, 1)
    ]
    chain_edges = list(pairwise(f"v{i:03}" for i in range(500)))
    labels, n_labels = materialize_counted(
        build_hub_labels(Networks.of(frame(diamond_edges + chain_edges, EDGES_SCHEMA)))
    )
    assert n_labels < 20 * (500 + 157)
    expected = [("hub00", "hub39", 78, 3**39), ("v499", "v000", 499, 1)]
    assert_rows(
        look_up_paths(labels, frame([row[:2] for row in expected], PAIRS_SCHEMA)),
        expected,
    )


def test_empty_graph_returns_no_paths(frame):
    labels = materialize(build_hub_labels(Networks.of(frame([], EDGES_SCHEMA))))
    assert look_up_paths(labels, frame([("a", "a")], PAIRS_SCHEMA)).isEmpty()
