"""Property-based tests comparing the task-local graph kernels with brute-force implementations."""

import numpy as np
import pytest
from hypothesis import given

from patronlens.operators.graph.kernels import (
    iter_girvan_newman_cuts,
    compute_link_credits,
)
from tests import brute_force
from tests.examples import to_edge_arrays, edge_list_strategy, deterministic_settings


@deterministic_settings
@given(edge_list_strategy)
def test_edge_credits_across_source_batches_sum_to_betweenness(edges):
    ids, src, dst = to_edge_arrays(edges)
    credits = sum(
        compute_link_credits(len(ids), src, dst, sources)
        for sources in np.array_split(np.arange(len(ids)), 3)
    )
    assert dict(zip(edges, credits / 2, strict=True)) == pytest.approx(
        brute_force.betweenness(edges)
    )


@deterministic_settings
@given(edge_list_strategy)
def test_edge_removal_order_matches_exact_arithmetic(edges):
    ids, src, dst = to_edge_arrays(edges)
    actual = [
        (
            edges[edge_index],
            pytest.approx(score),
            {
                vertex: ids[label]
                for vertex, label in zip(ids, component_labels, strict=True)
            },
        )
        for edge_index, score, component_labels in iter_girvan_newman_cuts(
            len(ids), src, dst
        )
    ]
    assert actual == list(brute_force.cuts(edges, len(edges)))
