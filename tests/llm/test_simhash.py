"""Tests for SimHash fingerprints and pigeonring similarity search."""

import itertools
import random

import pytest

from patronlens.llm import queries
from patronlens.llm.pigeonring import build_ring_chains, find_spanning_edges
from patronlens.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm import brute_force
from tests.llm.examples import EDGE_CASE_DOCUMENTS
from tests.support import assert_rows, get_data_dir, rows_of


def test_query_matches_brute_force(spark):
    data_dir = get_data_dir("sf0.01")
    rows = rows_of(
        queries.read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", *rest)
        for doc_id, fingerprint, *rest in brute_force.near_copies(rows)
    ]
    assert_rows(queries.simhash_dedup(spark, data_dir), expected)


def test_deduplicates_edge_case_rows(odd_documents):
    expected = brute_force.near_copies(EDGE_CASE_DOCUMENTS)
    expected_signed = [
        (doc_id, (fingerprint + 2**63) % 2**64 - 2**63, *rest)
        for doc_id, fingerprint, *rest in expected
    ]
    assert_rows(find_near_duplicates(odd_documents), expected_signed)

    deduplicated_df = drop_near_duplicates(odd_documents)
    rows = rows_of(deduplicated_df)
    canonical_ids = {
        fingerprint: canonical_id for _, fingerprint, canonical_id, _ in expected
    }
    assert deduplicated_df.dtypes == odd_documents.dtypes and set(rows) <= set(
        rows_of(odd_documents)
    )
    assert (
        len(rows) == len(canonical_ids)
        and {brute_force.fingerprint(row[1]): row[0] for row in rows} == canonical_ids
    )


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicates(no_documents).isEmpty()


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
@pytest.mark.parametrize("equal", [0, 0xFFFF_0F0F_FF00_FFFF])
def test_at_least_one_chain_satisfies_its_distance_thresholds(equal, distance):
    chains = build_ring_chains(equal, distance)
    free_bits = [1 << bit for bit in range(64) if not equal >> bit & 1]
    for diff_mask in map(sum, itertools.combinations(free_bits, distance)):
        assert any(
            not diff_mask & key_mask
            and all(
                (diff_mask & mask).bit_count() <= threshold
                for mask, threshold in zip(masks, thresholds, strict=True)
            )
            for key_mask, masks, thresholds in chains
        )


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(2, 512), (2, 40), (3, 300), (1, 100)]
)
def test_skewed_buckets_preserve_connected_components(frame, distance, bucket_size):
    rng = random.Random(distance)
    fingerprints = set()
    for cluster_size in (600, 30, 30):
        centre, flippable_bits = rng.getrandbits(64), [
            1 << bit for bit in [63, *rng.sample(range(63), 19)]
        ]
        fingerprints |= {
            (centre ^ sum(rng.sample(flippable_bits, rng.randint(0, 6)))) - 2**63
            for _ in range(cluster_size)
        }
    edges = rows_of(
        find_spanning_edges(
            frame(zip(fingerprints), "fingerprint bigint"), distance, bucket_size
        )
    )
    assert brute_force.components(
        fingerprints, edges
    ) == brute_force.cluster_fingerprints(fingerprints, distance)
