"""Exact Hamming-distance self-join of 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of l consecutive segments has at most l * d / m differing bits. The shortest chains
have a budget of zero and form the bucket key; longer chains prune candidate pairs before the full distance check.
"""

import functools
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    create_map,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)

from patronlens.llm.arrays import lengths_to_offsets, iter_batch_slices
from patronlens.operators.graph.kernels import label_components
from patronlens.workspace import materialize, materialize_with_metric

# Maximum number of fingerprints compared pairwise. Larger buckets are split recursively with a new ring.
BUCKET_SIZE = 512
_COMPARISON_BATCH_SIZE = 10_000


class Chain(NamedTuple):
    """The filters for one starting segment of a ring.

    ``equal`` masks the bits that must match. ``bits`` and ``budgets`` hold the masks and maximum distances of the
    longer chains.
    """

    equal: int
    bits: list[int]
    budgets: list[int]


def build_ring_chains(equal_mask: int, max_distance: int) -> list[Chain]:
    """Build one chain per starting segment of a ring over the bits outside ``equal_mask``."""
    n_segments = 2 * max_distance + 1
    free_bits = [1 << bit for bit in range(64) if not equal_mask >> bit & 1]
    segments = [
        sum(
            free_bits[
                len(free_bits)
                * i
                // n_segments : len(free_bits)
                * (i + 1)
                // n_segments
            ]
        )
        for i in range(n_segments)
    ]
    budgets = [
        length * max_distance // n_segments for length in range(1, n_segments + 1)
    ]
    n_equal = budgets.count(0)
    prefix_masks = (
        list(itertools.accumulate(segments[start:] + segments[:start]))
        for start in range(n_segments)
    )
    return [
        Chain(equal_mask | masks[n_equal - 1], masks[n_equal:-1], budgets[n_equal:-1])
        for masks in prefix_masks
    ]


def _buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> tuple[DataFrame, list[Chain]]:
    """Return candidate buckets of up to ``bucket_size`` ``members``, and the list their ``chain`` column indexes."""
    chains, levels = [Chain(0, [], [])], []
    pending = fingerprints.select("fingerprint", lit(0).alias("parent"))
    parents = [0]
    while parents:
        children = {}
        for parent in sorted(parents):
            first_child = len(chains)
            chains += build_ring_chains(chains[parent].equal, max_distance)
            children[parent] = sequence(lit(first_child), lit(len(chains) - 1))
        children_by_parent = create_map(
            *(lit(part) for entry in children.items() for part in entry)
        )
        equal_masks = lit(
            np.array([chain.equal for chain in chains], np.uint64).view(np.int64)
        )
        bucketed = pending.select(
            "fingerprint", explode(children_by_parent[col("parent")]).alias("chain")
        )
        bucketed = bucketed.withColumn(
            "key", col("fingerprint").bitwiseAND(equal_masks[col("chain")])
        )
        sizes = bucketed.groupBy("chain", "key").count()
        oversized, parents = materialize_with_metric(
            sizes.where(col("count") > bucket_size), collect_set("chain")
        )
        levels.append(
            bucketed.join(oversized, ["chain", "key"], "left_anti")
            if parents
            else bucketed
        )
        if parents:
            pending = bucketed.join(oversized, ["chain", "key"], "left_semi")
            pending = materialize(
                pending.select("fingerprint", col("chain").alias("parent"))
            )
    # Grouping by a struct forces a separate shuffle, which lets the joins above split skewed keys.
    buckets = functools.reduce(DataFrame.unionByName, levels).groupBy(
        struct("chain", "key").alias("bucket")
    )
    # Sort the members so that the edges are deterministic across task retries.
    buckets = buckets.agg(
        sort_array(collect_list("fingerprint")).alias("members")
    ).where(size("members") > 1)
    return (
        buckets.select((col("bucket.chain") - 1).alias("chain"), "members"),
        chains[1:],
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``src``, ``dst`` edges with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` must be materialized, with distinct values in the ``fingerprint`` column. Each bucket emits at
    most one edge per member, so the edge count stays proportional to the input however many pairs match.
    """
    if bucket_size < 4**max_distance:
        raise ValueError(
            f"A distance of {max_distance} needs a bucket size of at least {4**max_distance}"
        )
    buckets, chains = _buckets(fingerprints, max_distance, bucket_size)
    chain_masks = np.array([chain.bits for chain in chains], np.uint64).T
    budgets = chains[0].budgets

    def find_batch_edges(batch: pa.RecordBatch) -> pa.RecordBatch:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        chain_ids = np.repeat(batch["chain"].to_numpy(), sizes)
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        left, matches = np.arange(len(members)), []
        for step in range(1, sizes.max()):
            left = left[left + step < bucket_end[left]]
            candidates = left
            diff_bits = (members[left] ^ members[left + step]).view(np.uint64)
            for masks, budget in zip(chain_masks, budgets, strict=True):
                within_budget = (
                    np.bitwise_count(diff_bits & masks[chain_ids[candidates]]) <= budget
                )
                candidates = candidates[within_budget]
                diff_bits = diff_bits[within_budget]
            candidates = candidates[np.bitwise_count(diff_bits) <= max_distance]
            matches.append(np.stack([candidates, candidates + step]))
        roots = members[label_components(len(members), *np.hstack(matches))]
        edges = pa.record_batch(
            {"src": np.minimum(members, roots), "dst": np.maximum(members, roots)}
        )
        return edges.filter(members != roots)

    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(
                lengths_to_offsets(batch["members"].value_lengths().to_numpy()),
                _COMPARISON_BATCH_SIZE,
            ):
                yield find_batch_edges(batch[batch_slice])

    return buckets.mapInArrow(find_partition_edges, "src bigint, dst bigint").distinct()
