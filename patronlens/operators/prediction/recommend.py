"""Top-k recommendations from a factor model, without scoring the full user-business cross join.

A user's ranking depends only on the direction of their factor vector. Users with similar directions are bucketed
into a grid cell, within which each business's score has tight lower and upper bounds. A business whose upper bound
is below the lower bounds of ``depth`` others cannot be in the top ``depth`` of any user in the cell and is pruned,
so users are scored only against the remaining shortlist. Users who have already rated too many of their top
``depth`` are retried with a larger depth. The result is exact at any model rank; pruning works best at low ranks.
"""

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    desc,
    lit,
    rint,
    shiftrightunsigned,
    transform,
    try_divide,
    when,
    xxhash64,
)

from patronlens.functions.numeric import dot
from patronlens.operators.interactions import PAIR_KEY, get_distinct_pairs
from patronlens.operators.joins import join_aggregate
from patronlens.operators.prediction.factors import FactorModel
from patronlens.operators.ranking import top_k_per_group
from patronlens.workspace import materialize, materialize_counted, repartition_by_keys

# Cells are collected to the driver and sent to every task, so the grid is coarsened until it fits this limit.
MAX_CELLS = 1_024
_MAX_GRID_RESOLUTION = 128
# Number of cells scored at a time against a batch of businesses. This bounds memory use per task.
_CELLS_PER_BATCH = 16
# Maximum depth ranked per user. Up to this limit, Spark truncates each group before the shuffle.
MAX_RANKED_DEPTH = 1_000
_ROUNDING_MARGIN = 1e-9
# Sentinel cell for users with a zero vector, for whom all businesses have the same score.
_ZERO_VECTOR_CELL = -1


def _matrix(vectors: pa.Array | pa.ChunkedArray, rank: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(-1, rank)


def _assign_grid_cells(users: DataFrame, rank: int) -> tuple[DataFrame, pa.Table]:
    """Return the users with a ``cell`` column, and the bounding box (``low``, ``high``) of each cell's directions."""
    max_abs_factor = array_max(transform("user_factors", lambda factor: F.abs(factor)))
    direction = [
        try_divide(col("user_factors")[i], max_abs_factor) for i in range(rank)
    ]
    resolution = _MAX_GRID_RESOLUTION
    while True:
        grid_hash = xxhash64(
            *[rint(component * resolution).cast("int") for component in direction]
        )
        cell = when(max_abs_factor > 0, shiftrightunsigned(grid_hash, 1)).otherwise(
            _ZERO_VECTOR_CELL
        )
        users_with_cell = users.withColumn("cell", cell)
        cell_bounds = (
            users_with_cell.where(col("cell") != _ZERO_VECTOR_CELL)
            .groupBy("cell")
            .agg(
                array(*map(F.min, direction)).alias("low"),
                array(*map(F.max, direction)).alias("high"),
            )
        )
        cells = cell_bounds.limit(MAX_CELLS + 1).toArrow()
        if len(cells) <= MAX_CELLS:
            return users_with_cell, cells
        resolution //= 2


def _make_candidate_filter(cells: pa.Table, rank: int, depth: int) -> Callable:
    """Return a ``mapInArrow`` function that emits each cell's candidate businesses with their score bounds."""
    cell_ids = cells["cell"].to_numpy()
    low = _matrix(cells["low"], rank)
    high = _matrix(cells["high"], rank)
    centres = (low + high) / 2
    half_widths = (high - low) / 2 + _ROUNDING_MARGIN
    cell_slices = [
        slice(start, start + _CELLS_PER_BATCH)
        for start in range(0, len(cell_ids), _CELLS_PER_BATCH)
    ]

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        top_lower_bounds = [
            np.empty((len(cell_ids[cell_slice]), 0)) for cell_slice in cell_slices
        ]
        for batch in batches:
            factors = (
                np.asarray(batch["business_factors"].flatten()).reshape(-1, rank).T
            )
            for i, cell_slice in enumerate(cell_slices):
                midpoint = centres[cell_slice] @ factors
                margin = half_widths[cell_slice] @ np.abs(factors)
                lower = midpoint - margin
                upper = midpoint + margin
                cutoff = -np.inf
                if len(batch) >= depth or top_lower_bounds[i].size:
                    top_lower_bounds[i] = np.partition(
                        np.hstack([top_lower_bounds[i], lower]), -depth
                    )[:, -depth:].copy()
                    cutoff = top_lower_bounds[i][:, :1]
                indices = np.nonzero(upper >= cutoff)
                bounds = {
                    "cell": cell_ids[cell_slice][indices[0]],
                    "at_least": lower[indices],
                    "at_most": upper[indices],
                }
                yield pa.record_batch(
                    {name: batch[name].take(indices[1]) for name in batch.column_names}
                    | bounds
                )

    return filter_candidates


def _build_cell_shortlists(
    businesses: DataFrame, cells: pa.Table, rank: int, depth: int
) -> DataFrame:
    """Return, per ``cell``, the businesses that could rank in the top ``depth`` for any of its users."""
    # Businesses with identical vectors tie for every user, so only the ``depth`` smallest ids per vector are needed.
    candidates = top_k_per_group(
        businesses, ["business_factors"], ["business_id"], depth
    ).drop("place")
    schema = "business_id string, business_factors array<double>, cell bigint, at_least double, at_most double"
    score_bounds = materialize(
        candidates.mapInArrow(_make_candidate_filter(cells, rank, depth), schema)
    )
    cutoffs = (
        top_k_per_group(score_bounds, ["cell"], [desc("at_least")], depth)
        .groupBy("cell")
        .agg(F.min("at_least").alias("bar"))
    )
    shortlists = (
        join_aggregate(score_bounds, cutoffs, "cell")
        .where("at_most >= bar")
        .select(*businesses.columns, "cell")
    )
    zero_vector_shortlist = (
        businesses.orderBy("business_id")
        .limit(depth)
        .withColumn("cell", lit(_ZERO_VECTOR_CELL))
    )
    return materialize(shortlists.unionByName(zero_vector_shortlist))


def recommend_top_k(model: FactorModel, rated: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` businesses not in ``rated``: ``user_id``, ``place``, ``business_id``, ``score``."""
    businesses, n_businesses = materialize_counted(model.vectors("business"))
    rated = get_distinct_pairs(rated)
    order_by = [desc("score"), "business_id"]
    pending_users = model.vectors("user")
    depth = 3 * k
    results = []
    while True:
        eligible_users = pending_users
        if MAX_RANKED_DEPTH < depth < n_businesses:
            # Defer users with more than ``depth - k`` ratings. For the rest, the top ``k`` unrated businesses are
            # guaranteed to be within the top ``depth``, so no ranking is needed to verify it.
            deferred_users = (
                rated.groupBy("user_id").count().where(col("count") + k > depth)
            )
            eligible_users = pending_users.join(deferred_users, "user_id", "left_anti")
        users_with_cell, cells = _assign_grid_cells(eligible_users, model.rank)
        scored = (
            repartition_by_keys(users_with_cell, "user_id")
            .join(_build_cell_shortlists(businesses, cells, model.rank, depth), "cell")
            .select(
                *PAIR_KEY,
                dot("user_factors", "business_factors", model.rank).alias("score"),
            )
        )
        candidates = (
            top_k_per_group(scored, ["user_id"], order_by, depth)
            if depth <= MAX_RANKED_DEPTH
            else scored
        )
        top_k = materialize(
            top_k_per_group(
                candidates.join(rated, PAIR_KEY, "left_anti"), ["user_id"], order_by, k
            )
        )
        if depth >= n_businesses:
            results.append(top_k)
            break
        pending_users, n_pending = materialize_counted(
            pending_users.join(top_k.where(col("place") == k), "user_id", "left_anti")
        )
        results.append(top_k.join(pending_users, "user_id", "left_anti"))
        if not n_pending:
            break
        depth *= 8
    return reduce(DataFrame.unionByName, results).select(
        "user_id", "place", "business_id", "score"
    )
