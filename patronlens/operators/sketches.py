"""Approximate review statistics computed from fixed-size, mergeable sketches."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    length,
    percentile_approx,
    when,
    xxhash64,
)

from patronlens.operators.interactions import ID_KINDS, PAIR_KEY, drop_null_ids
from patronlens.operators.reviews import join_business_state, get_top_keys

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14


def _distinct_sketch(col_name: str) -> Column:
    # Hash the ids first: HLL sketches ignore the empty string, which is a valid id.
    return hll_sketch_agg(when(isnotnull(col_name), xxhash64(col_name)), _REGISTER_BITS)


def estimate_profile(reviews: DataFrame) -> DataFrame:
    """Profile the reviews in a single pass and return one row.

    The row count and maximum text length are exact; distinct id counts and length quantiles are approximate.
    """
    quantiles = percentile_approx("length", [0.5, 0.99], 2_000)
    return reviews.withColumn("length", length("text").cast("bigint")).agg(
        count("*").alias("n_reviews"),
        F.max("length").alias("n_characters"),
        *[
            hll_sketch_estimate(_distinct_sketch(f"{kind}_id")).alias(f"n_{kind}")
            for kind in ID_KINDS
        ],
        quantiles[0].alias("median_characters"),
        quantiles[1].alias("p99_characters"),
    )


def estimate_top_keys(
    reviews: DataFrame, k: int = 20, capacity: int = 20_000
) -> DataFrame:
    """Estimate the ``k`` most frequent ids of each kind, using at most ``capacity`` counters per kind and task.

    Each task builds a Misra-Gries summary, and the summaries are merged by summing counts (Agarwal et al., 2012).
    For N reviews, ``est_reviews`` underestimates the true count by at most N / ``capacity``.
    """
    if k > capacity:
        raise ValueError("capacity must be at least k")

    def update_summary(summary: pa.Table, ids: pa.Array) -> pa.Table:
        counts = pa.table(
            ids.drop_null().value_counts().flatten(), schema=summary.schema
        )
        merged = (
            pa.concat_tables([summary, counts])
            .group_by("id", use_threads=False)
            .aggregate([("n", "sum")])
        )
        merged = merged.select(["id", "n_sum"]).rename_columns(["id", "n"])
        if len(merged) <= capacity:
            return merged
        merged = merged.sort_by([("n", "descending"), ("id", "ascending")])
        return merged.set_column(
            1, "n", pc.subtract(merged["n"], merged["n"][capacity])
        ).slice(0, capacity)

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = dict.fromkeys(
            ID_KINDS, pa.schema({"id": pa.string(), "n": pa.int64()}).empty_table()
        )
        for batch in batches:
            summaries = {
                kind: update_summary(summary, batch[f"{kind}_id"])
                for kind, summary in summaries.items()
            }
        for kind, summary in summaries.items():
            yield from summary.append_column(
                "id_kind", pa.repeat(kind, len(summary))
            ).to_batches()

    estimates = (
        reviews.select(*PAIR_KEY)
        .mapInArrow(summarise_partition, "id string, n bigint, id_kind string")
        .groupBy("id_kind", "id")
        .agg(F.sum("n").alias("est_reviews"))
    )
    return get_top_keys(estimates, k, "est_reviews").select(
        "id_kind", "place", "id", "est_reviews"
    )


def build_reach_sketches(
    reviews: DataFrame, businesses: DataFrame, batch_col: Column
) -> DataFrame:
    """Build an HLL ``sketch`` of the distinct users for each ``state`` and value of ``batch_col``."""
    return (
        join_business_state(drop_null_ids(reviews), businesses)
        .groupBy("state", batch_col.alias("batch"))
        .agg(_distinct_sketch("user_id").alias("sketch"))
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge sketches from :func:`build_reach_sketches` into ``est_users`` per state. The sketches may overlap."""
    return sketches.groupBy("state").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("est_users")
    )
