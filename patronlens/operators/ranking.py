"""Ranking and row numbering that avoid shuffling a whole table, or a skewed group, into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from patronlens.workspace import materialize


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to 1,000, Spark limits each group to ``k`` rows per task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def add_global_index(
    df: DataFrame, split_cols: Sequence[str], index_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Convert ``index_col``, which is consecutive within each split, into a gapless, 0-based global index.

    Splits are identified and ordered by ``split_cols``, and the index restarts for each value of ``by``.
    A split is a partition or file split, so there are far fewer splits than rows. ``df`` must be
    materialized, because a second scan of its source could produce different splits.
    """
    keys = [*by, *split_cols]
    split_stats = df.groupBy(*keys).agg(
        F.min(index_col).alias("_first"), count("*").alias("_length")
    )
    n_preceding = F.sum("_length").over(
        Window.partitionBy(*by).orderBy(*split_cols)
    ) - col("_length")
    offsets = materialize(
        split_stats.select(*keys, (n_preceding - col("_first")).alias("_shift"))
    )
    return (
        df.join(offsets, keys)
        .withColumn(index_col, col(index_col) + col("_shift"))
        .select(*df.columns)
    )


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[str | Column],
    index_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add 0-based row numbers in the total order ``order_by``, restarting for each value of the low-cardinality ``by``.

    Rows are range-partitioned, sorted and numbered within each partition. They are materialized before the
    partition offsets are computed, because range bounds are sampled and could differ on recomputation.
    """
    sorted_df = df.orderBy(*by, *order_by).withColumns(
        {index_col: monotonically_increasing_id(), "_range": spark_partition_id()}
    )
    return add_global_index(materialize(sorted_df), ["_range"], index_col, by).drop(
        "_range"
    )
