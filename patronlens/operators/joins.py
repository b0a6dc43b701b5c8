"""Join helpers that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from patronlens.workspace import materialize, materialize_counted, repartition_by_keys

# Target number of left rows per key that one task handles in a many-to-many join.
ROWS_PER_SALT = 500
# A list of up to this many values is cheap enough to scan for every pair.
LONG_LIST_THRESHOLD = 500


def add_column_suffix(
    df: DataFrame, suffix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Append ``suffix`` to every column name not in ``exclude``, to prepare one side of a self-join."""
    return df.toDF(
        *[name if name in exclude else f"{name}{suffix}" for name in df.columns]
    )


def symmetrize_pairs(pairs: DataFrame, *column_pairs: tuple[str, str]) -> DataFrame:
    """Emit each row twice: once unchanged, and once with the values of each pair in ``column_pairs`` swapped."""
    swap_map = {
        name: other for pair in column_pairs for name, other in (pair, pair[::-1])
    }
    swapped = struct(*[col(other).alias(name) for name, other in swap_map.items()])
    return pairs.select(
        inline(array(struct(*swap_map), swapped)), *pairs.drop(*swap_map).columns
    )


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join an aggregate to detail rows on the aggregate's grouping keys.

    Adaptive query execution (AQE) only splits a skewed partition when both join inputs are plain shuffles,
    and an aggregate would reuse the shuffle that built it. Repartitioning it first enables the split, and
    lets Spark measure the aggregate before choosing a broadcast join.
    """
    keys = [keys] if isinstance(keys, str) else keys
    return df.join(agg_df.repartition(xxhash64(*keys)), keys, how)


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join on several string keys, with their hash as the leading join key so the sort rarely compares strings."""
    df, lookup_df = (
        side.withColumn("_hash", xxhash64(*keys)) for side in (df, lookup_df)
    )
    return df.join(lookup_df, ["_hash", *keys], how).drop("_hash")


def with_group_size(df: DataFrame, keys: list[str], output_col: str) -> DataFrame:
    """Add ``output_col`` with the number of rows that share each row's ``keys``."""
    return join_aggregate(df, df.groupBy(*keys).agg(count("*").alias(output_col)), keys)


def expanding_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Run a high-fan-out inner join across all shuffle partitions."""
    return (
        repartition_by_keys(left, *keys)
        .hint("merge")
        .join(repartition_by_keys(right, *keys), keys)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run an :func:`expanding_join`, salting hot keys to spread their output across tasks.

    A hot key's left rows are hashed into a number of salts proportional to their count, and its right rows
    are replicated to each salt. Rows of other keys are not replicated.
    """
    salt_counts = left.groupBy(*keys).agg(
        ceil(count("*") / rows_per_salt).alias("_n_salts")
    )
    # Hot keys are few. Materializing them lets Spark broadcast them, so each side is shuffled only once.
    salt_counts, n_hot_keys = materialize_counted(
        salt_counts.where(col("_n_salts") > 1)
    )
    if not n_hot_keys:
        return expanding_join(left, right, keys)
    n_salts = coalesce("_n_salts", lit(1))
    salted_left = left.join(salt_counts, keys, "left").select(
        *left.columns, pmod(xxhash64(*left.columns), n_salts).alias("_salt")
    )
    replicated_right = right.join(salt_counts, keys, "left").select(
        *right.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt")
    )
    return expanding_join(salted_left, replicated_right, [*keys, "_salt"]).drop("_salt")


def join_shared_values(
    pairs: DataFrame,
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    value_col: str,
    long_list_threshold: int = LONG_LIST_THRESHOLD,
) -> DataFrame:
    """For each pair, return the ``value_col`` values found in both ``left`` for one key and ``right`` for the other.

    Equivalent to a three-way join. Each pair scans its left list of values and looks them up on the right, unless
    the left list is long and the right one is shorter. This avoids scanning a hot key's list once per pair.
    """

    def count_by_key(df: DataFrame, key: str, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(count("*").alias(output_col))

    def scan_and_look_up(
        pair_df: DataFrame,
        scan_df: DataFrame,
        scan_key: str,
        lookup_df: DataFrame,
        lookup_key: str,
    ) -> DataFrame:
        pair_values = repartition_by_keys(
            pair_df.select(*pairs.columns), left_key, right_key
        ).join(scan_df, scan_key)
        return look_up(pair_values, lookup_df, [lookup_key, value_col])

    hot_keys, n_hot_keys = materialize_counted(
        count_by_key(left, left_key, "_n_left").where(
            col("_n_left") > long_list_threshold
        )
    )
    if not n_hot_keys:
        return scan_and_look_up(pairs, left, left_key, right, right_key)
    pair_sizes = join_aggregate(
        pairs.join(hot_keys, left_key, "left"),
        count_by_key(right, right_key, "_n_right"),
        right_key,
    )
    pair_sizes = materialize(pair_sizes)
    swap_sides = zeroifnull("_n_left") > col("_n_right")
    hot_left = left.join(hot_keys, left_key, "left_semi")
    return scan_and_look_up(
        pair_sizes.where(~swap_sides), left, left_key, right, right_key
    ).unionByName(
        scan_and_look_up(
            pair_sizes.where(swap_sides), right, right_key, hot_left, left_key
        )
    )
