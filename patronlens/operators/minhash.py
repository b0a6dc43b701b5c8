"""MinHash signatures (Broder, 1997) and banding for locality-sensitive hashing (LSH)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    floor,
    lit,
    sequence,
    size,
    sort_array,
)

from patronlens.operators.joins import join_aggregate, salted_join, add_column_suffix
from patronlens.operators.numbering import IdMapping
from patronlens.operators.overlap import deduplicate_sets
from patronlens.operators.ranking import add_row_numbers
from patronlens.operators.similarity import (
    ID_PAIR_KEY,
    with_jaccard_similarity,
    similar_pairs,
)
from patronlens.workspace import (
    run_in_parallel,
    materialize,
    materialize_counted,
    repartition_by_keys,
)

# Multipliers a for the 119 hash functions (a * x + 1) mod m, where x is a member index from 0 to m - 1.
_SKIPPED_ODD_NUMBERS = (5, 7, 15, 21, 23, 25, 35, 45, 49, 55, 75, 89)
MULTIPLIERS = (
    *(a for a in range(1, 254, 2) if a not in _SKIPPED_ODD_NUMBERS),
    269,
    279,
    289,
    299,
)
ROWS_PER_BAND = 2

LARGE_BUCKET_THRESHOLD = 200


def build_characteristic_matrix(members: DataFrame) -> tuple[DataFrame, int]:
    """Return the nonzero entries of the set-by-member matrix as ``id`` and ``idx``, and the distinct member count.

    Members are indexed from 0 in sorted order.
    """
    member_indices = add_row_numbers(
        members.select("member").distinct(), ["member"], "idx"
    )
    return (
        members.join(member_indices, "member").select("id", "idx"),
        member_indices.count(),
    )


def minhash(
    matrix: DataFrame, n_members: int, multipliers: Sequence[int] = MULTIPLIERS
) -> DataFrame:
    """Return ``id`` and ``signature``, the minimum hash of the set's member indices for each multiplier.

    Minima are aggregated map-side, so a large set shuffles no more data per task than a small one.
    """
    min_exprs = ", ".join(
        f"min(({a:d} * idx + 1) % {n_members:d})" for a in multipliers
    )
    return matrix.groupBy("id").agg(expr(f"array({min_exprs})").alias("signature"))


def _materialize_by_set(matrix: DataFrame) -> DataFrame:
    """Materialize ``matrix`` partitioned by set id. Otherwise nearly every row would shuffle a partial signature."""
    return materialize(matrix.hint("rebalance", "id"))


def compute_signatures(
    members: DataFrame, multipliers: Sequence[int] = MULTIPLIERS
) -> DataFrame:
    """Compute the :func:`minhash` signature of every set."""
    matrix, n_members = build_characteristic_matrix(members)
    return minhash(_materialize_by_set(matrix), n_members, multipliers)


def _encode_and_minhash(
    members: DataFrame, multipliers: Sequence[int]
) -> tuple[IdMapping, DataFrame, DataFrame]:
    """Return the id mapping, plus the materialized sets of member indices and their signatures, keyed by encoded id."""
    id_mapping, (matrix, n_members) = IdMapping.of(
        members, "id"
    ), build_characteristic_matrix(members)
    matrix = _materialize_by_set(id_mapping.encode(matrix, "id"))
    return (
        id_mapping,
        matrix.toDF("id", "member"),
        materialize(minhash(matrix, n_members, multipliers)),
    )


def _band_indices(signature_col: str, rows: int) -> Column:
    return sequence(lit(0), floor(size(signature_col) / rows).cast("int") - 1, lit(1))


def build_lsh_bands(signatures: DataFrame, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Return one row per ``id`` and ``band``, with ``value_1`` to ``value_<rows>``; an incomplete band is dropped."""
    values = [
        col("signature")[col("band") * rows + i].alias(f"value_{i + 1}")
        for i in range(rows)
    ]
    banded = repartition_by_keys(signatures, "id").withColumn(
        "band", explode(_band_indices("signature", rows))
    )
    return banded.select("id", "band", *values)


def find_shared_buckets(bands: DataFrame) -> DataFrame:
    """Return one row per bucket that contains more than one set, with its sorted ``ids``."""
    buckets = bands.groupBy(*bands.drop("id").columns).agg(
        sort_array(collect_list("id")).alias("ids")
    )
    return buckets.where(size("ids") > 1)


def _find_large_buckets(bands: DataFrame, large_bucket: int) -> tuple[DataFrame, int]:
    """Return the materialized buckets with more than ``large_bucket`` sets, and their count."""
    bucket_sizes = bands.groupBy(*bands.drop("id").columns).count()
    return materialize_counted(
        bucket_sizes.where(col("count") > large_bucket).drop("count")
    )


def _generate_small_bucket_pairs(
    bands: DataFrame, large_buckets: DataFrame
) -> DataFrame:
    """Return one row per pair ``id_1 < id_2`` in each bucket, excluding ``large_buckets``."""
    buckets = find_shared_buckets(
        repartition_by_keys(
            bands.join(large_buckets, large_buckets.columns, "left_anti"),
            *large_buckets.columns,
        )
    )
    exploded = buckets.selectExpr("ids", "posexplode(ids) AS (i, id_1)")
    return exploded.selectExpr("id_1", "explode(slice(ids, i + 2, size(ids))) AS id_2")


def generate_lsh_candidates(
    bands: DataFrame, large_bucket: int = LARGE_BUCKET_THRESHOLD
) -> DataFrame:
    """Return the pairs ``id_1 < id_2`` that match on at least one band, with the number of matches as ``n_bands``.

    Every pair in a bucket is returned; large buckets are spread across tasks with a salted join.
    """
    large_buckets, n_large = _find_large_buckets(bands, large_bucket)
    pairs = _generate_small_bucket_pairs(bands, large_buckets)
    bucket_key = large_buckets.columns
    if n_large:
        large_bucket_rows = materialize(
            bands.join(large_buckets, bucket_key, "left_semi")
        )
        large_bucket_pairs = salted_join(
            add_column_suffix(large_bucket_rows, "_1", bucket_key),
            add_column_suffix(large_bucket_rows, "_2", bucket_key),
            bucket_key,
        )
        pairs = pairs.union(large_bucket_pairs.select(*ID_PAIR_KEY))
    return (
        pairs.where("id_1 < id_2")
        .groupBy(*ID_PAIR_KEY)
        .agg(count("*").cast("int").alias("n_bands"))
    )


def score_lsh_candidates(
    members: DataFrame,
    multipliers: Sequence[int] = MULTIPLIERS,
    rows: int = ROWS_PER_BAND,
) -> DataFrame:
    """Return the pairs from :func:`generate_lsh_candidates` with ``n_shared`` and exact Jaccard ``similarity``."""
    id_mapping, members, signatures = _encode_and_minhash(members, multipliers)
    return id_mapping.decode(
        with_jaccard_similarity(
            generate_lsh_candidates(build_lsh_bands(signatures, rows)), members
        ),
        *ID_PAIR_KEY,
    )


def _with_band_match(pairs: DataFrame, signatures: DataFrame, rows: int) -> DataFrame:
    """Join ``signatures`` to both ids of each pair, and add ``is_found``: whether they match on any band."""

    def band_matches(band: Column) -> Column:
        return F.slice("signature_1", band * rows + 1, rows) == F.slice(
            "signature_2", band * rows + 1, rows
        )

    joined = pairs.join(add_column_suffix(signatures, "_1"), "id_1").join(
        add_column_suffix(signatures, "_2"), "id_2"
    )
    return joined.withColumn(
        "is_found", exists(_band_indices("signature_1", rows), band_matches)
    )


def similar_items(
    members: DataFrame,
    threshold: float = 0.5,
    multipliers: Sequence[int] = MULTIPLIERS,
    rows: int = ROWS_PER_BAND,
    large_bucket: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return the pairs that match on a band and have a Jaccard similarity of at least ``threshold``.

    There are no false positives, but false negatives are possible. Buckets with more than ``large_bucket`` sets are
    not expanded into pairs. Their sets go through the exact similarity search instead, and the resulting pairs are
    checked for a matching band. This does not affect the result.
    """
    id_mapping, members, signatures = _encode_and_minhash(members, multipliers)
    bands = build_lsh_bands(signatures, rows)
    large_buckets, n_large = _find_large_buckets(bands, large_bucket)
    matches = with_jaccard_similarity(
        _generate_small_bucket_pairs(bands, large_buckets).distinct(), members
    ).where(col("similarity") >= threshold)
    if n_large:
        large_bucket_ids = (
            bands.join(large_buckets, large_buckets.columns, "left_semi")
            .select("id")
            .distinct()
        )
        exact_pairs = similar_pairs(
            materialize(join_aggregate(members, large_bucket_ids, "id", "left_semi")),
            threshold,
        )
        matches = matches.union(
            _with_band_match(exact_pairs, signatures, rows)
            .where("is_found")
            .select(*matches.columns)
        ).distinct()
    return id_mapping.decode(matches, *ID_PAIR_KEY)


def compute_recall_by_similarity_bin(
    members: DataFrame,
    threshold: float = 0.5,
    multipliers: Sequence[int] = MULTIPLIERS,
    rows: int = ROWS_PER_BAND,
) -> DataFrame:
    """Compute LSH recall against the exact similar pairs, per similarity bin of width 0.1 (``tenth``).

    Buckets are never expanded into pairs, and pairs within a large group of identical sets are counted, not generated.
    """
    members, duplicates = deduplicate_sets(members)
    group_sizes = duplicates.groupBy(col("originals")[0].alias("id")).agg(
        (count("*") + 1).alias("n")
    )
    true_pairs, signatures = run_in_parallel(
        members.sparkSession,
        lambda: materialize(similar_pairs(members, threshold)),
        lambda: materialize(
            compute_signatures(members, multipliers)
            .join(group_sizes, "id", "left")
            .fillna({"n": 1})
        ),
    )
    # Use integer arithmetic so floating-point error cannot push a similarity such as 7/10 into the bin below.
    similarity_bin = expr("int(10 * n_shared div bigint(round(n_shared / similarity)))")
    return (
        _with_band_match(true_pairs, signatures, rows)
        .select(similarity_bin.alias("tenth"), "is_found", expr("n_1 * n_2 AS n"))
        .union(group_sizes.selectExpr("10", "true", "n * (n - 1) div 2"))
        .groupBy("tenth")
        .agg(F.sum("n").alias("n_pairs"), expr("sum(if(is_found, n, 0)) AS n_found"))
        .withColumn("recall", col("n_found") / col("n_pairs"))
    )
