"""Exact Jaccard similarity between sets, without comparing all pairs.

Sets are ``members`` in long form, as :func:`~patronlens.operators.interactions.member_sets` gives them.
Only sets of a checked size are ever gathered into one row.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    when,
    xxhash64,
    zeroifnull,
)

from patronlens.operators.graph.components import connected_components
from patronlens.operators.graph.links import LINK_KEY
from patronlens.operators.joins import (
    symmetrize_pairs,
    join_aggregate,
    join_shared_values,
    look_up,
    salted_join,
    add_column_suffix,
)
from patronlens.operators.numbering import IdMapping
from patronlens.operators.overlap import flag_ids, deduplicate_sets
from patronlens.operators.ranking import top_k_per_group
from patronlens.operators.tiles import Tiling
from patronlens.workspace import (
    materialize,
    materialize_with_metric,
    repartition_by_keys,
)

ID_PAIR_KEY = ["id_1", "id_2"]

# The members of a larger set are ranked in slabs, so that many tasks share the work.
LARGE_SET_THRESHOLD = 50_000
_BUCKETS_PER_FREQUENCY = 256
# Two sets of up to this many members are compared as arrays.
SMALL_SET_THRESHOLD = 1_000

_PARITY_COLUMNS = [f"parity{i}" for i in range(4)]

# Filters on products of doubles err towards keeping a pair; the last comparison is exact.
_EPSILON = 1e-6


def compute_set_sizes(members: DataFrame) -> DataFrame:
    """``id`` and ``size`` of each set."""
    return members.groupBy("id").agg(count("*").alias("size"))


def _jaccard_expr() -> Column:
    return (col("n_shared") / (col("size_1") + col("size_2") - col("n_shared"))).alias(
        "similarity"
    )


def _with_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    sized = pairs.join(add_column_suffix(sizes, "_1"), "id_1").join(
        add_column_suffix(sizes, "_2"), "id_2"
    )
    return sized.select(*pairs.columns, "size_1", "size_2")


def _count_shared_by_lookup(sized_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_shared`` and ``similarity`` by looking the smaller set's members up in the larger."""
    probes = (
        repartition_by_keys(sized_pairs, *ID_PAIR_KEY)
        .selectExpr(
            "*",
            "if(size_1 <= size_2, id_1, id_2) AS smaller",
            "if(size_1 <= size_2, id_2, id_1) AS larger",
        )
        .join(members.selectExpr("id AS smaller", "member"), "smaller")
    )
    return (
        look_up(
            probes,
            members.selectExpr("id AS larger", "member", "true AS in_both"),
            ["larger", "member"],
            "left",
        )
        .groupBy(*sized_pairs.columns)
        .agg(count("in_both").alias("n_shared"))
        .select("*", _jaccard_expr())
        .drop("size_1", "size_2")
    )


def _count_shared(sized_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_shared`` and ``similarity``. Of two small sets, the smaller travels to the other in one row."""
    larger_size = greatest("size_1", "size_2")
    in_order = col("size_1") <= col("size_2")
    sized_pairs, largest = materialize_with_metric(sized_pairs, F.max(larger_size))
    ends = {"smaller": ID_PAIR_KEY, "larger": ID_PAIR_KEY[::-1]}
    small = sized_pairs.where(larger_size <= SMALL_SET_THRESHOLD)
    needed = members.join(
        small.select(explode(array(*ID_PAIR_KEY)).alias("id")).distinct(),
        "id",
        "left_semi",
    )
    gathered = materialize(
        needed.groupBy("id").agg(collect_list("member").alias("members"))
    )
    for end, (first, second) in ends.items():
        small = small.withColumn(end, when(in_order, col(first)).otherwise(col(second)))
        small = small.join(gathered.toDF(end, f"{end}_set"), end).drop(end)
    small = small.withColumn(
        "n_shared", F.size(array_intersect("larger_set", "smaller_set")).cast("bigint")
    )
    counted = small.select(
        *sized_pairs.drop("size_1", "size_2").columns, "n_shared", _jaccard_expr()
    )
    if largest <= SMALL_SET_THRESHOLD:
        return counted
    large = sized_pairs.where(larger_size > SMALL_SET_THRESHOLD)
    ids = materialize(large.select(explode(array(*ID_PAIR_KEY)).alias("id")).distinct())
    return counted.unionByName(
        _count_shared_by_lookup(large, members.join(ids, "id", "left_semi"))
    )


def with_jaccard_similarity(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Add ``n_shared`` and the exact ``similarity`` to distinct ``pairs`` of ``id_1`` and ``id_2``."""
    return _count_shared(
        _with_sizes(pairs, materialize(compute_set_sizes(members))), members
    )


def _compute_parity_sketches(members: DataFrame) -> DataFrame:
    """Each set's ``size`` and parity words, in which every member flips one bit.

    Shared members cancel out, so two sets differ in at least as many members as their words differ in bits
    (the bitmap filter of Sandes, Teodoro and Melo, 2020).
    """
    words = [
        f"bit_xor(if(bit div 64 = {i}, shiftleft(1L, bit), 0L)) AS {name}"
        for i, name in enumerate(_PARITY_COLUMNS)
    ]
    return (
        members.withColumn(
            "bit", pmod(F.hash("member"), lit(64 * len(_PARITY_COLUMNS)))
        )
        .groupBy("id")
        .agg(count("*").alias("size"), *map(expr, words))
    )


def _order_members_by_frequency(members: DataFrame, large_set: int) -> DataFrame:
    """Add the set's outline and ``n_left``: its members from this one on, with rare members first."""
    outlines, largest = materialize_with_metric(
        _compute_parity_sketches(members), F.max("size")
    )
    bucket = pmod(xxhash64("member"), lit(_BUCKETS_PER_FREQUENCY))
    popularity = members.groupBy("member").agg(count("*").alias("n_sets"))
    # The join on ``id`` comes first. Otherwise the window would reuse its shuffle, with all slabs in one task.
    graded = (
        join_aggregate(members.join(outlines, "id"), popularity, "member")
        .withColumn("grade", col("n_sets") * _BUCKETS_PER_FREQUENCY + bucket)
        .withColumn("slab", when(col("size") > large_set, col("grade")).otherwise(0))
    )
    n_before = (
        row_number().over(Window.partitionBy("id", "slab").orderBy("grade", "member"))
        - 1
    )
    if largest > large_set:
        slabs = graded.where(col("size") > large_set).groupBy("id", "slab").count()
        in_earlier_slabs = F.sum("count").over(
            Window.partitionBy("id").orderBy("slab")
        ) - col("count")
        offsets = slabs.select("id", "slab", in_earlier_slabs.alias("offset"))
        graded = join_aggregate(graded, offsets, ["id", "slab"], "left")
        n_before += zeroifnull("offset")
    return graded.select(
        "member", *outlines.columns, (col("size") - n_before).alias("n_left")
    )


def similar_pairs(
    members: DataFrame,
    threshold: float = 0.5,
    involving: DataFrame | None = None,
    large_set: int = LARGE_SET_THRESHOLD,
) -> DataFrame:
    """Every pair ``id_1 < id_2`` with a ``similarity`` of at least ``threshold``, and its ``n_shared``.

    Similar sets must share one of their rarest members, early enough for the rest to make up the
    overlap (the prefix and position filters of Xiao et al., 2008). Only those members are joined on.
    The most popular member comes last in every set and pairs only sets that are similar by it alone.

    ``involving`` limits the result to pairs with one of its distinct ``id`` values.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    # Two sets are similar enough when they share this part of the sum of their sizes.
    share = threshold / (1 + threshold)
    prefixes = _order_members_by_frequency(members, large_set).where(
        col("n_left") + _EPSILON >= threshold * col("size")
    )
    if involving is not None:
        prefixes = flag_ids(prefixes, involving, "wanted")
    prefixes = materialize(prefixes)
    as_smaller = prefixes.where(col("n_left") + _EPSILON >= 2 * share * col("size"))
    both_sizes = col("size_1") + col("size_2")
    differing = expr(
        " + ".join(f"bit_count({name}_1 ^ {name}_2)" for name in _PARITY_COLUMNS)
    )
    sides = [(as_smaller, prefixes)]
    if involving is not None:
        sides = [
            (as_smaller.where("wanted"), prefixes),
            (as_smaller.where("NOT wanted"), prefixes.where("wanted")),
        ]
    met = [
        salted_join(
            add_column_suffix(a, "_1", ["member"]),
            add_column_suffix(b, "_2", ["member"]),
            ["member"],
        )
        for a, b in sides
    ]
    candidates = (
        reduce(DataFrame.union, met)
        .where("size_1 < size_2 OR size_1 = size_2 AND id_1 < id_2")
        .where(
            least("n_left_1", "n_left_2", (both_sizes - differing) / 2) + _EPSILON
            >= share * both_sizes
        )
    )
    return (
        _count_shared(
            candidates.select(*ID_PAIR_KEY, "size_1", "size_2").distinct(), members
        )
        .where(col("similarity") >= threshold)
        .select(
            least(*ID_PAIR_KEY).alias("id_1"),
            greatest(*ID_PAIR_KEY).alias("id_2"),
            "n_shared",
            "similarity",
        )
    )


def cluster_similar_sets(members: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``id``, ``group_id`` (the smallest id) and ``group_size`` of the sets joined by chains of similar pairs."""
    members, copies = deduplicate_sets(members)
    links = (
        similar_pairs(members, threshold)
        .select(*ID_PAIR_KEY)
        .union(copies.select(col("originals")[0], "id"))
    )
    groups = connected_components(materialize(links.toDF(*LINK_KEY)))
    return groups.select("vertex", "component", "n_vertices").toDF(
        "id", "group_id", "group_size"
    )


def find_nearest_sets(members: DataFrame, k: int = 5) -> DataFrame:
    """Per ``id``, the ``k`` most similar overlapping sets: ``place``, ``neighbour_id`` and ``similarity``.

    Pairs that share two or more members are all scored. Among sets that share just one, a smaller set is
    always more similar, so of each member's sets only the ``k + 1`` smallest can make anyone's list.
    """
    ids = IdMapping.of(members, "id", "member")
    members, copies = deduplicate_sets(
        materialize(ids.encode(members, "id", "member")), keep=k + 1
    )
    sizes = materialize(compute_set_sizes(members))

    def best(pairs: DataFrame) -> DataFrame:
        return top_k_per_group(pairs, ["id_1"], [desc("similarity"), "id_2"], k)

    # Every row carries its set's size as its stars, so a pair's mean stars are its two sizes.
    sized = materialize(members.join(sizes.toDF("id", "stars"), "id"))
    several = Tiling.of(sized, 2).pairs(directed=True)
    several = several.selectExpr(
        *ID_PAIR_KEY,
        "n AS n_shared",
        "rint(sum_x / n) AS size_1",
        "rint(sum_y / n) AS size_2",
    )
    leaders = materialize(best(several.select(*ID_PAIR_KEY, _jaccard_expr())))

    bars = leaders.where(col("place") == k).select(
        col("id_1").alias("id"), col("similarity").alias("bar")
    )
    # One shared member gives a similarity of at most 1 / size.
    still_open = (
        sizes.join(bars, "id", "left").fillna({"bar": 0.0}).where("1 / size >= bar")
    )
    open_lists = join_aggregate(members, still_open, "id")
    smallest = top_k_per_group(
        members.join(sizes, "id"), ["member"], ["size", "id"], k + 1
    )
    at_least_one = (
        join_aggregate(
            add_column_suffix(open_lists, "_1", ["member"]),
            add_column_suffix(smallest, "_2", ["member"]),
            "member",
        )
        .withColumn("n_shared", lit(1))
        .select(*ID_PAIR_KEY, "bar_1", _jaccard_expr())
        .where("id_1 != id_2 AND similarity >= bar_1")
    )
    contenders = leaders.drop("place").unionByName(at_least_one.drop("bar_1"))
    nearest = best(
        contenders.groupBy(*ID_PAIR_KEY).agg(F.max("similarity").alias("similarity"))
    )
    of_copies = copies.select("id", posexplode(F.slice("originals", 1, k))).selectExpr(
        "id", "col", "1.0D", "pos + 1"
    )
    return ids.decode(nearest.union(of_copies), *ID_PAIR_KEY).toDF(
        "id", "neighbour_id", "similarity", "place"
    )


def find_stale_sets(
    sizes: DataFrame, watched_from: float, threshold: float
) -> DataFrame:
    """The ``id`` of each set that has to be searched again, now that ``n_new`` members have brought it to its ``size``.

    If two sets grow by a share ``g`` at most, their similarity ``s`` rises by ``g * (1 + s)`` at most. Sizes are cut
    into steps of that share, so a pair below ``watched_from`` cannot reach ``threshold`` until one set takes a step.
    """
    growth = (threshold - watched_from) / (1 + watched_from) * (1 - _EPSILON)

    def step(size: Column) -> Column:
        return floor(log(1 + growth, size))

    return sizes.where(
        ~step(col("size")).eqNullSafe(step(col("size") - col("n_new")))
    ).select("id")


def increment_overlaps(
    pairs: DataFrame, new: DataFrame, members: DataFrame
) -> DataFrame:
    """``pairs`` with their ``n_shared`` raised by the ``new`` rows. ``members`` has all rows on the members of those."""
    sides = add_column_suffix(new, "_1", ["member"]), add_column_suffix(
        members, "_2", ["member"]
    )
    gained = join_shared_values(
        symmetrize_pairs(pairs.select(*ID_PAIR_KEY), ("id_1", "id_2")),
        *sides,
        *ID_PAIR_KEY,
        "member",
    )
    gained = (
        gained.select(least(*ID_PAIR_KEY), greatest(*ID_PAIR_KEY), "member")
        .distinct()
        .withColumn("member", lit(1))
    )
    return (
        pairs.select(*ID_PAIR_KEY, "n_shared")
        .union(gained)
        .groupBy(*ID_PAIR_KEY)
        .agg(F.sum("n_shared").alias("n_shared"))
    )


def compute_pair_updates(
    pairs: DataFrame, overlaps: DataFrame, sizes: DataFrame, threshold: float
) -> DataFrame:
    """The rows in which earlier :func:`similar_pairs` differ from those that ``overlaps`` and ``sizes`` now give.

    ``overlaps`` has the ``n_shared`` of those pairs and of any new ones. A pair that is no longer similar has nulls.
    """
    scored = _with_sizes(overlaps, sizes).select(
        *ID_PAIR_KEY, "n_shared", _jaccard_expr()
    )
    values = {
        name: when(col("similarity") >= threshold, col(name))
        for name in ("n_shared", "similarity")
    }
    return scored.withColumns(values).subtract(pairs.select(*scored.columns))


def diff_pairs(before: DataFrame, after: DataFrame) -> DataFrame:
    """The pairs of either table with both similarities and an ``outcome``."""
    old = col("old_similarity")
    new = col("new_similarity")
    outcome = (
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old != new, "changed")
        .otherwise("unchanged")
    )
    return (
        before.select(*ID_PAIR_KEY, col("similarity").alias("old_similarity"))
        .join(
            after.select(*ID_PAIR_KEY, col("similarity").alias("new_similarity")),
            ID_PAIR_KEY,
            "full",
        )
        .withColumn("outcome", outcome)
    )
