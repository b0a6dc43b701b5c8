"""Frequent itemset mining, closed itemsets and association rules.

Baskets are in long format, one distinct row per ``basket_id`` and ``item``, so no basket has to fit in
memory. An itemset is a sorted array ``items``, and its ``support`` is the number of baskets that contain it.

Items and pairs are counted with joins. The baskets are then projected onto each item's frequent co-occurring items,
and :mod:`~patronlens.operators.fp_growth` mines all longer itemsets in one more step. A projection that is too large
for one task is first partitioned by its next item. No list of items or candidates is collected or broadcast.
"""

import itertools
import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    array_distinct,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    element_at,
    explode,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from patronlens.functions.numeric import deterministic_uniform
from patronlens.operators.bitmaps import compute_bitmap_support, build_item_bitmaps
from patronlens.operators.fp_growth import mine_conditional_bases, expand_families
from patronlens.operators.interactions import (
    IdKind,
    build_member_counts,
    build_member_sets,
)
from patronlens.operators.joins import join_aggregate, salted_join, add_column_suffix
from patronlens.operators.numbering import IdMapping
from patronlens.operators.overlap import POPULARITY_THRESHOLD, find_shared_members
from patronlens.operators.ranking import top_k_per_group
from patronlens.workspace import (
    materialize,
    materialize_counted,
    materialize_with_metric,
    repartition_by_keys,
)

# Maximum number of items, summed over a projection's distinct tails, from which one task builds an FP-tree.
TREE_ITEMS = 500_000
# An itemset is counted with bitmaps if each of its items is popular and occurs in more than this fraction of baskets.
DENSITY_THRESHOLD = 1 / 128
MIN_CHUNK_SUPPORT = 3


class TooManyChunksError(ValueError):
    """Raised when there are so many chunks that nearly every subset of a basket would be a candidate."""


def build_basket_items(interactions: DataFrame, by: IdKind = "user") -> DataFrame:
    """Return materialized baskets in long format: each user's businesses, or each business's users."""
    return build_member_sets(interactions, by).toDF("basket_id", "item")


def filter_baskets(
    interactions: DataFrame, threshold: int, by: IdKind = "user"
) -> DataFrame:
    """Like :func:`build_basket_items`, but keep only baskets with more than ``threshold`` rows, counting duplicates."""
    members = build_member_counts(interactions, by)
    large_baskets = (
        members.groupBy("id")
        .agg(F.sum("n_rows").alias("n_rows"))
        .where(col("n_rows") > threshold)
    )
    return materialize(
        join_aggregate(members, large_baskets, "id", "left_semi")
        .drop("n_rows")
        .toDF("basket_id", "item")
    )


def sample_baskets(baskets: DataFrame, fraction: float, seed: int = 0) -> DataFrame:
    """Sample whole baskets with probability ``fraction``, deterministically for a given seed."""
    return baskets.where(deterministic_uniform(seed, "basket_id") < fraction)


def _count_and_filter_support(
    occurrences: DataFrame, keys: list[str], support: int | Column
) -> DataFrame:
    return (
        occurrences.groupBy(*keys)
        .agg(count("*").alias("support"))
        .where(col("support") >= support)
    )


def find_frequent_items(
    baskets: DataFrame, support: int | Column, within: Sequence[str] = ()
) -> DataFrame:
    """Return ``item`` and ``support`` for each item that occurs in at least ``support`` baskets."""
    return _count_and_filter_support(baskets, [*within, "item"], support)


def _find_frequent_pairs(
    members: DataFrame,
    support: Column,
    min_support: int,
    within: Sequence[str],
    large_basket: int,
) -> DataFrame:
    """Return frequent pairs, with the rarer item in ``prefix`` and the other as ``item`` with its ``rank``."""
    cooccurrences = find_shared_members(
        members, min_support, within, popular=large_basket
    )
    return _count_and_filter_support(
        cooccurrences, [*within, "id_1", "id_2", "rank_1", "rank_2"], support
    ).selectExpr(
        *within,
        "array(if(rank_1 <= rank_2, id_1, id_2)) AS prefix",
        "if(rank_1 <= rank_2, id_2, id_1) AS item",
        "greatest(rank_1, rank_2) AS rank",
        "support",
    )


def _build_conditional_bases(
    occurrences: DataFrame, within: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Build each prefix's conditional pattern base: its distinct ``tail`` arrays and their ``n_baskets``.

    A tail lists items that extend the prefix to a frequent itemset, rarest first, and gets a unique ``member`` id.
    Also returns the prefixes whose base is too large for one FP-tree, or ``None`` if there are none.
    """
    prefix_key = [*within, "prefix"]
    tail = sort_array(collect_list(struct("rank", "item")))["item"]
    tails = occurrences.groupBy(*prefix_key, "member", "n_baskets").agg(
        tail.alias("tail")
    )
    tails = tails.groupBy(*prefix_key, "tail").agg(
        F.sum("n_baskets").alias("n_baskets")
    )
    n_items = F.sum(F.size("tail"))
    tails, total_items = materialize_with_metric(
        tails.withColumn("member", monotonically_increasing_id()), n_items
    )
    if total_items <= TREE_ITEMS:
        return tails, None
    base_sizes = tails.groupBy(*prefix_key).agg(n_items.alias("n_items"))
    oversized, n_oversized = materialize_counted(
        base_sizes.where(col("n_items") > TREE_ITEMS)
    )
    return tails, oversized if n_oversized else None


def _iter_families(
    baskets: DataFrame,
    items: DataFrame,
    support: Column,
    min_support: int,
    within: Sequence[str],
    max_size: int | None,
    large_basket: int,
) -> Iterator[DataFrame]:
    """Yield the families of all frequent itemsets over ``items``. ``support`` may vary by ``within`` group.

    Itemsets are extended starting from their rarest item. A popular item therefore comes last and is never used as
    a prefix, which would require pairing its many co-occurring items.
    """

    def to_singleton_families(itemsets: DataFrame) -> DataFrame:
        return itemsets.selectExpr(
            *within, "prefix AS items", "slice(prefix, 1, 0) AS optional", "support"
        )

    def extend_prefixes(itemsets: DataFrame) -> DataFrame:
        return itemsets.selectExpr(
            *within, "array_append(prefix, item) AS prefix", "support"
        )

    prefix_key = [*within, "prefix"]
    prefixes = items.selectExpr(*within, "array(item) AS prefix", "support")
    if max_size == 1:
        yield to_singleton_families(prefixes)
        return
    members = baskets.join(items, [*within, "item"])
    members = materialize(
        members.withColumnsRenamed(
            {"item": "id", "basket_id": "member", "support": "rank"}
        )
    )
    frequent = materialize(
        _find_frequent_pairs(members, support, min_support, within, large_basket)
    )
    occurrences = (
        frequent.withColumns({"id": col("prefix")[0], "n_baskets": lit(1)})
        .join(members.drop("rank"), [*within, "id"])
        .join(
            members.withColumnRenamed("id", "item"),
            [*within, "item", "member"],
            "left_semi",
        )
    )
    for size in itertools.count(2):
        if size == max_size:
            yield to_singleton_families(prefixes.union(extend_prefixes(frequent)))
            return
        tails, oversized = _build_conditional_bases(occurrences, within)
        yield to_singleton_families(prefixes.join(frequent, prefix_key, "left_anti"))
        small_prefixes = (
            prefixes
            if oversized is None
            else prefixes.join(oversized, prefix_key, "left_anti")
        )
        yield mine_conditional_bases(
            tails.join(small_prefixes.withColumn("least", support), prefix_key),
            within,
            max_size,
        )
        if oversized is None:
            return
        yield to_singleton_families(prefixes.join(oversized, prefix_key, "left_semi"))
        prefixes = extend_prefixes(frequent.join(oversized, prefix_key, "left_semi"))
        projected = repartition_by_keys(
            tails.join(oversized, prefix_key, "left_semi"), *prefix_key, "tail"
        )
        projected = projected.selectExpr(
            "*", "posexplode(tail) AS (i, next)"
        ).selectExpr(
            *within,
            "member",
            "n_baskets",
            "array_append(prefix, next) AS prefix",
            "posexplode(slice(tail, i + 2, size(tail))) AS (rank, item)",
        )
        frequent = projected.groupBy(*prefix_key, "item").agg(
            F.sum("n_baskets").alias("support")
        )
        frequent = materialize(frequent.where(col("support") >= support))
        occurrences = projected.join(frequent, [*prefix_key, "item"], "left_semi")


def mine_frequent_families(
    baskets: DataFrame,
    support: int,
    within: Sequence[str] = (),
    max_size: int | None = None,
    large_basket: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return the result of :func:`mine_frequent_itemsets` in compressed form, one row per itemset family.

    Within a family, ``items`` plus any subset of ``optional`` has the same ``support``. Every frequent itemset belongs
    to exactly one family, so 40 items that always co-occur produce 40 rows instead of a trillion.
    """
    if support < 1:
        raise ValueError("support must be at least 1")
    items = materialize(find_frequent_items(baskets, support, within))
    families = _iter_families(
        baskets, items, lit(support), support, within, max_size, large_basket
    )
    return reduce(DataFrame.unionByName, families)


def mine_frequent_itemsets(
    baskets: DataFrame,
    support: int,
    within: Sequence[str] = (),
    max_size: int | None = None,
    large_basket: int = POPULARITY_THRESHOLD,
) -> DataFrame:
    """Return ``items`` and ``support`` for every itemset that occurs in at least ``support`` baskets.

    Args:
        baskets: distinct rows of ``basket_id`` and ``item``; scanned twice.
        support: minimum support as an absolute number of baskets, at least 1.
        within: grouping columns, such as a state. Each group is mined separately.
        max_size: maximum itemset size; unlimited by default.
        large_basket: the size above which a basket is used to verify candidate pairs rather than to generate
            them. Does not affect the result.
    """
    return expand_families(
        mine_frequent_families(baskets, support, within, max_size, large_basket)
    )


def generate_apriori_candidates(frequent: DataFrame, size: int) -> DataFrame:
    """Generate Apriori candidates of ``size`` items by merging frequent itemsets that differ only in their last item."""
    split = frequent.where(F.size("items") == size - 1).select(
        F.slice("items", 1, size - 2).alias("prefix"),
        element_at("items", -1).alias("last"),
    )
    split = materialize(split)
    return (
        salted_join(
            add_column_suffix(split, "_1", ["prefix"]),
            add_column_suffix(split, "_2", ["prefix"]),
            ["prefix"],
        )
        .where(col("last_1") < col("last_2"))
        .select(concat("prefix", array("last_1", "last_2")).alias("items"))
    )


def to_itemsets(df: DataFrame, ids: str) -> DataFrame:
    """Replace the array column ``ids`` with ``items``, its sorted distinct non-null values; drop rows with none."""
    items = sort_array(array_distinct(array_compact(ids)))
    return df.select(*df.drop(ids).columns, items.alias("items")).where(
        F.size("items") > 0
    )


def _count_support_by_rarest_item(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Compute the ``support`` of each ``set_no`` from the baskets that contain its rarest ``item``."""
    other_items = explode(array_remove("items", col("item"))).alias("item")
    return (
        itemsets.join(repartition_by_keys(baskets, "basket_id", "item"), "item")
        .select("set_no", "size", "basket_id", "weight", other_items)
        .join(baskets, ["basket_id", "item"], "left_semi")
        .groupBy("set_no", "size", "basket_id", "weight")
        .count()
        .where(col("count") == col("size") - 1)
        .groupBy("set_no")
        .agg(F.sum("weight").alias("support"))
    )


def count_itemset_support(
    baskets: DataFrame, itemsets: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Return ``items`` and ``support`` for each distinct itemset in ``itemsets`` that occurs in at least one basket.

    Only baskets that contain an itemset's rarest item are searched for its other items. If even that item is popular,
    the itemset is counted with :mod:`~patronlens.operators.bitmaps` instead. If ``weight`` is given, support is the sum
    of basket weights rather than a count; the weight must be constant within a basket.
    """
    baskets = baskets.select(
        "basket_id", "item", (lit(1) if weight is None else weight).alias("weight")
    )
    item_counts = baskets.groupBy("item").agg(
        count("*").alias("n_baskets"), F.sum("weight").alias("support")
    )
    with_rarest = (
        join_aggregate(
            itemsets.select("items").distinct().withColumn("item", explode("items")),
            item_counts,
            "item",
        )
        .groupBy("items")
        .agg(
            F.min(struct("n_baskets", "item", "support")).alias("rarest"),
            count("*").alias("size"),
        )
        .where(col("size") == F.size("items"))
        .select(
            "items", "size", "rarest.*", monotonically_increasing_id().alias("set_no")
        )
    )
    with_rarest, max_baskets = materialize_with_metric(
        with_rarest, F.max(when(col("size") > 1, col("n_baskets")))
    )
    multi_item_sets = with_rarest.where(col("size") > 1)
    bitmap_threshold = POPULARITY_THRESHOLD
    if max_baskets > bitmap_threshold:
        bitmap_threshold = max(
            bitmap_threshold,
            DENSITY_THRESHOLD
            * baskets.agg(approx_count_distinct("basket_id")).first()[0],
        )
    supports = _count_support_by_rarest_item(
        baskets, multi_item_sets.where(col("n_baskets") <= bitmap_threshold)
    )
    if max_baskets > bitmap_threshold:
        dense_sets = multi_item_sets.where(col("n_baskets") > bitmap_threshold)
        dense_item_rows = join_aggregate(
            baskets,
            dense_sets.select(explode("items").alias("item")).distinct(),
            "item",
        )
        supports = supports.union(
            compute_bitmap_support(build_item_bitmaps(dense_item_rows), dense_sets)
        )
    supports = supports.join(with_rarest.select("set_no", "items"), "set_no")
    return (
        with_rarest.where(col("size") == 1)
        .select("items", "support")
        .unionByName(supports.drop("set_no"))
    )


def _assign_chunk(support: int, n_chunks: int, chunk_by: Column | None) -> Column:
    if support < 1 or n_chunks < 1:
        raise ValueError("support and n_chunks must be at least 1")
    if chunk_by is None and n_chunks > max(support // MIN_CHUNK_SUPPORT, 1):
        raise TooManyChunksError(
            f"a support of {support} allows {max(support // MIN_CHUNK_SUPPORT, 1)} chunks at most"
        )
    return pmod(
        xxhash64("basket_id") if chunk_by is None else chunk_by, lit(n_chunks)
    ).cast("int")


def generate_son_candidates(
    baskets: DataFrame, support: int, n_chunks: int, chunk_by: Column | None = None
) -> DataFrame:
    """Return the ``items`` of each itemset that is locally frequent in at least one chunk of baskets.

    This is the first pass of SON (Savasere, Omiecinski and Navathe, 1995); it has no false negatives. A
    basket's chunk is ``chunk_by``, by default a hash of its id, modulo ``n_chunks``. The local threshold is
    ``support`` scaled by the chunk's fraction of baskets, rounded down for single items and up for larger
    itemsets. At a threshold of 1, every subset of every basket is a candidate, so hashed chunks must have
    an average threshold of at least :data:`MIN_CHUNK_SUPPORT`.
    """
    chunked = baskets.withColumn("chunk", _assign_chunk(support, n_chunks, chunk_by))
    chunk_sizes = dict(
        chunked.groupBy("chunk").agg(count_distinct("basket_id")).collect()
    )
    thresholds = [
        Fraction(support * chunk_sizes.get(i, 0), sum(chunk_sizes.values()) or 1)
        for i in range(n_chunks)
    ]
    item_support = lit([math.floor(threshold) for threshold in thresholds])[
        col("chunk")
    ]
    itemset_support = lit([math.ceil(threshold) for threshold in thresholds])[
        col("chunk")
    ]
    min_support = min(
        (math.ceil(threshold) for threshold in thresholds if threshold), default=1
    )

    items = materialize(find_frequent_items(chunked, item_support, ["chunk"]))
    extensible_items = items.where(col("support") >= itemset_support)
    families = _iter_families(
        chunked,
        extensible_items,
        itemset_support,
        min_support,
        ["chunk"],
        None,
        POPULARITY_THRESHOLD,
    )
    itemsets = expand_families(reduce(DataFrame.unionByName, families))
    return itemsets.select("items").union(items.select(array("item"))).distinct()


def _run_son_passes(
    baskets: DataFrame, support: int, n_chunks: int, chunk_by: Column | None
) -> DataFrame:
    """Generate SON candidates and count their ``support``. Both passes use integer-encoded basket and item ids."""
    baskets = baskets.select(
        "basket_id", "item", _assign_chunk(support, n_chunks, chunk_by).alias("chunk")
    )
    basket_mapping = IdMapping.of(baskets, "basket_id")
    item_mapping = IdMapping.of(baskets, "item")
    baskets = materialize(
        basket_mapping.encode(item_mapping.encode(baskets, "item"), "basket_id")
    )
    supports = count_itemset_support(
        baskets, generate_son_candidates(baskets, support, n_chunks, col("chunk"))
    )
    decoded_items = item_mapping.decode(
        supports.selectExpr("items AS numbers", "support", "explode(items) AS item"),
        "item",
    )
    itemsets = decoded_items.groupBy("numbers", "support").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return itemsets.select("items", "support")


def mine_son_itemsets(
    baskets: DataFrame, support: int, n_chunks: int, chunk_by: Column | None = None
) -> DataFrame:
    """Return every candidate from :func:`generate_son_candidates` with its global ``support`` and ``is_frequent``."""
    if n_chunks == 1:
        supports = mine_frequent_itemsets(baskets, support)
    else:
        supports = _run_son_passes(baskets, support, n_chunks, chunk_by)
    return supports.withColumn("is_frequent", col("support") >= support)


def sort_itemsets(itemsets: DataFrame, *leading_cols: str) -> DataFrame:
    """Sort by ``leading_cols``, then by itemset size, then lexicographically by items."""
    return itemsets.orderBy(*leading_cols, F.size("items"), "items")


def _explode_leave_one_out(frequent: DataFrame) -> DataFrame:
    """Explode multi-item sets to one row per ``left_out`` item, with the remaining ``items`` and the full set's support."""
    return (
        frequent.where(F.size("items") > 1)
        .withColumn("left_out", explode("items"))
        .withColumn("items", array_remove("items", col("left_out")))
    )


def find_closed_itemsets(frequent: DataFrame) -> DataFrame:
    """Return the itemsets with no superset of equal support; ``is_maximal`` flags those with no frequent superset."""
    frequent = materialize(frequent)
    supersets = (
        _explode_leave_one_out(frequent)
        .groupBy("items")
        .agg(F.max("support").alias("best_superset"))
    )
    return (
        frequent.join(supersets, "items", "left")
        .where(~col("support").eqNullSafe(col("best_superset")))
        .select("items", "support", isnull("best_superset").alias("is_maximal"))
    )


def generate_association_rules(
    frequent: DataFrame, n_baskets: int, min_confidence: float
) -> DataFrame:
    """Generate rules from an ``antecedent`` itemset to a single ``consequent``, with support, confidence and lift."""
    frequent = materialize(frequent)
    antecedents = frequent.select("items", col("support").alias("n_antecedent"))
    consequents = frequent.where(F.size("items") == 1).select(
        col("items")[0].alias("left_out"), col("support").alias("n_consequent")
    )
    return (
        _explode_leave_one_out(frequent)
        .join(antecedents, "items")
        .withColumn("confidence", col("support") / col("n_antecedent"))
        .where(col("confidence") >= min_confidence)
        .join(consequents, "left_out")
        .select(
            col("items").alias("antecedent"),
            col("left_out").alias("consequent"),
            "support",
            "confidence",
            (col("confidence") * n_baskets / col("n_consequent")).alias("lift"),
        )
    )


def count_baskets(baskets: DataFrame) -> int:
    """Return the number of distinct baskets."""
    return baskets.select("basket_id").distinct().count()


def suggest_items(baskets: DataFrame, rules: DataFrame, k: int = 3) -> DataFrame:
    """Recommend the top ``k`` items not yet in each basket, ranked by the confidence of single-antecedent rules."""
    single_item_rules = rules.where(F.size("antecedent") == 1).select(
        col("antecedent")[0].alias("item"), "consequent", "confidence"
    )
    candidates = (
        baskets.join(single_item_rules, "item")
        .groupBy("basket_id", col("consequent").alias("item"))
        .agg(F.max("confidence").alias("confidence"))
        .join(baskets, ["basket_id", "item"], "left_anti")
    )
    return top_k_per_group(candidates, ["basket_id"], [desc("confidence"), "item"], k)
