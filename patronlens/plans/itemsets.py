"""Market basket analyses of businesses visited by the same users."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    lit,
    monotonically_increasing_id,
    rint,
    size,
    sort_array,
)

from patronlens.functions.text import format_comma_list
from patronlens.operators import itemsets
from patronlens.operators.bitmaps import compute_bitmap_support, build_item_bitmaps
from patronlens.operators.fp_growth import count_itemsets_by_size, expand_families
from patronlens.operators.interactions import get_distinct_pairs
from patronlens.operators.joins import join_aggregate
from patronlens.operators.ranking import top_k_per_group
from patronlens.operators.reviews import get_business_states
from patronlens.sources.tables import read_table, read_tables
from patronlens.workspace import materialize

MIN_SUPPORT = 8
MIN_CONFIDENCE = 0.5


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return itemsets.build_basket_items(read_table(spark, data_dir, "visits"))


def itemset_columns() -> list[Column]:
    """Return expressions that flatten ``items`` into the ``itemset`` and ``set_size`` columns."""
    return [
        format_comma_list("items").alias("itemset"),
        size("items").alias("set_size"),
    ]


def frequent_itemsets(
    spark: SparkSession, data_dir: str, support: int = MIN_SUPPORT
) -> DataFrame:
    """List every set of businesses that at least ``support`` users have all visited, smallest itemsets first."""
    frequent_sets = itemsets.mine_frequent_itemsets(
        _load_baskets(spark, data_dir), support
    )
    return itemsets.sort_itemsets(frequent_sets).select(*itemset_columns(), "support")


def frequent_set_census(
    spark: SparkSession, data_dir: str, support: int = 5
) -> DataFrame:
    """Count frequent itemsets by size and support without enumerating them, to help choose a minimum support."""
    return count_itemsets_by_size(
        itemsets.mine_frequent_families(_load_baskets(spark, data_dir), support)
    )


def leading_set_support(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Use bitmaps to compute the support of each combination of a state's ``k`` most visited businesses."""
    baskets = _load_baskets(spark, data_dir).withColumn("weight", lit(1))
    business_states = get_business_states(
        read_table(spark, data_dir, "businesses")
    ).distinct()
    item_supports = itemsets.find_frequent_items(baskets, 1).join(
        business_states.withColumnRenamed("business_id", "item"), "item"
    )
    top_items = materialize(
        top_k_per_group(item_supports, ["state"], [desc("support"), "item"], k)
    )
    families = top_items.groupBy("state").agg(
        sort_array(collect_list("item")).alias("optional")
    )
    candidates = expand_families(
        families.withColumn("items", array().cast("array<string>"))
    ).where(size("items") > 1)
    candidates = materialize(
        candidates.withColumn("set_no", monotonically_increasing_id())
    )
    supports = compute_bitmap_support(
        build_item_bitmaps(baskets.join(top_items, "item", "left_semi")), candidates
    )
    return candidates.join(supports, "set_no").select(
        "state", *itemset_columns(), "support"
    )


def watched_set_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who visited every business in each watched set, omitting sets with zero support."""
    watched_sets = itemsets.to_itemsets(
        read_table(spark, data_dir, "watched_sets"), "business_ids"
    )
    supports = itemsets.count_itemset_support(
        _load_baskets(spark, data_dir), watched_sets
    )
    return watched_sets.join(supports, "items").select(
        "set_id", size("items").alias("set_size"), "support"
    )


def extend_frequent_pairs(
    spark: SparkSession, data_dir: str, support: int = MIN_SUPPORT
) -> DataFrame:
    """Generate Apriori candidate triples from frequent pairs that share their first business."""
    frequent_sets = itemsets.mine_frequent_itemsets(
        _load_baskets(spark, data_dir), support, max_size=2
    )
    triples = itemsets.generate_apriori_candidates(frequent_sets, 3)
    return triples.select(
        *[col("items")[i].alias(f"business_id_{i + 1}") for i in range(3)]
    )


def chunk_candidate_sets(
    spark: SparkSession, data_dir: str, support: int = MIN_SUPPORT, n_chunks: int = 2
) -> DataFrame:
    """Run the SON algorithm: find the itemsets frequent in any chunk of users, then count their global support.

    Users are assigned to chunks by the first character of their id.
    """
    candidates = itemsets.mine_son_itemsets(
        _load_baskets(spark, data_dir), support, n_chunks, F.ascii("basket_id")
    )
    return candidates.select(*itemset_columns(), "support", "is_frequent")


def closed_business_sets(
    spark: SparkSession, data_dir: str, support: int = MIN_SUPPORT
) -> DataFrame:
    """Return the closed frequent itemsets (those with no superset of equal support), flagging the maximal ones."""
    closed_sets = itemsets.find_closed_itemsets(
        itemsets.mine_frequent_itemsets(_load_baskets(spark, data_dir), support)
    )
    return closed_sets.select(*itemset_columns(), "support", "is_maximal")


def association_rules(
    spark: SparkSession,
    data_dir: str,
    support: int = MIN_SUPPORT,
    confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Generate association rules of the form 'users who visit these businesses also visit that one'."""
    baskets = _load_baskets(spark, data_dir)
    frequent_sets = itemsets.mine_frequent_itemsets(baskets, support)
    rules = itemsets.generate_association_rules(
        frequent_sets, itemsets.count_baskets(baskets), confidence
    )
    return rules.withColumn("antecedent", format_comma_list("antecedent"))


def basket_suggestions(
    spark: SparkSession,
    data_dir: str,
    support: int = MIN_SUPPORT,
    confidence: float = MIN_CONFIDENCE,
    k: int = 3,
) -> DataFrame:
    """Recommend up to ``k`` unvisited businesses per user, using association rules with a single-item antecedent."""
    baskets = _load_baskets(spark, data_dir)
    frequent_sets = itemsets.mine_frequent_itemsets(baskets, support, max_size=2)
    rules = itemsets.generate_association_rules(
        frequent_sets, itemsets.count_baskets(baskets), confidence
    )
    return itemsets.suggest_items(baskets, rules, k).select(
        col("basket_id").alias("user_id"),
        "place",
        col("item").alias("business_id"),
        "confidence",
    )


def state_frequent_sets(
    spark: SparkSession, data_dir: str, support: int = 6
) -> DataFrame:
    """Mine each state's sets of businesses reviewed by at least ``support`` users, processing all states together."""
    reviews, businesses = read_tables(spark, data_dir, "reviews", "businesses")
    pairs_with_state = join_aggregate(
        get_distinct_pairs(reviews),
        get_business_states(businesses).distinct(),
        "business_id",
    )
    baskets = materialize(
        pairs_with_state.withColumnsRenamed(
            {"user_id": "basket_id", "business_id": "item"}
        )
    )
    frequent_sets = itemsets.mine_frequent_itemsets(baskets, support, within=["state"])
    return frequent_sets.select("state", *itemset_columns(), "support")


def sampled_frequent_sets(
    spark: SparkSession,
    data_dir: str,
    support: int = MIN_SUPPORT,
    fraction: float = 0.5,
) -> DataFrame:
    """Estimate frequent itemsets from a reproducible random ``fraction`` of the baskets, scaling up the supports."""
    sample = itemsets.sample_baskets(_load_baskets(spark, data_dir), fraction)
    frequent_sets = itemsets.mine_frequent_itemsets(
        sample, math.ceil(support * fraction)
    )
    return frequent_sets.select(
        *itemset_columns(),
        rint(col("support") / fraction).cast("bigint").alias("est_support"),
    )
