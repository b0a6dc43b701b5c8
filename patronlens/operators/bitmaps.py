"""Itemset support counting using bitmaps of basket numbers.

Baskets are numbered and split into buckets of 32,768. Each item has one bitmap per bucket in which it occurs, and
an itemset's support is the cardinality of the intersection of its items' bitmaps, summed over the buckets. For
itemsets of popular items, this takes one row per item and bucket instead of one row per item and basket.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_and_agg,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    count,
    explode,
    monotonically_increasing_id,
    size,
)

from patronlens.operators.joins import salted_join
from patronlens.workspace import materialize

_BUCKET_KEYS = ["weight", "bucket"]


def build_item_bitmaps(baskets: DataFrame) -> DataFrame:
    """Materialize a ``bitmap`` per ``item``, ``weight`` and ``bucket``. All rows of a basket must have one weight."""
    # The generated ids are consecutive within each partition, which is dense enough to fill the buckets.
    basket_numbers = (
        baskets.select("basket_id")
        .distinct()
        .withColumn("number", monotonically_increasing_id() + 1)
    )
    item_bits = baskets.join(materialize(basket_numbers), "basket_id").select(
        "item",
        "weight",
        bitmap_bucket_number("number").alias("bucket"),
        bitmap_bit_position("number").alias("bit"),
    )
    # Repartition before aggregating; otherwise every task would shuffle a nearly empty partial copy of every bitmap.
    grouped = item_bits.repartition("item", *_BUCKET_KEYS).groupBy(
        "item", *_BUCKET_KEYS
    )
    return materialize(grouped.agg(bitmap_construct_agg("bit").alias("bitmap")))


def compute_bitmap_support(bitmaps: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Compute each ``set_no``'s ``support``: the total weight of the baskets that contain all of its ``items``.

    Itemsets that occur in no basket are omitted.
    """
    set_items = itemsets.select(
        "set_no", size("items").alias("size"), explode("items").alias("item")
    )
    return (
        salted_join(set_items, bitmaps, ["item"])
        .groupBy("set_no", "size", *_BUCKET_KEYS)
        .agg(
            count("*").alias("n_items"),
            bitmap_count(bitmap_and_agg("bitmap")).alias("n_baskets"),
        )
        .where("n_items = size AND n_baskets > 0")
        .groupBy("set_no")
        .agg(F.sum(col("weight") * col("n_baskets")).alias("support"))
    )
