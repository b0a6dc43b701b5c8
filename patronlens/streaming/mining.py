"""Streaming jobs that update predictions, support counts and graph edges, recomputing only what a batch affects."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, desc, lit, zeroifnull

from patronlens.jobs.tables import InteractionIndex
from patronlens.operators.graph.links import LINK_KEY, weighted_links
from patronlens.operators.interactions import PAIR_KEY, get_distinct_pairs
from patronlens.operators.itemsets import to_itemsets, count_itemset_support
from patronlens.operators.joins import join_aggregate
from patronlens.operators.prediction.neighbourhood import ItemModel, NumberedItemModel
from patronlens.operators.ranking import top_k_per_group
from patronlens.sources.bucketed import BucketedTable
from patronlens.sources.stored import VersionedTable
from patronlens.sources.tables import INTERACTIONS_SCHEMA
from patronlens.streaming.base import StreamJob
from patronlens.workspace import materialize

# A batch that reaches both this row count and this fraction of the history affects most of that history,
# so a full scan is used instead of key lookups.
LARGE_BATCH, _LARGE_SHARE = 10_000, 1 / 8


class ItemPredictionStream(StreamJob):
    """Scores incoming pairs with a fitted item-based model and appends each prediction exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, model: ItemModel | NumberedItemModel
    ) -> None:
        super().__init__(spark, path)
        self.model = model
        schema = f"row_id bigint, {INTERACTIONS_SCHEMA}, prediction double"
        self.predictions = VersionedTable(
            spark, f"{path}/predictions", schema, max_deltas=None
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("row_id", *PAIR_KEY)

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self.predictions.add(
            self.model.narrowed_to(changes_df).predict(changes_df), batch_id
        )

    def result(self) -> DataFrame:
        return self.predictions.read()


class WatchedSupportStream(StreamJob):
    """Maintains each watched itemset's support: the number of users who have visited all of its businesses."""

    def __init__(
        self, spark: SparkSession, path: str, watched_sets: DataFrame, support: int
    ) -> None:
        super().__init__(spark, path)
        self.watched = to_itemsets(watched_sets, "business_ids")
        self.support = support
        self.baskets = BucketedTable(
            spark, f"{path}/baskets", "basket_id string, item string", by="basket_id"
        )
        schema = "set_id bigint, support bigint, is_frequent boolean"
        self.supports = BucketedTable(
            spark, f"{path}/supports", schema, key=["set_id"], by="set_id"
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return get_distinct_pairs(stream_df).toDF("basket_id", "item")

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        # Compute support deltas by weighting each changed basket +1 in its new state and -1 in its previous state.
        previous_baskets = self.baskets.matching(changes_df, before=batch_id)
        signed_baskets = (
            previous_baskets.union(changes_df)
            .withColumn("sign", lit(1))
            .union(previous_baskets.withColumn("sign", lit(-1)))
        )
        signed_baskets = materialize(
            signed_baskets.withColumn("basket_id", concat_ws(":", "sign", "basket_id"))
        )
        support_deltas = count_itemset_support(
            signed_baskets, self.watched, col("sign")
        ).where("support > 0")
        support_deltas = materialize(
            self.watched.join(
                support_deltas.withColumnRenamed("support", "gain"), "items"
            ).drop("items")
        )
        new_support = col("gain") + zeroifnull("support")
        updated_df = support_deltas.join(
            self.supports.matching(support_deltas, before=batch_id), "set_id", "left"
        )
        updated_df = updated_df.select(
            "set_id",
            new_support.alias("support"),
            (new_support >= self.support).alias("is_frequent"),
        )
        self.supports.add(updated_df, batch_id)
        self.baskets.add(changes_df, batch_id)

    def result(self) -> DataFrame:
        all_supports = self.watched.select("set_id").join(
            self.supports.read(), "set_id", "left"
        )
        return all_supports.fillna({"support": 0, "is_frequent": False})


class GraphEdgeStream(StreamJob):
    """Maintains the edges between users who share at least ``threshold`` businesses, weighted by that count."""

    def __init__(self, spark: SparkSession, path: str, threshold: int) -> None:
        super().__init__(spark, path)
        self.threshold = threshold
        self.history = InteractionIndex(spark, f"{path}/interactions")
        self.links = VersionedTable(
            spark,
            f"{path}/links",
            "src string, dst string, n_shared bigint",
            key=LINK_KEY,
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return get_distinct_pairs(stream_df)

    def _nearby(self, changes_df: DataFrame) -> DataFrame:
        """Return the history needed to recompute the changed users' edges, or all of it for a large batch."""
        n_changes = changes_df.count()
        if (
            n_changes >= LARGE_BATCH
            and n_changes >= _LARGE_SHARE * self.history.by_user.read().count()
        ):
            return self.history.by_user.read()
        changed_user_history = materialize(self.history.by_user.matching(changes_df))
        business_sizes = materialize(self.history.sizes.matching(changed_user_history))
        # Prefix filtering: a neighbour still shares a business after excluding the user's threshold - 1 most
        # popular ones, so the users of those businesses need not be read.
        popularity_order = [desc("n_users"), "business_id"]
        popular_pairs = top_k_per_group(
            changed_user_history.join(business_sizes, "business_id"),
            ["user_id"],
            popularity_order,
            self.threshold - 1,
        )
        candidate_neighbours = self.history.by_business.matching(
            join_aggregate(changed_user_history, popular_pairs, PAIR_KEY, "left_anti")
        )
        relevant_history = self.history.by_user.matching(candidate_neighbours).join(
            business_sizes, "business_id", "left_semi"
        )
        return relevant_history.repartition(*PAIR_KEY)

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        # Only edges of users with a new business can change, and they depend only on those users' businesses.
        self.history.add(changes_df, batch_id)
        changed_users = changes_df.select(col("user_id").alias("id")).distinct()
        self.links.add(
            weighted_links(
                self._nearby(changes_df), self.threshold, involving=changed_users
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.links.read()
