"""Business similarity based on shared raters, as a report or an incrementally maintained table."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, greatest, isnotnull, least

from patronlens.jobs.inputs import JobInputs
from patronlens.jobs.tables import InteractionIndex
from patronlens.operators.interactions import (
    PAIR_KEY,
    get_distinct_pairs,
    build_member_sets,
    rename_pair_ids,
)
from patronlens.operators.joins import symmetrize_pairs
from patronlens.operators.minhash import similar_items
from patronlens.operators.similarity import (
    ID_PAIR_KEY,
    increment_overlaps,
    find_stale_sets,
    compute_pair_updates,
    similar_pairs,
)
from patronlens.sources.bucketed import BucketedTable
from patronlens.sources.csv_files import Dialect
from patronlens.sources.reports import SIMILARITY_HEADER, write_delimited
from patronlens.workspace import (
    materialize,
    materialize_with_cleanup,
    materialize_counted,
    scratch_scope,
)

METHODS = {"exact": similar_pairs, "minhash": similar_items}
# The stored table also tracks pairs whose similarity reaches this fraction of the threshold.
_NEAR_THRESHOLD_RATIO = 0.85


def report_similar_businesses(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    *,
    min_similarity: float = 0.5,
    method: Literal["exact", "minhash"] = "exact",
    strict: bool = False,
    dialect: Dialect = "plain",
) -> DataFrame:
    """Write the pairs of businesses whose rater sets meet a Jaccard similarity threshold.

    Neither method compares all pairs. ``exact`` finds every match; ``minhash`` may miss some, but its cost does not
    depend on how many businesses the typical user has rated.
    """
    find_pairs = METHODS[method]
    ratings = JobInputs(spark, output_path, strict, dialect).csv("ratings", input_path)
    matches = materialize_with_cleanup(
        spark,
        lambda: find_pairs(build_member_sets(ratings, "business"), min_similarity),
    )
    pairs = rename_pair_ids(matches.select(*ID_PAIR_KEY, "similarity"), "business")
    write_delimited(
        pairs,
        output_path,
        SIMILARITY_HEADER,
        ", ",
        order=["business_id_1", "business_id_2"],
    )
    return pairs


class BusinessSimilarityStore:
    """An incrementally maintained table of similar businesses, along with the underlying rater index.

    The table also tracks near-threshold pairs, and each batch updates overlap counts using only its own users'
    ratings. A business is searched for new matches only after its rater count grows by a certain percentage, which an
    untracked pair needs to reach the threshold. This avoids reading a popular business's raters on each new rating.
    """

    def __init__(self, spark: SparkSession, path: str, threshold: float = 0.5) -> None:
        self.threshold = threshold
        self.watched_from = _NEAR_THRESHOLD_RATIO * threshold
        self.raters = InteractionIndex(spark, f"{path}/raters")
        schema = "id_1 string, id_2 string, n_shared bigint, similarity double"
        # Each pair is stored in both directions, so it can be looked up by either business.
        self.pairs = BucketedTable(
            spark, f"{path}/pairs", schema, key=ID_PAIR_KEY, by="id_1"
        )

    def read(self) -> DataFrame:
        """Return the pairs that currently meet the similarity threshold."""
        return (
            self.pairs.read()
            .where("id_1 < id_2")
            .where(col("similarity") >= self.threshold)
        )

    def add_ratings(self, batch: DataFrame) -> None:
        """Apply a batch of ratings, matching the result of a full rebuild. Any interrupted batch is completed first."""
        by_user = self.raters.by_user
        with scratch_scope(batch.sparkSession):
            if self.pairs.last_number() < by_user.last_number():
                self._apply(by_user.last_added())
            new_interactions, n_new = materialize_counted(
                get_distinct_pairs(batch).join(
                    by_user.matching(batch), PAIR_KEY, "left_anti"
                )
            )
            if n_new:
                self._apply(new_interactions)

    def _apply(self, new_interactions: DataFrame) -> None:
        version = self.pairs.last_number() + 1
        self.raters.add(new_interactions, version)
        changes = (
            self._changes(new_interactions)
            if version
            else similar_pairs(_to_set_members(new_interactions), self.watched_from)
        )
        self.pairs.add(symmetrize_pairs(changes, ("id_1", "id_2")), version)

    def _changes(self, new_interactions: DataFrame) -> DataFrame:
        """Return the pairs changed by ``new_interactions``, which must already be in the rater index."""
        new_counts = materialize(
            new_interactions.groupBy("business_id").agg(count("*").alias("n_new"))
        )
        existing_pairs = self.pairs.matching(
            new_counts.selectExpr("business_id AS id_1")
        ).where(isnotnull("similarity"))
        existing_pairs = materialize(
            existing_pairs.withColumns(
                {"id_1": least(*ID_PAIR_KEY), "id_2": greatest(*ID_PAIR_KEY)}
            ).distinct()
        )
        user_history = materialize(
            _to_set_members(self.raters.by_user.matching(new_interactions))
        )
        sizes = new_counts.join(
            self.raters.sizes.matching(new_counts), "business_id"
        ).toDF("id", "n_new", "size")
        recomputed_pairs = self._search(
            materialize(find_stale_sets(sizes, self.watched_from, self.threshold))
        ).drop("similarity")
        overlaps = materialize(
            increment_overlaps(
                existing_pairs, _to_set_members(new_interactions), user_history
            )
            .union(recomputed_pairs)
            .distinct()
        )
        sizes = self.raters.sizes.matching(
            overlaps.select(explode(array(*ID_PAIR_KEY)).alias("business_id"))
        )
        return compute_pair_updates(
            existing_pairs,
            overlaps,
            materialize(sizes.toDF("id", "size")),
            self.watched_from,
        )

    def _search(self, stale_ids: DataFrame) -> DataFrame:
        """Find the pairs to track for ``stale_ids``, reading only businesses that share enough raters with them."""
        user_history = self.raters.by_user.matching(
            self.raters.by_business.matching(stale_ids.toDF("business_id"))
        )
        shared_counts = materialize(user_history.groupBy("business_id").count())
        counts_with_sizes = shared_counts.join(
            self.raters.sizes.matching(shared_counts), "business_id"
        )
        candidates = counts_with_sizes.where(
            col("count") / col("n_users") >= self.watched_from
        )
        members = materialize(
            _to_set_members(self.raters.by_business.matching(candidates))
        )
        return similar_pairs(members, self.watched_from, involving=stale_ids)


def _to_set_members(interactions: DataFrame) -> DataFrame:
    return interactions.select("business_id", "user_id").toDF("id", "member")
