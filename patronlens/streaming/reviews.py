"""Streaming jobs over the review stream, which can contain late and duplicate reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, date_format, isnotnull, to_date

from patronlens.functions.numeric import is_finite
from patronlens.jobs.tables import DictionaryTable
from patronlens.operators.interactions import PAIR_KEY, latest_ratings
from patronlens.operators.reviews import (
    merge_state_averages,
    count_useful,
    compute_kind_totals,
    build_profile,
    rank_states,
    compute_state_averages,
    stats_by_key,
    merge_kind_totals,
    get_top_keys,
)
from patronlens.sources.bucketed import BucketedTable
from patronlens.sources.reports import write_json_report
from patronlens.sources.stored import VersionedTable
from patronlens.streaming.base import StreamJob


def _deduplicate_reviews(stream_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep reviews with a business id and finite stars, deduplicated by ``review_id`` however late they arrive."""
    valid_df = stream_df.where(isnotnull("business_id") & is_finite("stars"))
    return valid_df.select(
        "review_id", "business_id", "stars", *extra_columns
    ).dropDuplicates(["review_id"])


class ReviewProfileStream(StreamJob):
    """Keeps counts per user and business, and replaces ``profile.json`` after each batch.

    The totals and the top ids are carried from batch to batch. Counts only rise, so an id can enter the top only
    in a batch that changes it.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        counts_schema = "id_kind string, id string, n_reviews bigint"
        metrics_schema = "n_useful bigint, n_5_star bigint, n_characters bigint"
        self.stats = BucketedTable(
            spark,
            f"{path}/stats",
            f"{counts_schema}, {metrics_schema}",
            key=["id_kind", "id"],
            by="id",
        )
        self.totals = VersionedTable(
            spark, f"{path}/totals", f"id_kind string, n_ids bigint, {metrics_schema}"
        )
        self.leaders = VersionedTable(spark, f"{path}/leaders", counts_schema)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stats_by_key(stream_df).drop("mean_stars")

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        previous_stats = self.stats.matching(changes_df, before=batch_id)
        replaced_stats = previous_stats.join(
            changes_df,
            [
                previous_stats[name].eqNullSafe(changes_df[name])
                for name in self.stats.key
            ],
            "semi",
        )
        totals = (
            self.totals.read(before=batch_id)
            .union(compute_kind_totals(changes_df))
            .union(compute_kind_totals(replaced_stats, sign=-1))
        )
        top_candidates = self.leaders.read(before=batch_id).union(
            changes_df.select("id_kind", "id", "n_reviews")
        )
        top_candidates = top_candidates.groupBy("id_kind", "id").agg(
            F.max("n_reviews").alias("n_reviews")
        )
        self.totals.replace(merge_kind_totals(totals), batch_id)
        self.leaders.replace(get_top_keys(top_candidates), batch_id)
        self.stats.add(changes_df, batch_id)
        write_json_report(self.result(), f"{self.path}/profile.json")

    def result(self) -> DataFrame:
        next_version = self.leaders.last_number() + 1
        return build_profile(
            self.totals.read(next_version), self.leaders.read(next_version)
        )


class StateRankingStream(StreamJob):
    """Ranks states by average stars, joining deduplicated reviews to a static ``businesses`` table."""

    def __init__(self, spark: SparkSession, path: str, businesses: DataFrame) -> None:
        super().__init__(spark, path)
        self.businesses = businesses
        schema = (
            "state string, stars double, n_reviews bigint, place int, stars_sum double"
        )
        self.ranking = VersionedTable(spark, f"{path}/ranking", schema)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return _deduplicate_reviews(stream_df)

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        previous_averages = self.ranking.read(before=batch_id).drop("place")
        averages = merge_state_averages(
            previous_averages.unionByName(
                compute_state_averages(changes_df, self.businesses)
            )
        )
        self.ranking.replace(rank_states(averages), batch_id)

    def result(self) -> DataFrame:
        return self.ranking.read().drop("stars_sum")


class LatestRatingsStream(StreamJob):
    """Maintains the latest rating per user and business. An older review never overwrites a newer one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = "user_id string, business_id string, review_id bigint, stars double"
        self.ratings = VersionedTable(spark, f"{path}/ratings", schema, key=PAIR_KEY)

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return latest_ratings(stream_df)

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self.ratings.add(changes_df, batch_id)

    def result(self) -> DataFrame:
        return self.ratings.read()


class MonthlyStarsStream(StreamJob):
    """Maintains review counts and mean stars per business and month posted. Late reviews update their own month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        schema = "business_id string, posted_month string, n_reviews bigint, n_useful bigint, mean_stars double"
        self.months = VersionedTable(
            spark, f"{path}/months", schema, key=["business_id", "posted_month"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        month = date_format(to_date("posted_at"), "yyyy-MM").alias("posted_month")
        return (
            _deduplicate_reviews(
                stream_df.where(isnotnull("posted_at")), "useful", "posted_at"
            )
            .groupBy("business_id", month)
            .agg(
                count("*").alias("n_reviews"),
                count_useful().alias("n_useful"),
                avg("stars").alias("mean_stars"),
            )
        )

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self.months.add(changes_df, batch_id)

    def result(self) -> DataFrame:
        return self.months.read()


class IdDictionaryStream(StreamJob):
    """Assigns each new user and business the next available index. Existing indexes never change."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self.dictionaries = DictionaryTable(spark, f"{path}/dictionaries")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*PAIR_KEY)

    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        self.dictionaries.extend(changes_df, batch_id)

    def result(self) -> DataFrame:
        return self.dictionaries.read()
