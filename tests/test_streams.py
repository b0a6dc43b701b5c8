"""Run each stream in three micro-batches, fail after storing the second, resume and check SQL and Python references."""

import json

import pytest
from pyspark.errors import StreamingQueryException
from patronlens.operators.reviews import flatten_profile
from patronlens.plans import graph_sql, interactions_sql, itemsets_sql, reviews_sql
from patronlens.sources.tables import SCHEMAS, read_table
from patronlens.streaming import mining, reviews
from patronlens.streaming.base import read_parquet_stream
from tests.plain_results import ReferenceResults
from tests.support import assert_matches_sql, assert_rows, rows_of


@pytest.fixture(scope="module")
def plain(odd_dir):
    return ReferenceResults(odd_dir)


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def deliver(spark, odd_dir, tmp_path, monkeypatch):
    def run_with_restart(job, table_name):
        input_dir = str(tmp_path / "inbox")
        for batch in read_table(spark, odd_dir, table_name).randomSplit(
            [1.0, 8.0, 2.0], seed=3
        ):
            batch.coalesce(1).write.mode("append").parquet(input_dir)
        stream = read_parquet_stream(
            spark, input_dir, SCHEMAS[table_name], files_per_batch=1
        )
        original_store = job.store

        def store_and_fail(changes, batch_id):
            original_store(changes, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped before the checkpoint")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="before the checkpoint"
        ):
            patch.setattr(job, "store", store_and_fail)
            job.start(stream).awaitTermination()
        resumed_query = job.start(stream)
        resumed_query.awaitTermination()
        assert [progress.batchId for progress in resumed_query.recentProgress] == [1, 2]
        return job.result()

    return run_with_restart


def test_review_profile(spark, odd_dir, plain, deliver, state, tmp_path):
    profile = deliver(reviews.ReviewProfileStream(spark, state), "reviews")
    assert_matches_sql(flatten_profile(profile), odd_dir, reviews_sql.REVIEW_PROFILE)
    assert (tmp_path / "state" / "profile.json").read_text() == json.dumps(
        profile.first().asDict(), indent=2
    )
    assert_rows(flatten_profile(profile), plain.review_profile())


def test_state_ranking(spark, odd_dir, plain, deliver, state):
    ranking = deliver(
        reviews.StateRankingStream(
            spark, state, read_table(spark, odd_dir, "businesses")
        ),
        "reviews",
    )
    assert_matches_sql(
        ranking,
        odd_dir,
        reviews_sql.build_state_ranking_sql(
            "(SELECT DISTINCT * FROM reviews)", "businesses"
        ),
    )
    assert_rows(ranking, plain.state_ranking(plain.first_deliveries()))


def test_latest_ratings(spark, odd_dir, plain, deliver, state):
    ratings = deliver(reviews.LatestRatingsStream(spark, state), "reviews")
    assert_matches_sql(ratings, odd_dir, interactions_sql.LATEST_RATINGS)
    assert_rows(ratings, plain.latest_ratings())


def test_monthly_stars(spark, odd_dir, plain, deliver, state):
    sql = """
        SELECT business_id, strftime(posted_at, '%Y-%m') AS posted_month, count(*) AS n_reviews,
               count(*) FILTER (useful > 0) AS n_useful, avg(stars) AS mean_stars
        FROM (SELECT DISTINCT * FROM reviews)
        WHERE business_id IS NOT NULL AND posted_at IS NOT NULL AND isfinite(stars) GROUP BY ALL"""
    monthly_stats = deliver(reviews.MonthlyStarsStream(spark, state), "reviews")
    assert_matches_sql(monthly_stats, odd_dir, sql)
    assert_rows(monthly_stats, plain.monthly_stars())


def test_id_dictionaries(spark, odd_dir, deliver, state):
    job = reviews.IdDictionaryStream(spark, state)
    dictionaries = deliver(job, "reviews")
    assert_matches_sql(
        dictionaries.drop("idx"),
        odd_dir,
        f"FROM {interactions_sql.distinct_ids_sql('reviews')}",
    )
    first_batch = rows_of(job.dictionaries.read(before=1))
    assert set(first_batch) < set(rows_of(dictionaries))
    for entries in (first_batch, rows_of(dictionaries)):
        for kind in ("user", "business"):
            indexes = sorted(idx for id_kind, _, idx in entries if id_kind == kind)
            assert indexes == list(range(len(indexes)))


def test_watched_itemset_support(spark, odd_dir, plain, deliver, state):
    job = mining.WatchedSupportStream(
        spark, state, read_table(spark, odd_dir, "watched_sets"), support=8
    )
    sql = f"""
        SELECT DISTINCT set_id, coalesce(found.support, 0) AS support, coalesce(found.support, 0) >= 8 AS is_frequent
        FROM {interactions_sql.WATCHED_ITEMS} LEFT JOIN ({itemsets_sql.WATCHED_SET_SUPPORT}) found USING (set_id)"""
    assert_matches_sql(deliver(job, "visits"), odd_dir, sql)
    assert_rows(
        job.result(),
        [(set_id, n, n >= 8) for set_id, _, n in plain.all_watched_supports()],
    )


def test_graph_edges(spark, odd_dir, plain, deliver, state):
    edges = deliver(mining.GraphEdgeStream(spark, state, threshold=4), "coreviews")
    assert_matches_sql(edges, odd_dir, graph_sql.WEIGHTED_LINKS)
    assert_rows(edges, plain.weighted_links(4))
