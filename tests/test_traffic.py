"""Shuffle size tests for the operators. Synthetic IDs are long, so shuffling them with every pair is easy to detect."""

import math
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import (
    count,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sha2,
    xxhash64,
)

from patronlens.operators.graph.communities import detect_divisive_communities
from patronlens.operators.graph.components import Networks
from patronlens.operators.graph.hub_labels import look_up_paths
from patronlens.operators.graph.quotient import QuotientGraph
from patronlens.operators.graph.relay import MessagePassingGraph
from patronlens.operators.interactions import PAIR_KEY, build_member_sets
from patronlens.operators.itemsets import mine_son_itemsets
from patronlens.operators.minhash import (
    build_lsh_bands,
    generate_lsh_candidates,
    score_lsh_candidates,
    compute_signatures,
    similar_items,
)
from patronlens.operators.prediction.backtest import build_backtest_recommendations
from patronlens.operators.similarity import find_nearest_sets, similar_pairs
from patronlens.plans.predictions import prediction_error_report
from patronlens.streaming.mining import GraphEdgeStream
from patronlens.workspace import materialize
from tests.support import assert_rows, track_bytes_shuffled, rows_of, settings

N_USERS, N_BUSINESSES = 200, 150


def make_long_id(sql_expr):
    return sha2(expr(f"string({sql_expr})"), 512)


@contextmanager
def shuffling_less_than(spark, megabytes):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), track_bytes_shuffled(spark) as get_shuffled_bytes:
        yield
    shuffled_mb = get_shuffled_bytes() / 1e6
    assert shuffled_mb < megabytes


@pytest.fixture(scope="module")
def grid(spark):
    """Cartesian product of users and businesses, with about a third of the pairs flagged as rated."""
    id_cols = make_long_id(f"id div {N_BUSINESSES}"), make_long_id(
        f"-1 - id % {N_BUSINESSES}"
    )
    df = spark.range(N_USERS * N_BUSINESSES).select(
        *id_cols, expr("double(1 + pmod(hash(id), 5))"), xxhash64("id") % 3 == 0
    )
    return materialize(df.toDF(*PAIR_KEY, "stars", "is_rated"))


@pytest.fixture(scope="module")
def ratings(grid):
    return grid.where("is_rated").drop("is_rated")


@pytest.fixture(scope="module")
def unrated(grid):
    return grid.where("NOT is_rated AND pmod(hash(user_id, business_id), 2) = 0").drop(
        "is_rated"
    )


def test_backtest_recommendations_avoid_shuffling_ids(spark, ratings, unrated):
    with shuffling_less_than(spark, 30):
        assert (
            materialize(
                build_backtest_recommendations(
                    ratings.select(*PAIR_KEY), unrated.select(*PAIR_KEY)
                )
            ).count()
            == 20 * N_USERS
        )


@pytest.fixture(scope="module")
def graph(ratings):
    return QuotientGraph.of(ratings, 17)


def test_quotient_graph_centrality_avoids_shuffling_ids(spark, graph):
    message_graph = MessagePassingGraph.of(graph)
    members = materialize(graph.components())
    with shuffling_less_than(spark, 9):
        assert (
            materialize(message_graph.centrality(members, 32)).count()
            == members.count()
        )


@pytest.fixture(scope="module")
def raters(ratings):
    return build_member_sets(ratings, "business")


def test_candidate_pairs_are_verified_without_exploding_members(spark, raters):
    with shuffling_less_than(spark, 105):
        assert materialize(similar_pairs(raters, 0.01)).count() == math.comb(
            N_BUSINESSES, 2
        )


def test_lsh_search_avoids_shuffling_ids(spark, raters):
    with shuffling_less_than(spark, 20):
        assert not materialize(similar_items(raters, 0.2)).isEmpty()


def test_lsh_scoring_avoids_shuffling_ids_and_matches_salted_candidates(spark, raters):
    with shuffling_less_than(spark, 20):
        scored_candidates = materialize(score_lsh_candidates(raters))
    salted_candidates = generate_lsh_candidates(
        materialize(build_lsh_bands(compute_signatures(raters))), large_bucket=10
    )
    assert_rows(
        scored_candidates.select("id_1", "id_2", "n_bands"), rows_of(salted_candidates)
    )


def test_quotient_graph_label_propagation_avoids_shuffling_ids(spark, graph):
    message_graph = MessagePassingGraph.of(graph)
    with shuffling_less_than(spark, 4):
        assert message_graph.propagate_labels(2).count() == message_graph.users.count()


def test_son_mining_avoids_shuffling_ids(spark, raters):
    with shuffling_less_than(spark, 20):
        itemsets = materialize(
            mine_son_itemsets(raters.toDF("basket_id", "item"), 28, 2)
        )
    assert not itemsets.where("size(items) = 2 AND is_frequent").isEmpty()


def test_nearest_sets_selects_top_k_before_shuffle(spark, raters):
    with shuffling_less_than(spark, 5):
        assert materialize(find_nearest_sets(raters, 5)).count() == 5 * N_BUSINESSES


def test_path_lookups_avoid_shuffling_ids(spark):
    labels = spark.range(100 * 30).select(
        make_long_id("id div 30"), make_long_id("id % 30"), lit(1), lit(1)
    )
    labels = materialize(labels.toDF("vertex", "hub", "distance", "n_paths"))
    pairs = (
        spark.range(100 * 100)
        .select(make_long_id("id div 100"), make_long_id("id % 100"))
        .toDF("source_id", "target_id")
    )
    with shuffling_less_than(spark, 16):
        paths = materialize(look_up_paths(labels, pairs))
    assert_rows(paths.groupBy("distance", "n_paths").count(), [(2, 30, 100 * 100)])


def test_large_visit_batch_reads_history_without_lookups(spark, tmp_path):
    visits = (
        spark.range(12_000)
        .select(make_long_id("id div 4"), make_long_id("id div 8 * 4 + id % 4"))
        .toDF(*PAIR_KEY)
    )
    job = GraphEdgeStream(spark, str(tmp_path), threshold=4)
    visits = materialize(visits)
    with shuffling_less_than(spark, 32):
        job.store(visits, 0)
    assert_rows(job.result().groupBy("n_shared").count(), [(4, 1500)])


def test_sampled_divisive_cuts_shuffle_compact_ids(spark):
    cliques = spark.range(160 * 160).where(
        "id div 160 < id % 160 AND (id div 12800 = id % 160 div 80 OR id = 80)"
    )
    endpoints = make_long_id("id div 160"), make_long_id("id % 160")
    component_graph = Networks.of(
        materialize(
            cliques.select(least(*endpoints), greatest(*endpoints)).toDF("src", "dst")
        )
    )
    with shuffling_less_than(spark, 3.5):
        communities = materialize(detect_divisive_communities(component_graph))
    assignments = communities.join(
        spark.range(160).select(
            make_long_id("id").alias("vertex"), expr("id div 80 AS half")
        ),
        "vertex",
    )
    community_stats = rows_of(
        assignments.groupBy("community").agg(count("*"), count_distinct("half"))
    )
    assert (
        sum(size for _, size, _ in community_stats) == 160 and len(community_stats) <= 4
    )
    assert all(n_cliques == 1 for *_, n_cliques in community_stats)


def test_error_report_encodes_ids_once_for_all_predictors(
    spark, tmp_path, ratings, unrated
):
    for table_name, df in {"ratings": ratings, "test_pairs": unrated}.items():
        materialize(
            df.select(monotonically_increasing_id().alias("row_id"), "*"),
            f"{tmp_path}/{table_name}.parquet",
        )
    with shuffling_less_than(spark, 13):
        report = prediction_error_report(spark, str(tmp_path)).collect()
    assert [row.n_scored for row in report] == [unrated.count()] * 4


@pytest.fixture(scope="module")
def scattered(spark):
    """Ratings with integer IDs, sized so that the sets span many blocks and nearly every block needs every list."""
    df = spark.range(150_000).selectExpr(
        "id % 3000", "pmod(xxhash64(id), 3000)", "double(1 + pmod(hash(id), 5))"
    )
    return materialize(df.toDF(*PAIR_KEY, "stars"))


def test_quotient_graph_edges_are_built_without_shuffling_pairs_or_ids(spark, ratings):
    with shuffling_less_than(spark, 8):
        assert MessagePassingGraph.of(
            QuotientGraph.of(ratings, 1, count_repeats=True)
        ).n_links == math.comb(N_USERS, 2)
