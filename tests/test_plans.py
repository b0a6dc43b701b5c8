"""Compare each SQL-expressible analysis with its DuckDB query, and with a Python reference on edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from functools import wraps

import pytest

from patronlens.operators.graph.components import Networks
from patronlens.operators.graph.links import build_cooccurrence_graph
from patronlens.operators.graph.paths import edge_betweenness
from patronlens.operators.interactions import get_distinct_pairs
from patronlens.operators.prediction.averages import predict_user_mean
from patronlens.plans import (
    graph,
    graph_sql,
    interactions,
    interactions_sql,
    itemsets,
    itemsets_sql,
    predictions,
    predictions_sql,
    reviews,
    reviews_sql,
    similarity,
    similarity_sql,
)
from patronlens.sources.tables import read_table, read_tables
from tests.plain_results import ReferenceResults
from tests.support import assert_matches_sql, assert_rows, get_data_dir

SQL_BY_ANALYSIS = {
    reviews.audit_review_inputs: reviews_sql.AUDIT_REVIEW_INPUTS,
    reviews.review_profile: reviews_sql.REVIEW_PROFILE,
    reviews.review_stats_by_key: reviews_sql.REVIEW_STATS_BY_KEY,
    reviews.state_ranking: reviews_sql.STATE_RANKING,
    reviews.top_states: reviews_sql.TOP_STATES,
    reviews.top_businesses_per_state: reviews_sql.TOP_BUSINESSES_PER_STATE,
    reviews.export_state_interactions: reviews_sql.EXPORT_STATE_INTERACTIONS,
    interactions.merge_repeated_ratings: interactions_sql.MERGE_REPEATED_RATINGS,
    interactions.upsert_ratings_from_reviews: interactions_sql.UPSERT_RATINGS_FROM_REVIEWS,
    interactions.build_id_dictionaries: interactions_sql.BUILD_ID_DICTIONARIES,
    interactions.extend_id_dictionaries: interactions_sql.EXTEND_ID_DICTIONARIES,
    interactions.encode_and_decode_ratings: interactions_sql.ENCODE_AND_DECODE_RATINGS,
    interactions.build_baskets: interactions_sql.BUILD_BASKETS,
    interactions.rating_vectors: interactions_sql.RATING_VECTORS,
    interactions.user_cooccurrence: interactions_sql.USER_COOCCURRENCE,
    interactions.corated_stars: interactions_sql.CORATED_STARS,
    itemsets.frequent_itemsets: itemsets_sql.FREQUENT_ITEMSETS,
    itemsets.frequent_set_census: itemsets_sql.FREQUENT_SET_CENSUS,
    itemsets.leading_set_support: itemsets_sql.LEADING_SET_SUPPORT,
    itemsets.watched_set_support: itemsets_sql.WATCHED_SET_SUPPORT,
    itemsets.extend_frequent_pairs: itemsets_sql.EXTEND_FREQUENT_PAIRS,
    itemsets.chunk_candidate_sets: itemsets_sql.CHUNK_CANDIDATE_SETS,
    itemsets.closed_business_sets: itemsets_sql.CLOSED_BUSINESS_SETS,
    itemsets.association_rules: itemsets_sql.ASSOCIATION_RULES,
    itemsets.basket_suggestions: itemsets_sql.BASKET_SUGGESTIONS,
    itemsets.state_frequent_sets: itemsets_sql.STATE_FREQUENT_SETS,
    similarity.characteristic_matrix: similarity_sql.CHARACTERISTIC_MATRIX,
    similarity.minhash_signatures: similarity_sql.MINHASH_SIGNATURES,
    similarity.lsh_shared_buckets: similarity_sql.LSH_SHARED_BUCKETS,
    similarity.lsh_candidate_pairs: similarity_sql.LSH_CANDIDATE_PAIRS,
    similarity.lsh_similar_businesses: similarity_sql.LSH_SIMILAR_BUSINESSES,
    similarity.lsh_recall_report: similarity_sql.LSH_RECALL_REPORT,
    similarity.exact_similar_businesses: similarity_sql.EXACT_SIMILAR_BUSINESSES,
    similarity.similar_users: similarity_sql.SIMILAR_USERS,
    similarity.nearest_businesses: similarity_sql.NEAREST_BUSINESSES,
    similarity.similar_business_groups: similarity_sql.SIMILAR_BUSINESS_GROUPS,
    similarity.refresh_similar_businesses: similarity_sql.REFRESH_SIMILAR_BUSINESSES,
    predictions.classify_test_pairs: predictions_sql.CLASSIFY_TEST_PAIRS,
    predictions.user_pearson_weights: predictions_sql.USER_PEARSON_WEIGHTS,
    predictions.item_pearson_weights: predictions_sql.ITEM_PEARSON_WEIGHTS,
    predictions.item_neighbours: predictions_sql.ITEM_NEIGHBOURS,
    predictions.fallback_predictions: predictions_sql.FALLBACK_PREDICTIONS,
    predictions.top_neighbour_predictions: predictions_sql.TOP_NEIGHBOUR_PREDICTIONS,
    predictions.similar_business_predictions: predictions_sql.SIMILAR_BUSINESS_PREDICTIONS,
    predictions.state_cf_predictions: predictions_sql.STATE_CF_PREDICTIONS,
    predictions.prediction_error_report: predictions_sql.PREDICTION_ERROR_REPORT,
    predictions.train_test_split_job: predictions_sql.TRAIN_TEST_SPLIT,
    predictions.recommendation_backtest_job: predictions_sql.RECOMMENDATION_BACKTEST,
    graph.graph_adjacency: graph_sql.GRAPH_ADJACENCY,
    graph.links_counting_repeats: graph_sql.LINKS_COUNTING_REPEATS,
    graph.link_class_members: graph_sql.LINK_CLASS_MEMBERS,
    graph.networks_counting_repeats: graph_sql.NETWORKS_COUNTING_REPEATS,
    graph.communities_counting_repeats: graph_sql.COMMUNITIES_COUNTING_REPEATS,
    graph.paths_counting_repeats: graph_sql.PATHS_COUNTING_REPEATS,
    graph.centrality_counting_repeats: graph_sql.CENTRALITY_COUNTING_REPEATS,
    graph.connected_components: graph_sql.CONNECTED_COMPONENTS,
    graph.graph_threshold_sweep: graph_sql.GRAPH_THRESHOLD_SWEEP,
    graph.network_favourite_businesses: graph_sql.NETWORK_FAVOURITE_BUSINESSES,
    graph.shortest_path_counts: graph_sql.SHORTEST_PATH_COUNTS,
    graph.acquaintance_path_counts: graph_sql.ACQUAINTANCE_PATH_COUNTS,
    graph.cut_user_impact: graph_sql.CUT_USER_IMPACT,
    graph.betweenness_after_top_cuts: graph_sql.BETWEENNESS_AFTER_TOP_CUTS,
    graph.user_centrality: graph_sql.USER_CENTRALITY,
    graph.home_state_modularity: graph_sql.HOME_STATE_MODULARITY,
    graph.label_propagation_communities: graph_sql.LABEL_PROPAGATION_COMMUNITIES,
}


def make_prediction_analysis(predictor):
    @wraps(predictor)
    def run_analysis(spark, folder):
        train, pairs = read_tables(spark, folder, "ratings", "test_pairs")
        return predictor(train, get_distinct_pairs(pairs))

    return run_analysis


def link_betweenness(spark, folder):
    component_graph = Networks.of(
        build_cooccurrence_graph(read_table(spark, folder, "coreviews"), 4)
    )
    return edge_betweenness(component_graph).select("src", "dst", "betweenness")


SQL_BY_ANALYSIS |= {
    make_prediction_analysis(predict_user_mean): predictions_sql.USER_MEAN_PREDICTIONS,
    link_betweenness: graph_sql.EDGE_BETWEENNESS,
}


@pytest.fixture(scope="module")
def comparisons(spark, odd_dir, request):
    """Run the selected comparisons in a thread pool, since a single job on small tables leaves most cores idle."""

    def compare(analysis, tables):
        data_dir = odd_dir if tables == "odd_rows" else get_data_dir(tables)
        result = analysis(spark, data_dir)
        if tables == "odd_rows":
            assert_rows(
                result, getattr(ReferenceResults(data_dir), analysis.__name__)()
            )
        return assert_matches_sql(result, data_dir, SQL_BY_ANALYSIS[analysis])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_matches_sql
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["analysis"], case["tables"]): pool.submit(compare, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sf0.01", "odd_rows"])
@pytest.mark.parametrize("analysis", SQL_BY_ANALYSIS)
def test_matches_sql(comparisons, analysis, tables):
    n_rows = comparisons[analysis, tables].result()
    assert n_rows > 0
