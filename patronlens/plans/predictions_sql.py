"""DuckDB reference queries for :mod:`patronlens.plans.predictions`. Neighbours are enumerated exhaustively."""

from patronlens.plans.interactions_sql import (
    LAST_RATINGS,
    VALID_RATINGS,
    distinct_pairs_sql,
)
from patronlens.plans.similarity_sql import build_jaccard_sql

_TEST_PAIRS = distinct_pairs_sql("test_pairs")
_SUMMED_RATINGS = f"""(
    SELECT user_id, business_id, sum(stars) AS stars, count(*) AS n_rows FROM {VALID_RATINGS} GROUP BY ALL)"""


def _correlations_sql(ratings_sql: str, id_col: str, join_key: str) -> str:
    """Build a subquery of Pearson weights for all overlapping ordered pairs ``(id_1, id_2)``, including self-pairs."""
    return f"""(
        SELECT * EXCLUDE (r), CASE WHEN abs(r) < 1e-9 THEN 0 ELSE r END AS weight
        FROM (SELECT a.{id_col} AS id_1, b.{id_col} AS id_2, count(*) AS n_corated,
                     avg(a.stars) AS mean_1, avg(b.stars) AS mean_2,
                     CASE WHEN min(a.stars) < max(a.stars) AND min(b.stars) < max(b.stars)
                          THEN corr(a.stars, b.stars) END AS r
              FROM {ratings_sql} a JOIN {ratings_sql} b USING ({join_key}) GROUP BY 1, 2))"""


def _pairs_with_means_sql(ratings_sql: str, pairs_sql: str = _TEST_PAIRS) -> str:
    """Build a subquery adding user and business rating counts, means and a ``fallback`` prediction to each pair."""
    return f"""(
        SELECT *, coalesce(business_mean, user_mean, 2.5) AS fallback FROM {pairs_sql}
        LEFT JOIN (SELECT user_id, count(*) AS n_user, avg(stars) AS user_mean
                   FROM {ratings_sql} GROUP BY 1) USING (user_id)
        LEFT JOIN (SELECT business_id, count(*) AS n_business, avg(stars) AS business_mean
                   FROM {ratings_sql} GROUP BY 1) USING (business_id))"""


def _weighted_means_sql(weights_sql: str, qualify_clause: str = "") -> str:
    return f"""
        SELECT user_id, business_id, count(weight)::INTEGER AS n_neighbours,
               coalesce(sum(weight * stars) / sum(weight), any_value(fallback)) AS prediction
        FROM {_pairs_with_means_sql(LAST_RATINGS)}
        LEFT JOIN (SELECT user_id, p.business_id, stars, weight
                   FROM {_TEST_PAIRS} p JOIN {LAST_RATINGS} r USING (user_id)
                   JOIN ({weights_sql}) ON id_1 = p.business_id AND id_2 = r.business_id AND id_1 <> id_2
                   {qualify_clause}) USING (user_id, business_id)
        GROUP BY user_id, business_id"""


def _user_based_predictions_sql(ratings_sql: str, pairs_sql: str) -> str:
    return f"""
        SELECT user_id, business_id,
               CASE WHEN abs(pull) >= 1e-9 THEN least(greatest(user_mean + pull / mass, 0), 5)
                    ELSE coalesce(user_mean, 2.7) END AS prediction
        FROM {_pairs_with_means_sql(ratings_sql, pairs_sql)}
        LEFT JOIN (SELECT p.user_id, business_id, sum(weight * (stars - mean_2)) AS pull, sum(abs(weight)) AS mass
                   FROM {pairs_sql} p JOIN {ratings_sql} r USING (business_id)
                   JOIN {_correlations_sql(ratings_sql, "user_id", "business_id")} ON id_1 = p.user_id AND id_2 = r.user_id
                   GROUP BY ALL) USING (user_id, business_id)"""


_USER_WEIGHTS = _correlations_sql(LAST_RATINGS, "user_id", "business_id")
_ITEM_WEIGHTS = _correlations_sql(_SUMMED_RATINGS, "business_id", "user_id")

CLASSIFY_TEST_PAIRS = f"""
    SELECT user_id, business_id, count(*) AS n_requests, coalesce(n_user, 0) AS user_ratings,
           coalesce(n_business, 0) AS business_ratings,
           CASE WHEN n_user > 0 AND n_business > 0 THEN 'known' WHEN n_business > 0 THEN 'new_user'
                WHEN n_user > 0 THEN 'new_business' ELSE 'both_new' END AS coverage
    FROM test_pairs JOIN {_pairs_with_means_sql(VALID_RATINGS)} USING (user_id, business_id) GROUP BY ALL"""

USER_PEARSON_WEIGHTS = f"""
    SELECT id_1 AS user_id_1, id_2 AS user_id_2, n_corated, mean_1, mean_2, weight
    FROM {_USER_WEIGHTS} WHERE id_1 < id_2 AND n_corated >= 2"""

ITEM_PEARSON_WEIGHTS = f"""
    SELECT id_1 AS business_id_1, id_2 AS business_id_2, n_corated, nullif(weight, 0) AS weight
    FROM {_ITEM_WEIGHTS} WHERE id_1 < id_2 AND n_corated >= 2"""

ITEM_NEIGHBOURS = f"""
    SELECT user_id, p.business_id, r.business_id AS neighbour_id, n_rows, stars AS rating,
           coalesce(nullif(w.weight, 0), 2.5) AS weight
    FROM {_TEST_PAIRS} p JOIN {_SUMMED_RATINGS} r USING (user_id)
    LEFT JOIN {_ITEM_WEIGHTS} w ON id_1 = p.business_id AND id_2 = r.business_id
    WHERE r.business_id <> p.business_id AND p.business_id IN (SELECT business_id FROM {VALID_RATINGS})"""

FALLBACK_PREDICTIONS = f"""
    SELECT user_id, business_id, fallback AS prediction,
           CASE WHEN n_business > 0 THEN 'business' WHEN n_user > 0 THEN 'user' ELSE 'default' END AS basis
    FROM {_pairs_with_means_sql(VALID_RATINGS)}"""

USER_MEAN_PREDICTIONS = f"""
    SELECT user_id, business_id, coalesce(user_mean, 2.7) AS prediction FROM {_pairs_with_means_sql(LAST_RATINGS)}"""

USER_CF_PREDICTIONS = _user_based_predictions_sql(LAST_RATINGS, _TEST_PAIRS)

STATE_CF_PREDICTIONS = f"""
    WITH listings AS (SELECT DISTINCT business_id, state FROM businesses WHERE state <> ''),
    rated AS (
        SELECT user_id, state AS business_id, round(avg(stars)) AS stars
        FROM {LAST_RATINGS} JOIN listings USING (business_id) GROUP BY user_id, state),
    asked AS (SELECT DISTINCT user_id, state AS business_id FROM {_TEST_PAIRS} JOIN listings USING (business_id))
    SELECT user_id, business_id AS state, prediction FROM ({_user_based_predictions_sql("rated", "asked")})"""

ITEM_CF_PREDICTIONS = f"""
    SELECT user_id, business_id, CASE WHEN abs(pull) >= 1e-9 THEN abs(pull / mass) ELSE fallback END AS prediction
    FROM {_pairs_with_means_sql(VALID_RATINGS)}
    LEFT JOIN (SELECT user_id, business_id, sum(n_rows * weight * rating) AS pull, sum(n_rows * abs(weight)) AS mass
               FROM ({ITEM_NEIGHBOURS}) GROUP BY ALL) USING (user_id, business_id)"""

TOP_NEIGHBOUR_PREDICTIONS = _weighted_means_sql(
    f"""SELECT id_1, id_2, round(weight, 9) AS weight
        FROM {_correlations_sql(LAST_RATINGS, "business_id", "user_id")} WHERE weight > 0""",
    "QUALIFY row_number() OVER (PARTITION BY user_id, id_1 ORDER BY weight DESC, id_2) <= 10",
)

SIMILAR_BUSINESS_PREDICTIONS = _weighted_means_sql(
    f"""SELECT unnest([business_id_1, business_id_2]) AS id_1, unnest([business_id_2, business_id_1]) AS id_2,
               similarity AS weight
        FROM {build_jaccard_sql(VALID_RATINGS)} WHERE similarity >= 0.5"""
)

PREDICTION_ERROR_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS predictor, count(*) AS n_scored, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS mae,
           count(*) FILTER (round(miss, 6) <= 1) AS n_within_1
    FROM (SELECT abs(prediction - stars) AS miss
          FROM test_pairs JOIN ({predictions_sql}) USING (user_id, business_id) WHERE isfinite(stars))"""
    for name, predictions_sql in {
        "user_mean": USER_MEAN_PREDICTIONS,
        "user_cf": USER_CF_PREDICTIONS,
        "item_cf": ITEM_CF_PREDICTIONS,
        "fallback": FALLBACK_PREDICTIONS,
    }.items()
)

TRAIN_TEST_SPLIT = """
    WITH latest AS (
        FROM reviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND isfinite(stars)
        QUALIFY row_number() OVER (
            PARTITION BY user_id, business_id ORDER BY posted_at DESC NULLS LAST, review_id DESC) = 1),
    placed AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY posted_at DESC NULLS LAST, review_id DESC)
                  <= count(*) OVER (PARTITION BY user_id) // 5 AS is_late
        FROM latest)
    SELECT user_id, business_id, review_id, stars, if(is_late, 'test', 'train') AS split,
           bool_and(is_late) OVER (PARTITION BY business_id) AS is_cold
    FROM placed"""

# Brute force: this query scores every business for every user.
RECOMMENDATION_BACKTEST = """
    WITH pairs AS (
        SELECT user_id, business_id, min(posted_at) < TIMESTAMP '2023-07-01' AS is_before FROM reviews
        WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND posted_at IS NOT NULL GROUP BY ALL),
    history AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY business_id) AS size FROM pairs WHERE is_before),
    users AS (
        SELECT user_id, count(*) FILTER (NOT is_before) AS n_targets FROM pairs
        GROUP BY user_id HAVING n_targets > 0 AND bool_or(is_before)),
    similarities AS (
        SELECT a.business_id AS known, b.business_id, count(*) / (a.size + b.size - count(*)) AS score
        FROM history a JOIN history b USING (user_id) GROUP BY a.business_id, b.business_id, a.size, b.size),
    scores AS (
        SELECT 'popular' AS recommender, user_id, business_id, size AS score
        FROM users, (SELECT DISTINCT business_id, size FROM history)
        UNION ALL
        SELECT 'similar', user_id, s.business_id, max(score)
        FROM users JOIN history h USING (user_id) JOIN similarities s ON known = h.business_id GROUP BY ALL),
    lists AS (
        SELECT *, row_number() OVER (PARTITION BY recommender, user_id ORDER BY score DESC, business_id) AS place
        FROM scores LEFT JOIN pairs USING (user_id, business_id) WHERE is_before IS NOT TRUE QUALIFY place <= 10),
    outcomes AS (
        SELECT recommender, user_id, count(*) AS listed, count(is_before) AS hits,
               min(place) FILTER (NOT is_before) AS first_hit
        FROM lists GROUP BY ALL)
    SELECT recommender, count(user_id) AS n_users, coalesce(sum(listed), 0)::BIGINT AS n_listed,
           coalesce(sum(hits), 0)::BIGINT AS n_hits, coalesce(sum(hits / n_targets), 0) / nullif(n_users, 0) AS recall,
           coalesce(sum(1 / first_hit), 0) / nullif(n_users, 0) AS mrr
    FROM (VALUES ('popular'), ('similar')) names(recommender) LEFT JOIN users ON true
    LEFT JOIN outcomes USING (recommender, user_id) GROUP BY recommender"""
