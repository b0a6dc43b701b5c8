"""DuckDB reference queries for :mod:`patronlens.plans.interactions`, and subqueries shared with other modules."""

HAS_IDS = "user_id IS NOT NULL AND business_id IS NOT NULL"


def distinct_pairs_sql(table: str) -> str:
    """Return a subquery for the distinct user-business pairs in ``table``."""
    return f"(SELECT DISTINCT user_id, business_id FROM {table} WHERE {HAS_IDS})"


def distinct_ids_sql(table: str) -> str:
    """Return a subquery for the distinct ``(id_kind, id)`` pairs in ``table``."""
    return f"""(SELECT 'user' AS id_kind, user_id AS id FROM {table} WHERE {HAS_IDS}
                UNION SELECT 'business', business_id FROM {table} WHERE {HAS_IDS})"""


VALID_RATINGS = f"(SELECT * FROM ratings WHERE {HAS_IDS} AND isfinite(stars))"

LAST_RATINGS = f"(SELECT user_id, business_id, arg_max(stars, row_id) AS stars FROM {VALID_RATINGS} GROUP BY ALL)"

WATCHED_ITEMS = """(
    SELECT *, count(*) OVER (PARTITION BY set_id)::INTEGER AS set_size
    FROM (SELECT DISTINCT set_id, unnest(business_ids) AS business_id FROM watched_sets)
    WHERE business_id IS NOT NULL)"""

MERGE_REPEATED_RATINGS = f"""
    SELECT user_id, business_id, count(*) AS n_ratings, sum(stars) AS stars_sum,
           arg_max(stars, row_id) AS stars_last
    FROM {VALID_RATINGS} GROUP BY ALL"""

LATEST_RATINGS = f"""
    SELECT user_id, business_id, review_id, stars FROM reviews WHERE {HAS_IDS} AND isfinite(stars)
    QUALIFY row_number() OVER (
        PARTITION BY user_id, business_id ORDER BY posted_at DESC NULLS LAST, review_id DESC) = 1"""

UPSERT_RATINGS_FROM_REVIEWS = f"""
    SELECT user_id, business_id, coalesce(incoming.stars, kept.stars) AS stars,
           CASE WHEN kept.stars IS NULL THEN 'inserted'
                WHEN incoming.stars <> kept.stars THEN 'updated' ELSE 'unchanged' END AS outcome
    FROM {LAST_RATINGS} kept FULL JOIN ({LATEST_RATINGS}) incoming USING (user_id, business_id)"""

BUILD_ID_DICTIONARIES = f"""
    SELECT id_kind, id, row_number() OVER (PARTITION BY id_kind ORDER BY id) - 1 AS idx FROM {distinct_ids_sql("ratings")}"""

EXTEND_ID_DICTIONARIES = f"""
    SELECT id_kind, id, row_number() OVER (PARTITION BY id_kind ORDER BY is_new, id) - 1 AS idx, is_new
    FROM (SELECT *, false AS is_new FROM {distinct_ids_sql("ratings")}
          UNION ALL SELECT *, true FROM ({distinct_ids_sql("test_pairs")} EXCEPT {distinct_ids_sql("ratings")}))"""

ENCODE_AND_DECODE_RATINGS = f"""
    SELECT row_id, dense_rank() OVER (ORDER BY user_id) - 1 AS user_idx,
           dense_rank() OVER (ORDER BY business_id) - 1 AS business_idx, stars, user_id, business_id
    FROM ratings WHERE {HAS_IDS} QUALIFY isfinite(stars)"""

BUILD_BASKETS = f"""
    SELECT basket_kind, basket_id, string_agg(DISTINCT item, ',' ORDER BY item) AS members,
           count(DISTINCT item) AS n_members, count(*) AS n_rows, count(*) > 8 AS is_large
    FROM (SELECT 'user' AS basket_kind, user_id AS basket_id, business_id AS item FROM visits WHERE {HAS_IDS}
          UNION ALL SELECT 'business', business_id, user_id FROM visits WHERE {HAS_IDS})
    GROUP BY basket_kind, basket_id"""

RATING_VECTORS = f"""
    SELECT id_kind, id, string_agg(other || ':' || printf('%.1f', round(stars, 1)), ',' ORDER BY other) AS entries,
           count(*) AS n_entries, avg(stars) AS mean_stars
    FROM (SELECT 'user' AS id_kind, user_id AS id, business_id AS other, stars FROM {LAST_RATINGS}
          UNION ALL SELECT 'business', business_id, user_id, stars FROM {LAST_RATINGS})
    GROUP BY id_kind, id"""

USER_COOCCURRENCE = """
    SELECT a.user_id AS user_id_1, b.user_id AS user_id_2, count(DISTINCT business_id) AS n_shared,
           count(*) AS n_row_pairs
    FROM coreviews a JOIN coreviews b USING (business_id)
    WHERE a.user_id < b.user_id GROUP BY ALL HAVING n_shared >= 2"""

CORATED_STARS = f"""
    SELECT set_id, a.user_id, business_id_1, business_id_2, a.stars AS stars_1, b.stars AS stars_2
    FROM (SELECT set_id, min(business_id) AS business_id_1, max(business_id) AS business_id_2
          FROM {WATCHED_ITEMS} WHERE set_size = 2 GROUP BY set_id)
    JOIN {LAST_RATINGS} a ON a.business_id = business_id_1
    JOIN {LAST_RATINGS} b ON b.business_id = business_id_2 AND b.user_id = a.user_id"""
