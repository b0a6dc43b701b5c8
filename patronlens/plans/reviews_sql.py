"""DuckDB reference queries for :mod:`patronlens.plans.reviews`."""


def build_review_profile_sql(reviews_sql: str) -> str:
    """Build the query for a single-row profile of the relation ``reviews_sql``."""

    def build_top_keys_sql(key_col: str) -> str:
        return f"""(
            SELECT coalesce(string_agg(id || ':' || n, ',' ORDER BY n DESC, id), '')
            FROM (SELECT {key_col} AS id, count(*) AS n FROM {reviews_sql} WHERE {key_col} IS NOT NULL
                  GROUP BY 1 ORDER BY n DESC, id LIMIT 20))"""

    return f"""
        SELECT count(*) FILTER (useful > 0) AS n_review_useful, count(*) FILTER (stars = 5) AS n_review_5_star,
               max(length(text)) AS n_characters,
               count(DISTINCT user_id) AS n_user, {build_top_keys_sql("user_id")} AS top20_user,
               count(DISTINCT business_id) AS n_business, {build_top_keys_sql("business_id")} AS top20_business
        FROM {reviews_sql}"""


def build_state_ranking_sql(reviews_sql: str, businesses_sql: str) -> str:
    """Build the query that ranks states by average review stars."""
    return f"""
        SELECT *, row_number() OVER (ORDER BY stars DESC, state)::INTEGER AS place
        FROM (SELECT state, sum(stars) / count(*) AS stars, count(*) AS n_reviews
              FROM {reviews_sql} JOIN {businesses_sql} USING (business_id)
              WHERE isfinite(stars) AND state IS NOT NULL GROUP BY state)"""


REVIEW_PROFILE = build_review_profile_sql("reviews")

STATE_RANKING = build_state_ranking_sql("reviews", "businesses")

TOP_STATES = f"SELECT place, state, stars FROM ({STATE_RANKING}) WHERE place <= 5"

AUDIT_REVIEW_INPUTS = """
    UNPIVOT (
        SELECT count(*) FILTER (user_id IS NULL) AS null_user,
               count(*) FILTER (business_id IS NULL) AS null_business,
               count(*) FILTER (useful IS NULL) AS null_useful,
               count(*) FILTER (text IS NULL) AS null_text,
               count(*) FILTER (stars IS NULL OR NOT isfinite(stars)) AS unusable_stars,
               count(*) - count(DISTINCT review_id) AS repeated_delivery,
               count(*) FILTER (business_id IS NOT NULL AND n_listings IS NULL) AS unlisted_business,
               count(*) FILTER (n_listings > 1) AS multiply_listed_business
        FROM reviews
        LEFT JOIN (SELECT business_id, count(*) AS n_listings FROM businesses GROUP BY 1) USING (business_id))
    ON COLUMNS(*) INTO NAME finding VALUE n_rows"""

REVIEW_STATS_BY_KEY = """
    SELECT id_kind, id, count(*) AS n_reviews, count(*) FILTER (useful > 0) AS n_useful,
           count(*) FILTER (stars = 5) AS n_5_star, avg(stars) FILTER (isfinite(stars)) AS mean_stars,
           max(length(text)) AS n_characters
    FROM (SELECT 'user' AS id_kind, user_id AS id, * FROM reviews
          UNION ALL SELECT 'business', business_id, * FROM reviews)
    WHERE id IS NOT NULL GROUP BY id_kind, id"""

TOP_BUSINESSES_PER_STATE = """
    SELECT state, row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, business_id)::INTEGER AS place,
           business_id, count(*) AS n_reviews, avg(stars) FILTER (isfinite(stars)) AS mean_stars
    FROM reviews
    JOIN (SELECT DISTINCT business_id, state FROM businesses WHERE state IS NOT NULL) USING (business_id)
    GROUP BY state, business_id QUALIFY place <= 20"""

EXPORT_STATE_INTERACTIONS = """
    SELECT state, count(*) AS n_lines, count(DISTINCT user_id) AS n_users,
           count(DISTINCT business_id) AS n_businesses
    FROM reviews JOIN businesses USING (business_id)
    WHERE user_id IS NOT NULL AND state <> '' GROUP BY state"""
