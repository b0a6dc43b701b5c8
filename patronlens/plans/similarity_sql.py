"""DuckDB reference queries for :mod:`patronlens.plans.similarity`. All overlapping pairs are compared."""

from patronlens.operators.minhash import MULTIPLIERS
from patronlens.plans.interactions_sql import distinct_pairs_sql


def build_jaccard_sql(
    table: str, id_col: str = "business_id", join_key: str = "user_id"
) -> str:
    """Build a subquery of all overlapping ``id_col`` pairs, with ``n_shared``, ``n_either`` and Jaccard ``similarity``."""
    return f"""(
        WITH sets AS (SELECT *, count(*) OVER (PARTITION BY {id_col}) AS n FROM {distinct_pairs_sql(table)})
        SELECT a.{id_col} AS {id_col}_1, b.{id_col} AS {id_col}_2, count(*) AS n_shared,
               any_value(a.n + b.n) - count(*) AS n_either, n_shared / n_either AS similarity
        FROM sets a JOIN sets b USING ({join_key}) WHERE a.{id_col} < b.{id_col} GROUP BY 1, 2)"""


_PAIR_ID_COLUMNS = "business_id_1, business_id_2"
_OVERLAPPING_PAIRS = build_jaccard_sql("ratings")
_SIMILAR_PAIRS = f"(SELECT * FROM {_OVERLAPPING_PAIRS} WHERE similarity >= 0.5)"
_MATRIX = f"""(
    SELECT business_id, dense_rank() OVER (ORDER BY user_id) - 1 AS x, count(DISTINCT user_id) OVER () AS m
    FROM {distinct_pairs_sql("ratings")})"""
_SIGNATURES = f"""(
    SELECT business_id, list(least_hash ORDER BY a) AS signature
    FROM (SELECT business_id, a, min((a * x + 1) % m) AS least_hash
          FROM (SELECT *, unnest({list(MULTIPLIERS)}) AS a FROM {_MATRIX}) GROUP BY ALL)
    GROUP BY business_id)"""
_BANDS = f"""(
    SELECT business_id, band::INTEGER AS band, signature[2 * band + 1] AS value_1, signature[2 * band + 2] AS value_2
    FROM (SELECT *, unnest(range(59)) AS band FROM {_SIGNATURES}))"""
_CANDIDATES = f"""(
    SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*)::INTEGER AS n_bands
    FROM {_BANDS} a JOIN {_BANDS} b USING (band, value_1, value_2)
    WHERE a.business_id < b.business_id GROUP BY ALL)"""

CHARACTERISTIC_MATRIX = f"""
    SELECT business_id, string_agg(x::VARCHAR, ',' ORDER BY x) AS members, count(*) AS n_members
    FROM {_MATRIX} GROUP BY business_id"""

MINHASH_SIGNATURES = f"SELECT business_id, array_to_string(signature, ',') AS signature FROM {_SIGNATURES}"

LSH_SHARED_BUCKETS = f"""
    SELECT band, value_1, value_2, count(*) AS n_businesses,
           string_agg(business_id, ',' ORDER BY business_id) AS members
    FROM {_BANDS} GROUP BY ALL HAVING count(*) > 1"""

LSH_CANDIDATE_PAIRS = f"""
    SELECT {_PAIR_ID_COLUMNS}, n_bands, coalesce(similarity, 0) AS similarity
    FROM {_CANDIDATES} LEFT JOIN {_OVERLAPPING_PAIRS} USING ({_PAIR_ID_COLUMNS})"""

LSH_SIMILAR_BUSINESSES = f"SELECT {_PAIR_ID_COLUMNS}, similarity FROM ({LSH_CANDIDATE_PAIRS}) WHERE similarity >= 0.5"

LSH_RECALL_REPORT = f"""
    SELECT (10 * n_shared // n_either)::INTEGER AS tenth, count(*) AS n_pairs, count(n_bands) AS n_found,
           n_found / n_pairs AS recall
    FROM {_SIMILAR_PAIRS} LEFT JOIN {_CANDIDATES} USING ({_PAIR_ID_COLUMNS}) GROUP BY tenth"""

EXACT_SIMILAR_BUSINESSES = (
    f"SELECT {_PAIR_ID_COLUMNS}, n_shared, similarity FROM {_SIMILAR_PAIRS}"
)

SIMILAR_USERS = f"""
    SELECT user_id_1, user_id_2, similarity
    FROM {build_jaccard_sql("ratings", "user_id", "business_id")} WHERE similarity >= 0.5"""

NEAREST_BUSINESSES = f"""
    SELECT business_id,
           row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, neighbour_id)::INTEGER AS place,
           neighbour_id, similarity
    FROM (SELECT unnest([{_PAIR_ID_COLUMNS}]) AS business_id, unnest([business_id_2, business_id_1]) AS neighbour_id, similarity
          FROM {_OVERLAPPING_PAIRS})
    QUALIFY place <= 5"""

SIMILAR_BUSINESS_GROUPS = f"""
    WITH RECURSIVE arcs AS MATERIALIZED (
        SELECT unnest([{_PAIR_ID_COLUMNS}]) AS src, unnest([business_id_2, business_id_1]) AS dst FROM {_SIMILAR_PAIRS}),
    reached(business_id, other) AS (
        SELECT src, src FROM arcs UNION SELECT business_id, dst FROM reached JOIN arcs ON src = other)
    SELECT business_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY business_id"""

REFRESH_SIMILAR_BUSINESSES = f"""
    SELECT {_PAIR_ID_COLUMNS}, earlier.similarity AS old_similarity, later.similarity AS new_similarity,
           CASE WHEN old_similarity IS NULL THEN 'added' WHEN new_similarity IS NULL THEN 'removed'
                WHEN old_similarity <> new_similarity THEN 'changed' ELSE 'unchanged' END AS outcome
    FROM {_SIMILAR_PAIRS} earlier
    FULL JOIN (SELECT * FROM {build_jaccard_sql("(FROM ratings UNION ALL FROM test_pairs)")} WHERE similarity >= 0.5) later
    USING ({_PAIR_ID_COLUMNS})"""
