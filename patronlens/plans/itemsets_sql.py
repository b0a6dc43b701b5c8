"""DuckDB reference queries for :mod:`patronlens.plans.itemsets`."""

from patronlens.plans.interactions_sql import WATCHED_ITEMS, distinct_pairs_sql

ITEMSET_COLUMNS = (
    "array_to_string(items, ',') AS itemset, len(items)::INTEGER AS set_size"
)


def build_frequent_cte(baskets_sql: str) -> str:
    """Build a ``WITH`` clause defining ``frequent(scope, items, support)``.

    ``baskets_sql`` must select the scope, basket, item and minimum support, in that order.
    """
    return f"""
        WITH RECURSIVE baskets(scope, basket, item, needed) AS MATERIALIZED (SELECT DISTINCT * FROM ({baskets_sql})),
        grown(scope, items, holders) AS (
            SELECT scope, [item], list(basket) FROM baskets GROUP BY scope, item HAVING count(*) >= min(needed)
            UNION ALL
            SELECT scope, list_append(items, item), list(basket)
            FROM (SELECT scope, items, unnest(holders) AS basket FROM grown) JOIN baskets USING (scope, basket)
            WHERE item > items[-1] GROUP BY scope, items, item HAVING count(*) >= min(needed)),
        frequent AS MATERIALIZED (SELECT scope, items, len(holders) AS support FROM grown)"""


_VISITS = distinct_pairs_sql("visits")
_FREQUENT_CTE = build_frequent_cte(f"SELECT 0, user_id, business_id, 8 FROM {_VISITS}")

FREQUENT_ITEMSETS = f"{_FREQUENT_CTE} SELECT {ITEMSET_COLUMNS}, support FROM frequent"

FREQUENT_SET_CENSUS = f"""{build_frequent_cte(f"SELECT 0, user_id, business_id, 5 FROM {_VISITS}")}
    SELECT len(items)::INTEGER AS set_size, support, count(*) AS n_sets FROM frequent GROUP BY ALL"""

_TOP_STATE_BUSINESSES = f"""(
    SELECT state, business_id FROM {_VISITS}
    JOIN (SELECT DISTINCT business_id, state FROM businesses WHERE state IS NOT NULL) USING (business_id)
    GROUP BY state, business_id QUALIFY row_number() OVER (PARTITION BY state ORDER BY count(*) DESC, business_id) <= 5)"""

LEADING_SET_SUPPORT = f"""
    {build_frequent_cte(f"SELECT state, user_id, business_id, 1 FROM {_VISITS} JOIN {_TOP_STATE_BUSINESSES} USING (business_id)")}
    SELECT scope AS state, {ITEMSET_COLUMNS}, support FROM frequent WHERE len(items) > 1"""

WATCHED_SET_SUPPORT = f"""
    SELECT set_id, set_size, count(*) AS support
    FROM (SELECT set_id, set_size FROM {WATCHED_ITEMS} JOIN {_VISITS} USING (business_id)
          GROUP BY set_id, set_size, user_id HAVING count(*) = set_size)
    GROUP BY ALL"""

EXTEND_FREQUENT_PAIRS = f"""{_FREQUENT_CTE}
    SELECT a.items[1] AS business_id_1, a.items[2] AS business_id_2, b.items[2] AS business_id_3
    FROM frequent a JOIN frequent b ON a.items[1] = b.items[1] AND a.items[2] < b.items[2]
    WHERE len(a.items) = 2 AND len(b.items) = 2"""


def son_itemsets_sql(pairs_sql: str) -> str:
    """Build the query for SON candidate itemsets, using two chunks and a minimum support of 8.

    ``pairs_sql`` must select the basket ID and item, in that order.
    """
    chunked_sql = f"""(
        SELECT *, 8 * count(DISTINCT owner) OVER (PARTITION BY chunk) / count(DISTINCT owner) OVER () AS quota
        FROM (SELECT DISTINCT greatest(unicode(owner), 0) % 2 AS chunk, * FROM ({pairs_sql}) held(owner, item)))"""
    return f"""{build_frequent_cte(f"SELECT chunk, owner, item, ceil(quota) FROM {chunked_sql}")},
        candidates AS (
            SELECT items FROM frequent
            UNION
            SELECT [item] FROM {chunked_sql} GROUP BY chunk, item HAVING count(*) >= floor(min(quota)))
        SELECT {ITEMSET_COLUMNS}, count(*) AS support, count(*) >= 8 AS is_frequent
        FROM (SELECT items FROM (SELECT items, unnest(items) AS item FROM candidates) JOIN baskets USING (item)
              GROUP BY items, basket HAVING count(*) = len(items))
        GROUP BY items"""


CHUNK_CANDIDATE_SETS = son_itemsets_sql(f"SELECT user_id, business_id FROM {_VISITS}")

CLOSED_BUSINESS_SETS = f"""{_FREQUENT_CTE}
    SELECT {ITEMSET_COLUMNS}, support, best_superset IS NULL AS is_maximal
    FROM (SELECT a.items, a.support, max(b.support) AS best_superset
          FROM frequent a LEFT JOIN frequent b ON len(b.items) > len(a.items) AND list_has_all(b.items, a.items)
          GROUP BY ALL)
    WHERE best_superset IS DISTINCT FROM support"""

ASSOCIATION_RULES = f"""{_FREQUENT_CTE}
    SELECT array_to_string(x.items, ',') AS antecedent, whole.item AS consequent, whole.support,
           whole.support / x.support AS confidence,
           confidence * (SELECT count(DISTINCT basket) FROM baskets) / y.support AS lift
    FROM (SELECT items, unnest(items) AS item, support FROM frequent) whole
    JOIN frequent x ON x.items = [other FOR other IN whole.items IF other <> whole.item]
    JOIN frequent y ON y.items = [whole.item]
    WHERE confidence >= 0.5"""

BASKET_SUGGESTIONS = f"""
    WITH visited AS {_VISITS},
    pointers AS (
        SELECT x.business_id AS origin, y.business_id, count(*) / any_value(x.n) AS confidence
        FROM (SELECT *, count(*) OVER (PARTITION BY business_id) AS n FROM visited) x JOIN visited y USING (user_id)
        GROUP BY ALL HAVING count(*) >= 8 AND confidence >= 0.5),
    pointed AS (
        SELECT user_id, p.business_id, max(confidence) AS confidence
        FROM visited v JOIN pointers p ON p.origin = v.business_id GROUP BY ALL)
    SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, business_id)::INTEGER AS place,
           business_id, confidence
    FROM pointed ANTI JOIN visited USING (user_id, business_id) QUALIFY place <= 3"""

_STATE_BASKETS = """
    SELECT state, user_id, business_id, 6 FROM reviews JOIN businesses USING (business_id)
    WHERE user_id IS NOT NULL AND state IS NOT NULL"""

STATE_FREQUENT_SETS = f"{build_frequent_cte(_STATE_BASKETS)} SELECT scope AS state, {ITEMSET_COLUMNS}, support FROM frequent"
