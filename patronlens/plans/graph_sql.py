"""DuckDB reference queries for :mod:`patronlens.plans.graph`.

Betweenness is computed from its definition as a sum over all pairs, without Brandes-style dependency accumulation.
"""

from patronlens.plans.interactions_sql import USER_COOCCURRENCE, distinct_pairs_sql

WEIGHTED_LINKS = f"SELECT user_id_1 AS src, user_id_2 AS dst, n_shared FROM ({USER_COOCCURRENCE}) WHERE n_shared >= 4"


def _build_paths_cte(links_sql: str) -> str:
    """Build a ``WITH`` clause defining a graph's ``links``, ``arcs``, shortest ``paths`` and component ``members``."""
    return f"""
    WITH RECURSIVE links AS MATERIALIZED ({links_sql}),
    arcs AS MATERIALIZED (SELECT src, dst FROM links UNION ALL SELECT dst, src FROM links),
    paths(origin, vertex, distance, n_paths) USING KEY (origin, vertex) AS (
        SELECT DISTINCT src, src, 0, 1::BIGINT FROM arcs
        UNION ALL
        SELECT p.origin, dst, min(p.distance) + 1, sum(p.n_paths)::BIGINT
        FROM paths p JOIN arcs ON src = p.vertex
        ANTI JOIN recurring.paths seen ON seen.origin = p.origin AND seen.vertex = dst
        GROUP BY p.origin, dst),
    members AS (SELECT vertex AS user_id, min(origin) AS component, count(*) AS component_size FROM paths GROUP BY 1)"""


_GRAPH_CTE = _build_paths_cte(WEIGHTED_LINKS)

GRAPH_ADJACENCY = f"""{_GRAPH_CTE}
    SELECT src AS user_id, string_agg(dst, ',' ORDER BY dst) AS neighbours, count(*) AS degree FROM arcs GROUP BY src"""

# Enumerate every user-level edge first, and only then aggregate by the equivalence classes of its endpoints.
_REPEAT_GRAPH_CTE = """
    WITH RECURSIVE counted AS MATERIALIZED (
        SELECT user_id, business_id, count(*) AS n, count(*) OVER (PARTITION BY business_id) AS n_users
        FROM coreviews WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id, business_id),
    links AS MATERIALIZED (
        SELECT a.user_id AS src, b.user_id AS dst,
               if(sum(a.n * b.n) FILTER (a.n_users > 500) >= 4, 'crowd', 'twins') AS level
        FROM counted a JOIN counted b USING (business_id) WHERE src < dst GROUP BY src, dst HAVING sum(a.n * b.n) >= 4),
    classes AS MATERIALIZED (
        SELECT user_id, level, min(user_id) OVER alike AS class_id, count(*) OVER alike AS n_users
        FROM (SELECT level, user_id, list((business_id, least(n, 4)) ORDER BY business_id) AS pattern
              FROM counted JOIN (VALUES ('crowd', 500), ('twins', 1)) levels(level, bar) ON n_users > bar GROUP BY ALL)
        WINDOW alike AS (PARTITION BY level, pattern)),
    arcs AS MATERIALIZED (SELECT level, src, dst FROM links UNION ALL SELECT level, dst, src FROM links)"""

LINKS_COUNTING_REPEATS = f"""{_REPEAT_GRAPH_CTE}
    SELECT l.level, a.class_id AS src_class, b.class_id AS dst_class, a.n_users AS src_users, b.n_users AS dst_users,
           count(*) AS n_links
    FROM arcs l JOIN classes a ON a.level = l.level AND a.user_id = src
    JOIN classes b ON b.level = l.level AND b.user_id = dst
    WHERE (a.class_id, src) < (b.class_id, dst) GROUP BY ALL"""

LINK_CLASS_MEMBERS = f"""{_REPEAT_GRAPH_CTE}
    SELECT user_id, level, class_id FROM classes SEMI JOIN arcs ON arcs.level = classes.level AND src = user_id"""

NETWORKS_COUNTING_REPEATS = f"""{_REPEAT_GRAPH_CTE},
    lowest(user_id, component) USING KEY (user_id) AS (
        SELECT DISTINCT src, src FROM arcs
        UNION ALL
        SELECT dst, min(fresh.component) FROM lowest fresh JOIN arcs ON src = fresh.user_id
        JOIN recurring.lowest known ON known.user_id = dst WHERE fresh.component < known.component GROUP BY dst)
    SELECT user_id, count(*) AS degree, component, count(*) OVER (PARTITION BY component) AS component_size
    FROM lowest JOIN arcs ON src = user_id GROUP BY user_id, component"""

CONNECTED_COMPONENTS = f"{_GRAPH_CTE} SELECT * FROM members"

SHORTEST_PATH_COUNTS = f"""{_GRAPH_CTE}
    SELECT origin AS source_id, vertex AS target_id, distance, n_paths FROM paths WHERE distance > 0"""

_BETWEENNESS_QUERY = """
    SELECT src, dst, sum(head.n_paths * tail.n_paths / whole.n_paths) AS betweenness
    FROM links JOIN paths head ON head.vertex = src JOIN paths tail ON tail.origin = dst
    JOIN paths whole ON whole.origin = head.origin AND whole.vertex = tail.vertex
    WHERE head.distance + 1 + tail.distance = whole.distance GROUP BY src, dst"""

EDGE_BETWEENNESS = f"{_GRAPH_CTE} {_BETWEENNESS_QUERY}"

BETWEENNESS_AFTER_TOP_CUTS = f"""
    WITH kept AS MATERIALIZED ({_GRAPH_CTE}
        SELECT src, dst, betweenness AS betweenness_before FROM ({_BETWEENNESS_QUERY}) JOIN members ON user_id = src
        QUALIFY row_number() OVER (PARTITION BY component ORDER BY round(betweenness, 6) DESC, src, dst) > 1)
    SELECT src, dst, betweenness_before, betweenness AS betweenness_after
    FROM kept JOIN ({_build_paths_cte("SELECT src, dst FROM kept")} {_BETWEENNESS_QUERY}) USING (src, dst)"""

ACQUAINTANCE_PATH_COUNTS = f"""
    FROM ({SHORTEST_PATH_COUNTS}) SEMI JOIN ({USER_COOCCURRENCE}) ON source_id = user_id_1 AND target_id = user_id_2"""

# Remove each vertex in turn, and label every other vertex with the smallest neighbour of the removed vertex
# that it can still reach.
_VERTEX_REMOVAL_CTE = f"""{_GRAPH_CTE},
    parts(lost, vertex, part) USING KEY (lost, vertex) AS (
        SELECT src, dst, dst FROM arcs
        UNION ALL
        SELECT fresh.lost, dst, min(fresh.part) FROM parts fresh JOIN arcs ON src = fresh.vertex AND dst <> fresh.lost
        LEFT JOIN recurring.parts known ON known.lost = fresh.lost AND known.vertex = dst
        WHERE known.part IS NULL OR fresh.part < known.part GROUP BY fresh.lost, dst)"""

CUT_USER_IMPACT = f"""{_VERTEX_REMOVAL_CTE}
    SELECT user_id, component, count(*) AS n_parts, (sum(n) - max(n))::BIGINT AS n_cut_off,
           ((sum(n) * sum(n) - sum(n * n)) // 2)::BIGINT AS n_pairs_cut
    FROM (SELECT lost AS user_id, count(*) AS n FROM parts GROUP BY lost, part) JOIN members USING (user_id)
    GROUP BY user_id, component HAVING n_parts > 1"""

# Two edges that share a vertex lie on a common cycle if their other endpoints stay connected once it is removed.
WEAK_POINTS = f"""{_VERTEX_REMOVAL_CTE},
    ends AS MATERIALIZED (
        SELECT list_sort([lost, vertex]) AS link, lost, part, count(DISTINCT part) OVER (PARTITION BY lost) > 1 AS is_cut
        FROM parts SEMI JOIN arcs ON src = lost AND dst = vertex),
    blocks(link, block) USING KEY (link) AS (
        SELECT DISTINCT link, link FROM ends
        UNION ALL
        SELECT b.link, min(fresh.block) FROM blocks fresh JOIN ends a USING (link) JOIN ends b USING (lost, part)
        JOIN recurring.blocks known ON known.link = b.link WHERE fresh.block < known.block GROUP BY b.link),
    sized AS (SELECT *, count(DISTINCT lost) OVER (PARTITION BY block) AS block_users FROM blocks JOIN ends USING (link))
    SELECT link[1] AS src, link[2] AS dst, block[1] AS block_src, block[2] AS block_dst, block_users,
           block_users = 2 AS is_bridge, arg_min(is_cut, lost) AS src_is_cut, arg_max(is_cut, lost) AS dst_is_cut
    FROM sized GROUP BY link, block, block_users"""

USER_CENTRALITY = f"""{_GRAPH_CTE},
    passing AS (
        SELECT head.vertex, sum(head.n_paths * tail.n_paths / whole.n_paths) AS betweenness
        FROM paths head JOIN paths tail ON tail.origin = head.vertex AND head.origin < tail.vertex
        JOIN paths whole ON whole.origin = head.origin AND whole.vertex = tail.vertex
        WHERE head.distance > 0 AND tail.distance > 0 AND head.distance + tail.distance = whole.distance
        GROUP BY 1)
    SELECT vertex AS user_id, count(*) FILTER (distance = 1) AS degree, count(*) - 1 AS n_reachable,
           n_reachable / sum(distance) AS closeness, coalesce(any_value(betweenness), 0) AS betweenness
    FROM paths LEFT JOIN passing USING (vertex) GROUP BY vertex"""

NETWORK_FAVOURITE_BUSINESSES = f"""{_GRAPH_CTE}
    SELECT component, row_number() OVER (PARTITION BY component ORDER BY count(*) DESC, business_id)::INTEGER AS place,
           business_id, count(*) AS n_users, count(*) / component_size AS member_share
    FROM members JOIN {distinct_pairs_sql("coreviews")} USING (user_id)
    GROUP BY component, component_size, business_id QUALIFY place <= 3"""

HOME_STATE_MODULARITY = f"""{_GRAPH_CTE},
    homes AS (
        SELECT user_id, state FROM coreviews JOIN businesses USING (business_id) WHERE state <> ''
        GROUP BY user_id, state
        QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT business_id) DESC, state) = 1),
    ends AS (
        SELECT src, coalesce(a.state, 'unknown') AS home_state, coalesce(b.state, 'unknown') AS other,
               count(*) OVER () / 2 AS m
        FROM arcs LEFT JOIN homes a ON a.user_id = src LEFT JOIN homes b ON b.user_id = dst)
    SELECT home_state, count(DISTINCT src) AS n_users, count(*) FILTER (other = home_state) // 2 AS inner_links,
           count(*) AS degree_sum, inner_links / m - (degree_sum / (2 * m)) ** 2 AS contribution
    FROM ends GROUP BY home_state, m"""

_LABEL_PROPAGATION_CTE = """
    voters AS MATERIALIZED (SELECT src, dst FROM arcs UNION SELECT src, src FROM arcs),
    labelled(iteration, user_id, community) AS (
        SELECT DISTINCT 0, src, src FROM arcs
        UNION ALL
        SELECT iteration + 1, src, community FROM labelled JOIN voters ON dst = user_id WHERE iteration < 10
        GROUP BY iteration, src, community
        QUALIFY row_number() OVER (PARTITION BY src ORDER BY count(*) DESC, community) = 1),
    propagated AS MATERIALIZED (SELECT user_id, community FROM labelled WHERE iteration = 10)"""

LABEL_PROPAGATION_COMMUNITIES = f"""{_GRAPH_CTE}, {_LABEL_PROPAGATION_CTE}
    SELECT user_id, community, count(*) OVER (PARTITION BY community) AS community_size FROM propagated"""

COMMUNITIES_COUNTING_REPEATS = f"""{_REPEAT_GRAPH_CTE}, {_LABEL_PROPAGATION_CTE},
    scores AS (
        SELECT a.community, count(DISTINCT src) AS community_size,
               count(*) FILTER (a.community = b.community) // 2 AS inner_links,
               inner_links / m - (count(*) / (2 * m)) ** 2 AS contribution
        FROM (SELECT src, dst, count(*) OVER () / 2 AS m FROM arcs)
        JOIN propagated a ON a.user_id = src JOIN propagated b ON b.user_id = dst GROUP BY a.community, m)
    SELECT user_id, community, community_size, inner_links, contribution FROM propagated JOIN scores USING (community)"""


def _build_repeat_paths_query(query_suffix: str) -> str:
    """Prefix ``query_suffix`` with :func:`_build_paths_cte` for the graph that counts repeated reviews."""
    return f"WITH kept AS MATERIALIZED ({_REPEAT_GRAPH_CTE} FROM links) FROM ({_build_paths_cte('FROM kept')} {query_suffix})"


PATHS_COUNTING_REPEATS = _build_repeat_paths_query(""",
    sources AS (
        SELECT src AS origin FROM arcs JOIN members ON user_id = src GROUP BY component, src
        QUALIFY row_number() OVER (PARTITION BY component ORDER BY count(*) DESC, src) = 1)
    SELECT origin AS source_id, vertex AS target_id, distance, n_paths
    FROM paths JOIN sources USING (origin) WHERE distance > 0""")

CENTRALITY_COUNTING_REPEATS = _build_repeat_paths_query(""",
    sources AS (
        SELECT user_id AS origin, greatest(component_size / 32, 1) AS weight FROM members
        QUALIFY row_number() OVER (PARTITION BY component ORDER BY md5(user_id), user_id) <= 32),
    sampled AS MATERIALIZED (FROM paths JOIN sources USING (origin) WHERE distance > 0),
    passing AS (
        SELECT head.vertex, sum(head.weight * head.n_paths * tail.n_paths / whole.n_paths) / 2 AS betweenness
        FROM sampled head JOIN paths tail ON tail.origin = head.vertex
        JOIN sampled whole ON whole.origin = head.origin AND whole.vertex = tail.vertex
        WHERE tail.distance > 0 AND head.distance + tail.distance = whole.distance GROUP BY 1)
    SELECT vertex AS user_id, count(*) / sum(distance) AS est_closeness,
           coalesce(any_value(betweenness), 0) AS est_betweenness
    FROM sampled LEFT JOIN passing USING (vertex) GROUP BY vertex""")

GRAPH_THRESHOLD_SWEEP = f"""
    WITH RECURSIVE thresholds AS (SELECT unnest(range(2, 9))::INTEGER AS threshold),
    arcs AS MATERIALIZED (
        SELECT threshold, unnest([user_id_1, user_id_2]) AS src, unnest([user_id_2, user_id_1]) AS dst
        FROM ({USER_COOCCURRENCE}) JOIN thresholds ON n_shared >= threshold),
    lowest(threshold, vertex, component) USING KEY (threshold, vertex) AS (
        SELECT DISTINCT threshold, src, src FROM arcs
        UNION ALL
        SELECT a.threshold, dst, min(fresh.component)
        FROM lowest fresh JOIN arcs a ON a.threshold = fresh.threshold AND src = fresh.vertex
        JOIN recurring.lowest known ON known.threshold = a.threshold AND known.vertex = dst
        WHERE fresh.component < known.component GROUP BY a.threshold, dst),
    networks AS (
        SELECT a.threshold, count(*) // 2 AS n_links, count(DISTINCT src) AS n_users
        FROM arcs a JOIN lowest l ON l.threshold = a.threshold AND vertex = src GROUP BY a.threshold, component)
    SELECT threshold, coalesce(sum(n.n_links), 0)::BIGINT AS n_links, coalesce(sum(n.n_users), 0)::BIGINT AS n_users,
           count(n.n_users) AS n_components, coalesce(max(n.n_users), 0) AS largest_component
    FROM thresholds LEFT JOIN networks n USING (threshold) GROUP BY threshold"""
