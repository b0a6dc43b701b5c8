"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DEDUP = r"""
WITH contents AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept, sha256(content) AS text_sha256
FROM contents WINDOW copies AS (PARTITION BY content)"""

URL_FILTER = """
WITH rules(host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')),
addresses AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1"""

SUBSTRING_DEDUP = r"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM words),
marked AS (
    SELECT *, place + 19 <= n AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM marked)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""

_LOWERCASE_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

DECONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item, {_LOWERCASE_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
item_windows AS (
    SELECT item, width, words[place:place + width - 1] AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items WHERE width > 0)),
ahead AS (
    SELECT doc_id, place, unnest((SELECT list(DISTINCT width) FROM item_windows)) AS width,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)),
hits AS (
    SELECT doc_id, item, unnest(range(place, place + a.width)) AS hit
    FROM ahead a JOIN item_windows i ON a.width = i.width AND words[1:a.width] = passage)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(hit) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id"""

# Covers only the license scan columns that are derived from plain license mentions.
LICENSE_MENTIONS = f"""
WITH texts AS (SELECT doc_id, {_LOWERCASE_WORDS_SQL} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts),
labelled AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onwards = 'license' THEN word
        WHEN [word, lead(word) OVER onwards, lead(word, 2) OVER onwards] = ['general', 'public', 'license'] THEN 'gpl'
        END AS label
    FROM words WINDOW onwards AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
       min(place) FILTER (label IS NOT NULL) AS first_word, max(place) FILTER (label IS NOT NULL) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM documents LEFT JOIN labelled USING (doc_id) GROUP BY doc_id"""
