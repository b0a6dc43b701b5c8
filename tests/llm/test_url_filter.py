"""Tests for URL filtering with allowlists and blocklists."""

import random

from patronlens.llm import queries, queries_sql
from patronlens.llm.url_filter import filter_urls
from tests.llm.examples import add_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, get_data_dir

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.1")
    assert (
        assert_matches_sql(
            queries.url_filter(spark, data_dir), data_dir, queries_sql.URL_FILTER
        )
        > 0
    )


def test_handles_edge_case_urls(frame):
    long_path = "/de/" + "x" * 100_000
    cases = [
        (
            1,
            "https://WWW.Example.ORG/es/a?x=/y#z",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            1,
            "https://WWW.Example.ORG/es/a?x=/y#z",
            "www.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            None,
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        (2, "http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (3, "http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (4, "http://example.org?/es/", "example.org", "", None, "allow"),
        (5, "http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (6, "x://É.com/de/\n://b.org/", "É.com", "/de/\n://b.org/", "com/de/", "block"),
        (7, f"ftp://com{long_path}", "com", long_path, "com/de/", "block"),
        (8, "example.com/de/", "", "", None, "allow"),
        (9, ":///de/", "", "/de/", None, "allow"),
        (10, "", "", "", None, "allow"),
        (11, None, "", "", None, "allow"),
    ]
    pages_df = add_conflicting_columns(frame([case[:2] for case in cases], PAGES))
    assert_rows(
        filter_urls(pages_df, frame(queries.URL_RULES, RULES)),
        [(case[0], *case[2:]) for case in cases],
    )


def test_nested_rules_match_brute_force_across_ranges(frame):
    rng = random.Random(0)

    def generate_address() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, 4))
        return (
            ".".join(labels),
            ("/" + "".join(rng.choices("x/!é𝄞", k=4)))[: rng.randint(0, 5)],
        )

    rules = [(*generate_address(), rng.choice(["allow", "block"])) for _ in range(200)]
    addresses = [generate_address() for _ in range(1500)]
    expected = []
    for page_id, (host, path) in enumerate(addresses):
        matching_rules = [
            (len(rule_host + prefix), len(rule_host), rule_host + prefix, verdict)
            for rule_host, prefix, verdict in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(prefix)
        ]
        expected.append(
            (page_id, host, path, *max(matching_rules, default=(None, "block"))[-2:])
        )
    pages_df = frame(
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(addresses)
        ],
        PAGES,
    )
    assert_rows(filter_urls(pages_df, frame(rules, RULES), default="block"), expected)


def test_handles_edge_case_rules_and_empty_tables(frame):
    pages_df = frame([(1, "http://a.org"), (2, "http://b.org/"), (3, "")], PAGES)
    rules_df = frame(
        [
            ("A.org", None, "block"),
            (None, "/", "block"),
            ("", "", "block"),
            ("b.org", "/", None),
        ],
        RULES,
    )
    assert_rows(
        filter_urls(pages_df, rules_df).select("page_id", "rule"),
        [(1, "a.org"), (2, None), (3, None)],
    )
    assert_rows(
        filter_urls(pages_df, frame([], RULES)).select("verdict"), [("allow",)] * 3
    )
    assert filter_urls(frame([], PAGES), rules_df).isEmpty()
