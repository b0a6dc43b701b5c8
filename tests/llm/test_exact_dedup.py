"""Tests for exact deduplication."""

import hashlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, length

from patronlens.llm import queries, queries_sql
from patronlens.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates, md5
from tests.llm.brute_force import get_min_id, collapse_whitespace
from tests.llm.examples import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_data_dir,
    rows_of,
    settings,
)


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert (
        assert_matches_sql(
            queries.exact_dedup(spark, data_dir), data_dir, queries_sql.EXACT_DEDUP
        )
        > 0
    )


@pytest.mark.parametrize(
    "content_hash", [md5, lambda content: length(content) % 2], ids=["md5", "colliding"]
)
def test_groups_edge_case_rows_by_exact_content(odd_documents, content_hash):
    groups, expected = {}, []
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        groups.setdefault(collapse_whitespace(text), []).append(doc_id)
    for content, ids in groups.items():
        min_id, digest = get_min_id(ids), hashlib.sha256(content.encode()).hexdigest()
        expected += [
            (member_id, min_id, len(ids), i == ids.index(min_id), digest)
            for i, member_id in enumerate(ids)
        ]
    assert_rows(
        find_exact_duplicates(odd_documents, content_hash=content_hash), expected
    )

    deduplicated_df = drop_exact_duplicates(odd_documents, content_hash=content_hash)
    assert deduplicated_df.dtypes == odd_documents.dtypes
    rows = rows_of(deduplicated_df)
    assert set(rows) <= set(rows_of(odd_documents)) and len(rows) == len(groups)
    assert {collapse_whitespace(row[1]): row[0] for row in rows} == {
        text: get_min_id(ids) for text, ids in groups.items()
    }


def test_different_texts_with_same_id_are_not_merged(frame):
    documents_df = frame([(2, "a"), (2, "b"), (1, "a")], DOCUMENTS_SCHEMA)
    assert_rows(
        find_exact_duplicates(documents_df).drop("text_sha256"),
        [(2, 1, 2, False), (2, 2, 1, True), (1, 1, 2, True)],
    )
    assert_rows(drop_exact_duplicates(documents_df), [(1, "a"), (2, "b")])


def test_empty_input_returns_no_rows(no_documents):
    assert (
        find_exact_duplicates(no_documents).isEmpty()
        and drop_exact_duplicates(no_documents).isEmpty()
    )


def test_handles_skewed_duplicate_group(spark):
    documents_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'hot', string(id)) AS text"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        sizes_df = (
            find_exact_duplicates(documents_df)
            .groupBy("group_size")
            .agg(count_if("kept"), F.min("keep_id"))
        )
        assert_rows(sizes_df, [(1, 40_000, 0), (20_000, 1, 1)])
        assert drop_exact_duplicates(documents_df).count() == 40_001
