"""Tests that Bloom filter pruning limits joins to candidate documents."""

import pytest
from pyspark.sql.functions import col, xxhash64

from patronlens.llm.groups import (
    BLOOM_FILTER_WORDS,
    keep_first_per_group,
    split_by_bloom_filter,
)
from tests.support import rows_of, track_rows_shuffled


@pytest.mark.parametrize(
    ("n_words", "most_mistaken"), [(BLOOM_FILTER_WORDS, 0), (64, 100), (1, 10_000)]
)
def test_bloom_filter_split_preserves_all_rows_at_any_size(
    spark, n_words, most_mistaken
):
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS id", "id AS number")
    true_matches = {(number or None, number) for number in range(0, 10_000, 50)}
    candidates, unmatched = map(
        rows_of,
        split_by_bloom_filter(df, df.where("number % 50 = 0").select("id"), n_words),
    )
    assert sorted(number for _, number in candidates + unmatched) == list(range(10_000))
    assert (
        true_matches <= set(candidates)
        and len(candidates) <= len(true_matches) + most_mistaken
    )


def test_empty_bloom_filter_matches_no_rows(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(100), spark.range(0)
    )
    assert candidates_df.isEmpty() and unmatched_df.count() == 100


def test_ungrouped_documents_are_not_shuffled(spark):
    documents_df = spark.range(50_000).selectExpr("id AS doc_id", "string(id) AS text")
    members_df = spark.range(100).select(
        "id", xxhash64(col("id").cast("string")), col("id") % 10
    )
    with track_rows_shuffled(spark) as get_shuffled_row_count:
        rows = rows_of(
            keep_first_per_group(
                documents_df,
                members_df.toDF("member_id", "text_hash", "group"),
                "doc_id",
                "text",
            )
        )
    assert sorted(doc_id for doc_id, _ in rows) == [*range(10), *range(100, 50_000)]
    assert get_shuffled_row_count() < 1_000
