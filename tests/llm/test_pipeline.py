"""Tests for the corpus pipeline stages, from raw documents to packed sequences."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from patronlens.llm import queries
from tests.llm import brute_force
from tests.llm.examples import EDGE_CASE_DOCUMENTS
from tests.llm.test_tokens import assert_packed, collect_documents
from tests.support import get_data_dir, rows_of


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """Copy the test tables and add a synthetic near-duplicate of each long document, with one word appended."""
    for table_name in ("documents", "labels", "benchmark"):
        df = queries.read_corpus_table(spark, get_data_dir("sf0.01"), table_name)
        if table_name == "documents":
            column_updates = {
                "doc_id": -1 - col("doc_id"),
                "text": concat("text", lit(" more")),
            }
            df = df.union(df.where("n_chars > 6000").withColumns(column_updates))
        df.write.parquet(f"{tmp_path}/{table_name}.parquet")
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    accepted_ids = {
        row[0]
        for row in rows_of(queries.quality_scores(spark, folder).where("predicted = 1"))
    }
    contaminated_ids = {
        row[0]
        for row in rows_of(queries.decontamination(spark, folder).where("contaminated"))
    }
    raw_rows = sorted(collect_documents(spark, folder))
    accepted_rows = [row for row in raw_rows if row[0] in accepted_ids]
    distinct_rows = list(
        {
            brute_force.collapse_whitespace(row[1]): row
            for row in reversed(accepted_rows)
        }.values()
    )
    canonical_ids = {
        canonical_id for _, _, canonical_id, _ in brute_force.near_copies(distinct_rows)
    }
    clean_rows = [
        row for row in distinct_rows if row[0] in canonical_ids - contaminated_ids
    ]
    assert (
        len(raw_rows)
        > len(accepted_rows)
        > len(distinct_rows)
        > len(canonical_ids)
        > len(clean_rows)
        > len(raw_rows) / 2
    )
    assert_packed(corpus_pipeline.run(spark, folder), clean_rows, 2048)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filter_stages_return_unchanged_subset_of_edge_case_rows(
    spark, odd_documents, no_documents, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    data_dir = get_data_dir("sf0.001")
    filtered_df = stage(spark, odd_documents, data_dir)
    empty_result_df = stage(spark, no_documents, data_dir)
    assert (
        filtered_df.dtypes == empty_result_df.dtypes == odd_documents.dtypes
        and empty_result_df.isEmpty()
    )
    assert Counter() < Counter(rows_of(filtered_df)) <= Counter(rows_of(odd_documents))


def test_final_stage_packs_edge_case_rows(spark, odd_documents, no_documents):
    _, stage = corpus_pipeline.STAGES[-1]
    assert_packed(
        stage(spark, odd_documents, get_data_dir("sf0.001")), EDGE_CASE_DOCUMENTS, 2048
    )
    assert stage(spark, no_documents, get_data_dir("sf0.001")).isEmpty()
