"""Compare queries that return digests with their reference implementations on a synthetic edge-case corpus."""

import pytest

from patronlens.llm import queries
from tests.llm.examples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    add_conflicting_columns,
)
from tests.llm.plain_results import DOCUMENT_QUERIES, UNCHECKED_COLUMNS
from tests.support import assert_rows

DOCUMENT_ROWS = [
    (100 - index, text) for index, (_, text) in enumerate(EDGE_CASE_DOCUMENTS)
]
BENCHMARK_ITEMS = [
    (10, generate_text(1, 25)),
    (9, generate_text(1, 12)),
    (9, generate_text(1, 12)),
    (8, "One"),
    (7, None),
    (6, "again " * 12),
]


@pytest.fixture(scope="module")
def folder(frame, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    add_conflicting_columns(frame(DOCUMENT_ROWS, DOCUMENTS_SCHEMA)).write.parquet(
        f"{path}/documents.parquet"
    )
    frame(BENCHMARK_ITEMS, "item_id bigint, text string").write.parquet(
        f"{path}/benchmark.parquet"
    )
    return str(path)


@pytest.mark.parametrize("plain", DOCUMENT_QUERIES)
def test_query_matches_reference_implementation(spark, folder, plain):
    actual_df = getattr(queries, plain.__name__)(spark, folder)
    assert_rows(actual_df.drop(*UNCHECKED_COLUMNS.get(plain, [])), plain(folder))
