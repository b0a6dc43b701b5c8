"""Fixtures for edge-case and empty document DataFrames, both with conflicting column names."""

import pytest
from pyspark.sql import DataFrame

from patronlens.workspace import materialize
from tests.llm.examples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    add_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_documents(frame) -> DataFrame:
    return materialize(
        add_conflicting_columns(frame(EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA))
    )


@pytest.fixture(scope="session")
def no_documents(frame) -> DataFrame:
    return add_conflicting_columns(frame([], DOCUMENTS_SCHEMA))
