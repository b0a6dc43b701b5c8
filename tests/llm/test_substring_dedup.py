"""Tests for substring deduplication, which removes repeated passages."""

import random
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from patronlens.llm import queries, queries_sql
from patronlens.llm.substring_dedup import remove_repeated_passages, find_repeated_spans
from patronlens.llm.suffix_tree import Subtree, find_maximal_repeats
from tests.examples import deterministic_settings
from tests.llm.brute_force import split_on_whitespace, remove_duplicate_spans
from tests.llm.examples import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, generate_text
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_data_dir,
    rows_of,
    settings,
)


def assert_matches_brute_force(deduplicated_df, rows, min_words):
    remaining_words_by_row = remove_duplicate_spans(rows, min_words)
    expected = []
    for row in rows:
        words = split_on_whitespace(row[1])
        remaining_words = remaining_words_by_row.get(row, words)
        expected.append(
            (row[0], len(words), len(words) - len(remaining_words), remaining_words)
        )
    actual = [
        (*row[:3], split_on_whitespace(row[4])) for row in rows_of(deduplicated_df)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    assert (
        assert_matches_sql(
            queries.substring_dedup(spark, data_dir),
            data_dir,
            queries_sql.SUBSTRING_DEDUP,
        )
        > 0
    )


def test_builds_suffix_subtree_for_banana():
    banana = np.array([2, 1, 3, 1, 3, 1], np.int32)
    tree = Subtree.of(banana, np.arange(6), 6 - np.arange(6))
    assert (tree.leaves.tolist(), tree.depths.tolist()) == (
        [5, 3, 1, 0, 4, 2],
        [0, 1, 3, 0, 0, 2],
    )
    assert tree.below_deep_nodes(2).leaves.tolist() == [3, 1, 4, 2]


@deterministic_settings
@given(
    st.lists(
        st.tuples(st.text("ab", max_size=3), st.text("ab", min_size=1, max_size=4)),
        min_size=8,
        max_size=30,
    )
)
def test_maximal_repeats_match_brute_force(contexts):
    first_index_by_window, expected = {}, set()
    for index, (before, after) in enumerate(contexts):
        for lookback in range(max(4 - len(after), 0), len(before) + 1):
            first_index = first_index_by_window.setdefault(
                (before[len(before) - lookback :], after[: 4 - lookback]), index
            )
            left_length = len(
                commonprefix([before[::-1], contexts[first_index][0][::-1]])
            )
            right_length = len(commonprefix([after, contexts[first_index][1]]))
            expected |= (
                {
                    (
                        index,
                        first_index,
                        len(before) - left_length,
                        len(before) + right_length,
                    )
                }
                if first_index < index
                else set()
            )
    texts, n_before = zip(
        *[(" ".join(before + after), len(before)) for before, after in contexts],
        strict=True,
    )
    actual = find_maximal_repeats(
        pa.array(texts), np.array(n_before), min_words=4, min_depth=1
    )
    assert sorted(zip(*actual, strict=True)) == sorted(expected)


def test_suffix_tree_finds_nearly_all_repeats(spark):
    documents_df = queries.read_corpus_table(spark, get_data_dir("sf0.01"), "documents")
    spans = rows_of(
        find_repeated_spans(
            documents_df.selectExpr("doc_id AS id", "0 AS variant", "text"), 20
        )
    )
    windows = [
        (doc_id, position, from_tree)
        for doc_id, _, start, end, from_tree in spans
        for position in range(start, end - 19)
    ]
    assert len({window[:2] for window in windows if window[2]}) > 0.9 * len(
        {window[:2] for window in windows}
    )


def test_removes_spans_and_preserves_other_whitespace(frame):
    documents_df = frame(
        [(2, " x\ta b\nc d  y\na b c"), (1, "a b c d")], DOCUMENTS_SCHEMA
    )
    spans = [{"start": 1, "end": 5}, {"start": 6, "end": 9}]
    expected = [(1, 4, 0, [], "a b c d"), (2, 9, 7, spans, " x\ty\n")]
    assert_rows(remove_repeated_passages(documents_df, min_words=3), expected)


def test_edge_case_rows_match_brute_force(odd_documents):
    assert_matches_brute_force(
        remove_repeated_passages(odd_documents), EDGE_CASE_DOCUMENTS, 20
    )


def test_keeps_one_occurrence_when_texts_share_an_id(frame):
    deduplicated_df = remove_repeated_passages(
        frame([(1, "a b c x"), (1, "y a b c")], DOCUMENTS_SCHEMA), min_words=3
    )
    assert_rows(deduplicated_df.select("n_removed"), [(0,), (3,)])


def test_handles_empty_input_and_null_text(no_documents, frame):
    assert remove_repeated_passages(no_documents).isEmpty()
    assert_rows(
        remove_repeated_passages(frame([(1, None)], DOCUMENTS_SCHEMA)),
        [(1, 0, 0, [], "")],
    )


def test_texts_without_shared_phrases_are_unchanged(frame):
    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(5)]
    assert_rows(
        remove_repeated_passages(frame(rows, DOCUMENTS_SCHEMA)),
        [(doc_id, 50, 0, [], text) for doc_id, text in rows],
    )


@pytest.mark.parametrize(
    ("width", "group_windows"), [(1, 400), (9, 100_000), (9, 40), (20, 800), (20, 24)]
)
def test_matches_brute_force_with_small_groups_and_skewed_data(
    spark, frame, width, group_windows
):
    rng = random.Random(width)
    shared_passage = generate_text(0, 45).split()
    rows = [
        (
            doc_id,
            " ".join(
                [
                    generate_text(doc_id, rng.randint(0, 80), 2),
                    *shared_passage[rng.randint(0, 30) :],
                    generate_text(-doc_id, 9, 3),
                ]
            ),
        )
        for doc_id in rng.sample(range(1000), 150)
    ]
    documents_df = frame(rows, DOCUMENTS_SCHEMA).repartition(12)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        deduplicated_df = remove_repeated_passages(
            documents_df, min_words=width, group_windows=group_windows
        )
    assert_matches_brute_force(deduplicated_df, rows, width)
