"""Tests for detecting and removing benchmark contamination."""

import math
import random
import tracemalloc

import pyarrow as pa
import pytest

from patronlens.llm import queries, queries_sql
from patronlens.llm.decontamination import Benchmark, _BenchmarkShard
from tests.llm.brute_force import find_contamination, extract_normalized_words
from tests.llm.examples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, get_data_dir, rows_of

ITEMS_SCHEMA = "item_id bigint, text string"


def assert_matches_brute_force(
    benchmark, documents_df, items, rows, min_words=10, coverage=1.0
):
    ngram_index, expected = {}, []
    for item_id, text in items:
        words = extract_normalized_words(text)
        ngram_size = min(min_words, math.ceil(coverage * len(words)))
        for start in range(len(words) - ngram_size + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words, (positions, matches) = extract_normalized_words(
            text
        ), find_contamination(text, ngram_index)
        remaining_words = [
            word for position, word in enumerate(words) if position not in positions
        ]
        expected.append(
            (
                doc_id,
                len(words),
                len(positions),
                sorted(map(str, matches - {None})),
                remaining_words,
            )
        )
    matches = [
        (*row[:4], extract_normalized_words(row[5]))
        for row in rows_of(benchmark.remove_leaks(documents_df))
    ]
    assert sorted(matches, key=repr) == sorted(expected, key=repr)
    clean_df = benchmark.drop_leaking(documents_df)
    assert clean_df.dtypes == documents_df.dtypes
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row, result in zip(rows, expected, strict=True) if not result[2]],
    )


def test_query_matches_reference_sql(spark):
    data_dir = get_data_dir("sf0.01")
    result_df = queries.decontamination(spark, data_dir)
    assert (
        assert_matches_sql(result_df, data_dir, queries_sql.DECONTAMINATION)
        > result_df.where("contaminated").count()
        > 0
    )


def test_removes_contamination_ignoring_case_and_punctuation(frame):
    benchmark = Benchmark(
        frame([(5, "what is two plus two")], ITEMS_SCHEMA), min_words=4
    )
    result_df = benchmark.remove_leaks(
        frame(
            [(1, "Ask: Is TWO-plus-two? Four."), (2, "two plus two")], DOCUMENTS_SCHEMA
        )
    )
    assert_rows(
        result_df,
        [
            (1, 6, 4, ["5"], [{"start": 1, "end": 5}], "Ask: Four."),
            (2, 3, 0, [], [], "two plus two"),
        ],
    )


def test_edge_case_documents_and_items_match_brute_force(frame, odd_documents):
    items = [
        (10, generate_text(1, 25)),
        (9, generate_text(1, 12)),
        (9, generate_text(1, 12)),
        (None, "one"),
        (1, None),
        (2, "!"),
        (3, "É"),
    ]
    items += [(4, "again " * 12), (4, "x" * 70_000)]
    assert_matches_brute_force(
        Benchmark(add_conflicting_columns(frame(items, ITEMS_SCHEMA))),
        odd_documents,
        items,
        EDGE_CASE_DOCUMENTS,
    )


def test_empty_tables(frame, odd_documents, no_documents):
    assert_matches_brute_force(
        Benchmark(frame([], ITEMS_SCHEMA)), odd_documents, [], EDGE_CASE_DOCUMENTS
    )
    assert_matches_brute_force(
        Benchmark(frame([(1, "a")], ITEMS_SCHEMA)), no_documents, [], []
    )


@pytest.mark.parametrize(
    ("min_words", "coverage", "shard_bytes"),
    [(10, 1.0, 10**6), (8, 0.75, 10**6), (9, 1.0, 900)],
)
def test_overlapping_items_match_brute_force(frame, min_words, coverage, shard_bytes):
    rng = random.Random(min_words)
    items = [
        (item_id, generate_text(1000 + item_id, rng.randint(5, 30), 3))
        for item_id in range(40)
    ]
    rows = [
        (doc_id, generate_text(doc_id, rng.randint(0, 200), 3 + doc_id % 2))
        for doc_id in range(150)
    ]
    benchmark = Benchmark(
        frame(items, ITEMS_SCHEMA),
        min_words=min_words,
        coverage=coverage,
        shard_bytes=shard_bytes,
    )
    assert_matches_brute_force(
        benchmark, frame(rows, DOCUMENTS_SCHEMA), items, rows, min_words, coverage
    )


def make_shared_preamble_data(n_items: int) -> tuple[list, list]:
    """Generate benchmark items that share a 14-word preamble, and documents that repeat it."""
    preamble = generate_text(1, 14)
    items = [
        (item_id, f"{preamble} {generate_text(item_id, 4, 10**6)}")
        for item_id in range(2, n_items + 2)
    ]
    return items, [
        (0, f"{preamble} " * 1000),
        (1, "clean"),
        *items[:150],
        (-1, items[0][1].split(maxsplit=7)[-1]),
    ]


def test_items_with_shared_preamble_match_brute_force(frame):
    items, rows = make_shared_preamble_data(10_000)
    rows = rows[:4] + rows[-1:]
    assert_matches_brute_force(
        Benchmark(frame(items, ITEMS_SCHEMA)),
        frame(rows, DOCUMENTS_SCHEMA),
        items,
        rows,
    )


def test_shared_preamble_memory_usage_is_bounded():
    items, rows = make_shared_preamble_data(10_000)
    shard = _BenchmarkShard.of(
        *(pa.array(map(str, column)) for column in zip(*items, strict=True)),
        min_words=10,
        coverage=1.0,
    )
    tracemalloc.start()
    batches = shard.findings(pa.record_batch({"text": [text for _, text in rows]}))
    batch_sizes = [(batch.nbytes, len(batch["item_ids"].values)) for batch in batches]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sum(n_ids for _, n_ids in batch_sizes) == 151 * 10_000 + 1
    assert peak_bytes + max(batch_sizes)[0] < 30e6
