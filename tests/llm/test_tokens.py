"""Tests for tokenization, sequence packing and token file storage."""

import functools
import itertools
import json
import struct
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models

from patronlens.llm import queries, tokenization
from patronlens.llm.packing import assemble_sequences, pack_documents
from patronlens.llm.packing_plan import (
    PackingPattern,
    best_fit_decreasing,
    plan_sequences,
)
from patronlens.llm.queries import EXPORT_TOKENIZER, PACKING_TOKENIZER
from patronlens.llm.token_files import read_token_files, write_token_files
from tests import support
from tests.llm.brute_force import count_best_fit_sequences
from tests.llm.examples import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS
from tests.support import assert_rows, get_data_dir, rows_of

get_cached_encoder = functools.cache(queries.load_encoder)
histogram_strategy = st.dictionaries(st.integers(1, 40), st.integers(1, 12))
EDGE_CASE_FRAGMENTS = [
    *"aZs1.,!?'#éÉß×÷ΣİЖ中👍 \n\t\r\x1c\x85\xa0\u2003\u3000\u0301",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
    "word",
]


def encode_reference(file_name: str, text: str | None) -> bytes:
    """Tokenize the whole text in one call, append the EOS ID and return the IDs as uint32 bytes."""
    ids = (
        get_cached_encoder(file_name)
        .tokenizer.encode(text or "", add_special_tokens=False)
        .ids
    )
    return struct.pack(f"<{len(ids) + 1}I", *ids, 0)


def encode_texts(file_name: str, texts: list[str | None]) -> list[bytes]:
    batches = get_cached_encoder(file_name).encode(
        [pa.record_batch({"text": pa.array(texts, pa.string())})]
    )
    return [
        token_ids.tobytes()
        for _, ids, counts in batches
        for token_ids in np.split(ids, np.cumsum(counts)[:-1])
    ]


def collect_documents(spark, data_dir):
    return rows_of(
        queries.read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


@pytest.mark.parametrize("file_name", [PACKING_TOKENIZER, EXPORT_TOKENIZER])
@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=40).map("".join)
        | st.text()
    )
)
def test_per_word_encoding_matches_full_text_encoding(file_name, texts):
    assert encode_texts(file_name, texts) == [
        encode_reference(file_name, text) for text in texts
    ]


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenization, "_REMEMBERED_BYTES", 200)
    for _, text in EDGE_CASE_DOCUMENTS:
        assert encode_texts(EXPORT_TOKENIZER, [text]) == [
            encode_reference(EXPORT_TOKENIZER, text)
        ]


def test_supports_32_bit_ids_and_multi_word_tokens(spark, frame, tmp_path):
    Tokenizer(models.WordLevel({"?": 1, "new york": 70_000}, "?")).save(
        f"{tmp_path}/tokenizer.json"
    )
    encoder = tokenization.Encoder(f"{tmp_path}/tokenizer.json", end_id=2)
    write_token_files(
        frame([(1, "new york")], DOCUMENTS_SCHEMA), encoder, f"{tmp_path}/out"
    )
    assert_rows(
        read_token_files(spark, f"{tmp_path}/out"),
        [(1, 0, 2, struct.pack("<2I", 70_000, 2))],
    )


def test_plan_fills_gaps_with_singles_pairs_and_triples():
    plan = plan_sequences(
        {100: 2, 90: 5, 10: 4, 77: 1, 12: 1, 11: 1, 55: 2, 15: 6}, 100
    )
    exact_fits = [
        PackingPattern((100,), 2),
        PackingPattern((90, 10), 4),
        PackingPattern((77, 12, 11), 1),
        PackingPattern((55, 15, 15, 15), 2),
    ]
    assert plan == [*exact_fits, PackingPattern((90,), 1)]


@settings(deadline=None)
@given(histogram_strategy)
def test_plan_packs_each_piece_exactly_once(histogram):
    plan = plan_sequences(histogram, 40)
    assert all(0 < sum(lengths) <= 40 and n > 0 for lengths, n in plan)
    assert Counter(length for lengths, n in plan for length in lengths * n) == histogram
    assert sum(n for _, n in plan) <= count_best_fit_sequences(
        Counter(histogram).elements(), 40
    )


@settings(deadline=None)
@given(histogram_strategy)
def test_histogram_best_fit_matches_per_piece_best_fit(histogram):
    assert sum(
        n for _, n in best_fit_decreasing(histogram, 40)
    ) == count_best_fit_sequences(Counter(histogram).elements(), 40)


@pytest.mark.parametrize("hot_length", [None, 1, 420, 530])
def test_plan_for_billions_of_pieces_has_few_patterns_and_little_padding(hot_length):
    histogram = {length: int(1e9 * np.exp(-length / 300)) for length in range(1, 2049)}
    if hot_length:
        histogram[hot_length] += sum(histogram.values()) // 2
    plan = plan_sequences(histogram, 2048)
    assert len(plan) < 3 * 2048
    assert (
        sum(n for _, n in plan)
        < 1.001 * sum(length * count for length, count in histogram.items()) / 2048
    )


def assert_packed(pieces_df, documents, capacity) -> int:
    """Assert that the pieces match ``documents`` and are packed contiguously from offset 0. Return the sequence count."""
    expected = []
    for doc_id, text in documents:
        ids = encode_reference(PACKING_TOKENIZER, text)
        chunks = [
            ids[start : start + 4 * capacity]
            for start in range(0, len(ids), 4 * capacity)
        ]
        expected += [
            (doc_id, i, i * capacity, len(chunk) // 4, zlib.crc32(chunk))
            for i, chunk in enumerate(chunks)
        ]
    assert_rows(
        pieces_df.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(
        rows_of(pieces_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def test_packing_query_needs_no_more_sequences_than_best_fit(spark):
    data_dir = get_data_dir("sf0.01")
    pieces_df = queries.sequence_packing(spark, data_dir)
    lengths = [length for (length,) in rows_of(pieces_df.select("length"))]
    assert assert_packed(
        pieces_df, collect_documents(spark, data_dir), 2048
    ) <= count_best_fit_sequences(lengths, 2048)


def test_packs_and_assembles_edge_case_documents(odd_documents):
    pieces_df = pack_documents(
        odd_documents, get_cached_encoder(PACKING_TOKENIZER), capacity=301
    )
    n_sequences = assert_packed(pieces_df, EDGE_CASE_DOCUMENTS, 301)
    sequences = {
        sequence_id: ids
        for sequence_id, ids, _ in rows_of(assemble_sequences(pieces_df))
    }
    assert len(sequences) == n_sequences
    for sequence_id, offset, ids in rows_of(
        pieces_df.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id].startswith(ids, 4 * offset)


def test_token_file_query_is_an_exact_round_trip(spark):
    data_dir = get_data_dir("sf0.01")
    start = 0
    expected = []
    for doc_id, text in sorted(collect_documents(spark, data_dir)):
        ids = encode_reference(EXPORT_TOKENIZER, text)
        expected.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_rows(queries.token_files(spark, data_dir), expected)


def test_edge_case_documents_are_stored_in_order_and_readable_by_id(
    spark, odd_documents, tmp_path
):
    path = f"{tmp_path}/odd ids"
    write_token_files(odd_documents, get_cached_encoder(EXPORT_TOKENIZER), path)
    stored_df = read_token_files(spark, path)
    expected = [
        (doc_id, encode_reference(EXPORT_TOKENIZER, text))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(stored_df.select("doc_id", "ids"), expected)
    doc_ids, starts, counts, _ = zip(
        *sorted(rows_of(stored_df), key=lambda row: row[1]), strict=True
    )
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == list(itertools.accumulate(counts, initial=0))[:-1]
    filtered_df = read_token_files(spark, path, col("doc_id").isin(3, 13)).select(
        "doc_id", "ids"
    )
    assert_rows(filtered_df, [row for row in expected if row[0] in (3, 13)])
    with pytest.raises(FileExistsError):
        write_token_files(odd_documents, get_cached_encoder(EXPORT_TOKENIZER), path)


def test_zstd_dictionary_improves_short_document_compression_and_is_verified(
    spark, tmp_path
):
    documents_df = queries.read_corpus_table(
        spark, get_data_dir("sf0.1"), "documents"
    ).where("length(text) < 1000")
    write_token_files(
        documents_df, get_cached_encoder(EXPORT_TOKENIZER), f"{tmp_path}/out"
    )
    stored_rows = rows_of(read_token_files(spark, f"{tmp_path}/out"))
    arrays = [np.frombuffer(ids, "<u4").astype("<u2") for *_, ids in stored_rows]
    shards = json.loads((tmp_path / "out/manifest.json").read_text())["tokens_by_shard"]
    stored_bytes = sum(
        (tmp_path / "out/shards" / shard).stat().st_size for shard in shards
    )
    assert stored_bytes < 0.8 * sum(
        len(zstandard.compress(array.tobytes())) for array in arrays
    )
    (tmp_path / "out/dictionary.zstd").write_bytes(b"damaged for the test")
    with pytest.raises(ValueError, match="dictionary"):
        read_token_files(spark, f"{tmp_path}/out")


def test_empty_input_produces_empty_output(spark, no_documents, tmp_path):
    assert pack_documents(no_documents, get_cached_encoder(PACKING_TOKENIZER)).isEmpty()
    write_token_files(
        no_documents, get_cached_encoder(EXPORT_TOKENIZER), f"{tmp_path}/out"
    )
    assert read_token_files(spark, f"{tmp_path}/out").isEmpty()


def test_equal_length_pieces_are_ordered_by_id_regardless_of_partitioning(frame):
    documents_df = frame(
        [(doc_id, "a " * (doc_id % 5 * 9)) for doc_id in range(200)], DOCUMENTS_SCHEMA
    )
    single_partition_df, multi_partition_df = (
        pack_documents(
            documents_df.repartition(n),
            get_cached_encoder(PACKING_TOKENIZER),
            capacity=16,
        )
        for n in (1, 7)
    )
    assert_rows(multi_partition_df, rows_of(single_partition_df))
    rows_by_position = rows_of(
        multi_partition_df.orderBy("length", "sequence_id", "offset").select(
            "length", "doc_id", "piece"
        )
    )
    assert rows_by_position == sorted(rows_by_position)
