"""Exact substring deduplication with a prefix-partitioned, word-level suffix tree (Mansour et al., 2011).

1. The tree is sparse. Each window of words selects one suffix starting inside it (its minimizer) based only on
   content, so equal windows select equal suffixes and no repeat is missed. Adjacent windows usually share one.
2. A single pass samples and counts the prefixes of those suffixes. Hot prefixes are extended word by word, and
   the final prefixes are hash-partitioned into groups that fit in a task's memory.
3. Each suffix is shuffled to its group along with the words of its windows. The task builds the group's subtree,
   whose deep internal nodes give the maximal repeats.

Hashes and counts are only used to partition suffixes and to prune those whose leading words are unique.
Repeats are found by comparing the words themselves, so the result is exact.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    expr,
    isnotnull,
    struct,
    substring,
)

from patronlens.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    mix64,
)
from patronlens.llm.compression import train_dictionary
from patronlens.llm.groups import hint_shuffle_hash
from patronlens.llm.spans import merge_spans, remove_spans
from patronlens.llm.suffix_tree import find_maximal_repeats
from patronlens.llm.tasks import broadcast, rebatch_by_size
from patronlens.llm.words import NON_SPACE, TokenizedTexts, hash_ngrams
from patronlens.workspace import (
    freeing_shuffles,
    materialize,
    materialize_with_metric,
    get_shuffle_partitions,
)

# Target number of windows per group; each group builds one subtree.
WINDOWS_PER_GROUP = 400_000
# A prefix that exceeds this fraction of a group is considered hot and is extended.
_HOT_PREFIX_FRACTION = 1 / 8
# Sample count at the hot-prefix threshold. This estimates the true frequency to within about 1/8.
_HOT_PREFIX_SAMPLES = 64
# Hot prefixes are broadcast as a single-hash Bloom filter with this many bits per prefix, capped at 128 MB.
_CELLS_PER_PREFIX = 256
_MAX_CELLS = 1 << 30
# Wide enough that anchor hash collisions within a group are rare.
_ANCHOR_BITS = 24
# Bytes of text whose suffixes are pre-aggregated and compressed together before the shuffle.
_PACK_BUFFER_BYTES = 1 << 23
# As the corpus grows, each batch has fewer suffixes per group. A shared dictionary helps compress these small blocks.
_DICTIONARY_BYTES = 1 << 16
_TRAINING_TEXTS = 1_000
_TRAINING_CHARACTERS = 1_000
_COMPRESSION_LEVEL = 3

# ``variant`` distinguishes different texts with the same id. A suffix represents ``n_windows`` windows from ``start``.
# ``anchor`` is a hash of its leading words.
_POSITION_FIELDS = {
    "id": "<i8",
    "variant": "<i4",
    "start": "<i4",
    "n_windows": "<i2",
    "n_before": "<i2",
    "anchor": "<u4",
}
_SUFFIX_SCHEMA = pa.schema(
    {name: pa.from_numpy_dtype(dtype) for name, dtype in _POSITION_FIELDS.items()}
    | {"context": pa.binary()}
)
_HEADER_DTYPE = np.dtype([*_POSITION_FIELDS.items(), ("n_bytes", "<i4")])


def _anchor_length(min_words: int) -> int:
    """Return the minimum number of words of its selected suffix that a window contains."""
    return max(min_words // 4, 1)


def _select_minimizer_suffixes(
    words: TokenizedTexts, hashes: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each selected suffix's start position, the first window that selects it, and its window count.

    A window selects the suffix whose leading words have the lowest hash. Ties go to the leftmost suffix.
    """
    anchor_words = _anchor_length(min_words)
    windows = words.windows(min_words)
    n_suffixes = max(len(words) - anchor_words + 1, 0)
    min_keys = mix64(hash_ngrams(hashes, slice(n_suffixes), anchor_words))
    min_keys = (min_keys << 32).view(np.int64) | np.arange(n_suffixes)
    n_covered = 1
    n_candidates = min_words - anchor_words + 1
    while n_covered < n_candidates:
        shift = min(n_covered, n_candidates - n_covered)
        min_keys = np.minimum(min_keys[:-shift], min_keys[shift:])
        n_covered = n_covered + shift
    minimizers = min_keys[windows] & 0xFFFFFFFF
    run_offsets = find_run_offsets(minimizers)
    return minimizers[run_offsets[:-1]], windows[run_offsets[:-1]], np.diff(run_offsets)


def _hash_prefixes(prefixes: np.ndarray) -> np.ndarray:
    return (mix64(prefixes) >> 1).view(np.int64)


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Partitions suffixes into ``n_groups`` groups. ``crowded`` is the Bloom filter of hot prefixes."""

    min_words: int
    n_groups: int
    crowded: np.ndarray

    def _is_crowded(self, prefixes: np.ndarray) -> np.ndarray:
        bit_indices = _hash_prefixes(prefixes) % (64 * len(self.crowded))
        return self.crowded[bit_indices // 64] >> (bit_indices % 64) & 1 == 1

    def suffixes(self, texts: pa.RecordBatch) -> pa.Table:
        """Return the minimizer suffixes of ``texts``, each assigned a ``group`` by its shortest non-hot prefix.

        If even the full anchor is hot, each window falls back to the suffix at its own start position and uses
        the whole window as the prefix.
        """
        words = TokenizedTexts.of(texts["text"])
        hashes = words.hashes()
        starts, first_window, n_windows = _select_minimizer_suffixes(
            words, hashes, self.min_words
        )
        prefixes, hot_rows = np.zeros(len(starts), np.uint64), np.arange(len(starts))
        for length in range(1, _anchor_length(self.min_words) + 1):
            prefixes[hot_rows] = hash_ngrams(hashes, starts[hot_rows], length)
            hot_rows = hot_rows[self._is_crowded(prefixes[hot_rows])]
        hot_windows = concat_ranges(first_window[hot_rows], n_windows[hot_rows])
        starts, first_window = (
            np.append(np.delete(positions, hot_rows), hot_windows)
            for positions in (starts, first_window)
        )
        n_windows = np.append(np.delete(n_windows, hot_rows), np.ones_like(hot_windows))
        prefixes = np.append(
            np.delete(prefixes, hot_rows),
            hash_ngrams(hashes, hot_windows, self.min_words),
        )

        text_indices = words.owners()[first_window]
        last_word = first_window + n_windows + self.min_words - 2
        bounds = zip(
            words.starts[first_window].tolist(),
            words.ends[last_word].tolist(),
            strict=True,
        )
        key_columns = [
            texts["id"].take(text_indices),
            texts["variant"].take(text_indices),
            first_window - words.offsets[text_indices],
        ]
        contexts = [words.data[a:b] for a, b in bounds]
        anchors = mix64(
            hash_ngrams(hashes, starts, _anchor_length(self.min_words))
        ) >> (64 - _ANCHOR_BITS)
        suffixes = pa.table(
            [*key_columns, n_windows, starts - first_window, anchors, contexts],
            schema=_SUFFIX_SCHEMA,
        )
        return suffixes.append_column(
            "group", pa.array(mix64(~prefixes) % self.n_groups, pa.int64())
        )


def _build_partitioner(
    texts: DataFrame, min_words: int, group_windows: int
) -> _SuffixPartitioner:
    """Build a partitioner, detecting hot prefixes of all lengths in one pass that samples windows at a fixed interval.

    A Bloom filter false positive is harmless: it only makes a prefix longer than necessary.
    """
    anchor_words = _anchor_length(min_words)
    step = math.ceil(_HOT_PREFIX_FRACTION * group_windows / _HOT_PREFIX_SAMPLES)

    def sample_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = step // 2
        for batch in rebatch_by_size(batches):
            words = TokenizedTexts.of(batch["text"])
            hashes = words.hashes()
            starts, _, n_windows = _select_minimizer_suffixes(words, hashes, min_words)
            starts, offset = (
                np.repeat(starts, n_windows)[offset::step],
                (offset - n_windows.sum()) % step,
            )
            prefixes = [
                hash_ngrams(hashes, starts, length)
                for length in range(1, anchor_words + 1)
            ]
            yield pa.record_batch({"prefix": _hash_prefixes(np.concatenate(prefixes))})

    counts = (
        texts.select("text")
        .mapInArrow(sample_prefixes, "prefix bigint")
        .groupBy("prefix")
        .count()
    )
    is_hot = step * col("count") > _HOT_PREFIX_FRACTION * group_windows
    counts, (n_samples, n_hot) = materialize_with_metric(
        counts, array(F.sum("count"), count_if(is_hot))
    )
    n_bits = min(_CELLS_PER_PREFIX * (n_hot + 1), _MAX_CELLS)
    hot_by_block = counts.where(is_hot).groupBy(expr(f"prefix % {n_bits} div 64"))
    block_indices, bitmasks = (
        hot_by_block.agg(expr("bit_or(shiftleft(1L, int(prefix % 64)))"))
        .toArrow()
        .columns
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[block_indices.to_numpy()] = bitmasks.to_numpy()
    n_groups = step * (n_samples or 0) // (
        anchor_words * group_windows
    ) + get_shuffle_partitions(texts.sparkSession)
    return _SuffixPartitioner(min_words, n_groups, bloom_filter)


def _sort_and_deduplicate(suffixes: pa.Table) -> pa.Table:
    """Sort ``suffixes`` in corpus order and drop the duplicates produced by duplicate input rows."""
    sort_keys = [suffixes[name].to_numpy() for name in ("start", "variant", "id")]
    order = np.lexsort(sort_keys)
    return suffixes.take(
        order[find_run_offsets(*(key[order] for key in sort_keys))[:-1]]
    )


def _pack_suffixes(
    suffixes: pa.Table, n_groups: int, compress: Callable[[bytes], bytes]
) -> pa.RecordBatch:
    """Serialize ``suffixes``, which must be in corpus order, into one compressed ``block`` per ``group``.

    Extending a prefix cannot split identical contexts. If a context is frequent enough to skew its group, only its
    first occurrence goes to the tree. The rest are known duplicates, so their contexts are dropped and they are
    partitioned by document id.
    """
    contexts = suffixes["context"].combine_chunks().dictionary_encode()
    codes = contexts.indices.to_numpy()
    is_duplicate = (
        np.bincount(codes)[codes] > _HOT_PREFIX_FRACTION * len(suffixes) / n_groups
    )
    is_duplicate[np.unique(codes, return_index=True)[1]] = False
    doc_groups = (mix64(suffixes["id"].to_numpy().view(np.uint64)) % n_groups).view(
        np.int64
    )
    groups = np.where(is_duplicate, doc_groups, suffixes["group"].to_numpy())
    order = np.argsort(groups, kind="stable")
    data, offsets = to_bytes_and_offsets(
        contexts.dictionary.take(pa.array(codes[order], mask=is_duplicate[order]))
    )
    position_columns = [suffixes[name].to_numpy()[order] for name in _POSITION_FIELDS]
    headers = np.rec.fromarrays(
        [*position_columns, np.diff(offsets)], _HEADER_DTYPE
    ).tobytes()
    run_offsets = find_run_offsets(groups[order])
    parts = zip(
        to_binary_array(headers, _HEADER_DTYPE.itemsize * run_offsets),
        to_binary_array(data, offsets[run_offsets]),
        strict=True,
    )
    blocks = pa.array(
        (compress(header.as_py() + text.as_py()) for header, text in parts), pa.binary()
    )
    return pa.record_batch(
        {
            "group": groups[order[run_offsets[:-1]]].astype(np.int32),
            "n": np.diff(run_offsets),
            "block": blocks,
        }
    )


def _iter_suffix_blocks(
    texts: Iterable[pa.RecordBatch],
    partitioner: _SuffixPartitioner,
    compress: Callable[[bytes], bytes],
) -> Iterator[pa.RecordBatch]:
    """Yield the minimizer suffixes of ``texts`` as blocks serialized by :func:`_pack_suffixes`."""
    for batch in rebatch_by_size(texts, _PACK_BUFFER_BYTES):
        suffixes = _sort_and_deduplicate(
            pa.concat_tables(map(partitioner.suffixes, rebatch_by_size([batch])))
        )
        yield _pack_suffixes(suffixes, partitioner.n_groups, compress)


def _train_block_dictionary(texts: DataFrame, partitioner: _SuffixPartitioner) -> bytes:
    """Train a compression dictionary for blocks, using only the first texts to avoid a full scan."""
    sample = texts.withColumn("text", substring("text", 1, _TRAINING_CHARACTERS)).limit(
        _TRAINING_TEXTS
    )
    blocks = _iter_suffix_blocks(sample.toArrow().to_batches(), partitioner, bytes)
    examples = [block for batch in blocks for block in batch["block"].to_pylist()]
    return train_dictionary(examples, _DICTIONARY_BYTES, _COMPRESSION_LEVEL)


def _unpack_suffixes(
    blocks: pa.RecordBatch, decompressor: zstandard.ZstdDecompressor
) -> pa.Table:
    """Deserialize blocks from :func:`_pack_suffixes`. Each block holds ``n`` headers followed by their contexts."""
    headers, contexts = [], []
    for n, block in zip(
        blocks["n"].to_pylist(), blocks["block"].to_pylist(), strict=True
    ):
        block = decompressor.decompress(block)
        headers.append(block[: n * _HEADER_DTYPE.itemsize])
        contexts.append(block[n * _HEADER_DTYPE.itemsize :])
    headers = np.frombuffer(b"".join(headers), _HEADER_DTYPE)
    contexts = to_binary_array(
        b"".join(contexts), lengths_to_offsets(headers["n_bytes"])
    )
    return pa.table(
        [*(headers[name] for name in _POSITION_FIELDS), contexts], schema=_SUFFIX_SCHEMA
    )


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ``values`` that occur more than once."""
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _resolve_group_repeats(
    tables: list[pa.Table], min_words: int
) -> tuple[pa.RecordBatch, pa.Table]:
    """Return the repeated spans among a group's buffered suffixes, and the suffixes that still hold a first occurrence."""
    suffixes = _sort_and_deduplicate(pa.concat_tables(tables))
    ids, variants, starts, n_windows, n_before, anchors = (
        column.to_numpy() for column in suffixes.columns[:-1]
    )
    contexts = suffixes["context"].combine_chunks()
    is_duplicate = pc.binary_length(contexts).to_numpy() == 0
    duplicates = np.flatnonzero(is_duplicate)
    leaves = np.flatnonzero(~is_duplicate)
    # Prune suffixes with a unique anchor: they branch off above the minimum depth, so they cannot be in a repeat.
    leaves = leaves[_is_duplicated(anchors[leaves])]
    repeats = find_maximal_repeats(
        contexts.take(leaves), n_before[leaves], min_words, _anchor_length(min_words)
    )
    rows = np.append(leaves[repeats.later], duplicates)
    window_start = np.append(repeats.start, np.zeros_like(duplicates))
    rows, window_start, window_end = merge_spans(
        rows,
        window_start,
        np.append(repeats.end - min_words + 1, n_windows[duplicates]),
    )
    doc_offsets = find_run_offsets(ids, variants)
    merge_keys = (
        2 * np.repeat(doc_offsets[:-1], np.diff(doc_offsets))[rows] + is_duplicate[rows]
    )
    merge_keys, start, end = merge_spans(
        merge_keys,
        starts[rows] + window_start,
        starts[rows] + window_end + min_words - 1,
    )
    spans = {
        "id": ids[merge_keys // 2],
        "variant": variants[merge_keys // 2],
        "start": start,
        "end": end,
    }
    first_occurrences = suffixes.filter(
        np.bincount(rows, window_end - window_start, len(suffixes)) < n_windows
    )
    return (
        pa.record_batch(spans | {"from_tree": merge_keys % 2 == 0}),
        first_occurrences,
    )


def find_repeated_spans(
    texts: DataFrame, min_words: int, group_windows: int = WINDOWS_PER_GROUP
) -> DataFrame:
    """Return possibly overlapping spans that cover exactly the windows with an earlier occurrence.

    ``texts`` has columns ``id``, ``variant`` and ``text``. ``from_tree`` is false for spans that bypassed the tree
    because their context was frequent enough to skew a group.
    """
    partitioner = _build_partitioner(texts, min_words, group_windows)
    partitioner_bc = broadcast(texts.sparkSession, partitioner)
    dictionary = _train_block_dictionary(texts, partitioner)

    def partition_suffixes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL,
            zstandard.ZstdCompressionDict(dictionary),
            write_dict_id=False,
        )
        yield from _iter_suffix_blocks(
            batches, partitioner_bc.value, compressor.compress
        )

    def find_group_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        # A very common passage contributes a suffix from every batch, so evict duplicates incrementally to limit memory.
        buffer = []
        n_buffered = 0
        capacity = group_windows // 4
        for batch in batches:
            buffer.append(_unpack_suffixes(batch, decompressor))
            n_buffered += len(buffer[-1])
            if n_buffered > capacity:
                spans, first_occurrences = _resolve_group_repeats(buffer, min_words)
                buffer = [first_occurrences]
                n_buffered = len(first_occurrences)
                capacity = max(capacity, 2 * len(first_occurrences))
                yield spans
        yield _resolve_group_repeats(buffer, min_words)[0]

    # Sort for determinism: a retried task builds the same batches and so routes each suffix to the same group.
    blocks = texts.sortWithinPartitions("id", "variant").mapInArrow(
        partition_suffixes, "group int, n bigint, block binary"
    )
    blocks = blocks.repartitionById(get_shuffle_partitions(texts.sparkSession), "group")
    schema = "id bigint, variant int, start bigint, end bigint, from_tree boolean"
    return blocks.groupBy("group").applyInArrow(find_group_spans, schema)


def remove_repeated_passages(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 20,
    group_windows: int = WINDOWS_PER_GROUP,
) -> DataFrame:
    """Return each row's id, ``n_words``, ``n_removed``, the removed word ``spans`` and the remaining ``text``.

    A word is removed if it is in a window of ``min_words`` consecutive words that also occurs earlier, either under
    a smaller id or at an earlier start in the same text. Ids must be integers. Texts are split on ASCII whitespace
    and never truncated, and all windows come from the original input. Null and empty texts are returned as empty.

    Rows with the same id and text count as one document, and each gets the same result. Different texts with the
    same id are ordered by hash. Rows with a null id cannot be ordered, so they are excluded from matching and keep
    their full text. Empty input returns an empty result. Other columns are not read, so their names cannot conflict.
    """
    rows = documents.select(
        col(id_column).cast("bigint").alias("id"),
        F.hash(text_column).alias("variant"),
        col(text_column).alias("text"),
    )
    spans = find_repeated_spans(rows.where(isnotnull("id")), min_words, group_windows)
    with freeing_shuffles(documents.sparkSession):
        spans = materialize(
            spans.groupBy("id", "variant").agg(
                collect_list(struct("start", "end")).alias("spans")
            )
        )
    result_col = remove_spans(col("text"), col("spans"), NON_SPACE)
    cleaned = rows.join(hint_shuffle_hash(spans), ["id", "variant"], "left").select(
        "id", result_col.alias("cut")
    )
    return cleaned.select(col("id").alias(id_column), "cut.*")
