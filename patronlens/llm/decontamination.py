"""Detect and remove corpus passages that leak a benchmark's test items.

The tokenized items are indexed in a generalized suffix automaton. Each task streams its documents through the
automaton, so the corpus is never shuffled. Words are runs of letters, digits and non-ASCII characters, with ASCII
letters lowercased.
"""

import itertools
import math
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_union,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from patronlens.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
    find_run_offsets,
    iter_batch_slices,
)
from patronlens.llm.spans import SPANS_SCHEMA, merge_spans, remove_spans
from patronlens.llm.suffix_automaton import ITEM_BATCH_SIZE, SuffixAutomaton
from patronlens.llm.tasks import broadcast, rebatch_by_size, make_text_udf
from patronlens.llm.words import ALPHANUMERIC, TokenizedTexts, encode_words
from patronlens.operators.joins import join_aggregate
from patronlens.workspace import materialize

# Target bytes of item text per shard. The resulting automaton is about twelve times as large.
SHARD_BYTES = 1 << 23
_STREAM_BATCH_BYTES = 1 << 21


class _BenchmarkShard(NamedTuple):
    """A shard of test items: their suffix ``automaton``, the ``vocabulary`` encoding their words, and their ``ids``."""

    automaton: SuffixAutomaton
    vocabulary: pa.Array
    ids: pa.Array

    @classmethod
    def of(
        cls, ids: pa.Array, texts: pa.Array, min_words: int, coverage: float
    ) -> Self:
        words = TokenizedTexts.of(texts, ALPHANUMERIC, lower=True)
        encoded = words.values().dictionary_encode()
        items = [
            encoded.indices[start:end].to_pylist()
            for start, end in itertools.pairwise(words.offsets.tolist())
        ]
        window_sizes = [
            min(min_words, math.ceil(round(coverage * len(item), 9))) for item in items
        ]
        return cls(SuffixAutomaton.of(items, window_sizes), encoded.dictionary, ids)

    def windows(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return each text's word count, and the text index, start, end and item group of each matching window."""
        word_ids, offsets = encode_words(texts, self.vocabulary)
        run_offsets = np.union1d(find_run_offsets(word_ids >= 0), offsets)
        in_vocabulary = word_ids[run_offsets[:-1]] >= 0
        starts, ends, groups = self.automaton.windows(
            word_ids, run_offsets[:-1][in_vocabulary], run_offsets[1:][in_vocabulary]
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        return (
            np.diff(offsets),
            row_indices,
            starts - offsets[row_indices],
            ends - offsets[row_indices],
            groups,
        )

    def findings(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield slices of ``batch`` with ``n_words``, contaminated ``spans`` and matching ``item_ids`` for each ``text``.

        Item ids are looked up once per (text, group) pair, regardless of how often a window matches, and only for a
        few texts at a time.
        """
        n_words, row_indices, starts, ends, groups = self.windows(batch["text"])
        packed_pairs, (row_indices, starts, ends) = np.unique(
            row_indices << 32 | groups
        ), merge_spans(row_indices, starts, ends)
        batch = batch.append_column("n_words", pa.array(n_words))
        batch = batch.append_column(
            "spans",
            to_list_array(
                to_struct_array(start=starts, end=ends), row_indices, len(batch)
            ),
        )
        row_indices = packed_pairs >> 32
        groups = packed_pairs & 0xFFFFFFFF
        item_counts = np.bincount(
            row_indices, self.automaton.group_sizes(groups), len(batch)
        ).astype(np.int64)
        for row_slice in iter_batch_slices(
            lengths_to_offsets(item_counts), ITEM_BATCH_SIZE
        ):
            pair_slice = slice(
                *np.searchsorted(row_indices, [row_slice.start, row_slice.stop])
            )
            item_rows, item_indices = self.automaton.items_of(
                row_indices[pair_slice] - row_slice.start, groups[pair_slice]
            )
            yield batch[row_slice].append_column(
                "item_ids",
                to_list_array(
                    self.ids.take(item_indices), item_rows, len(batch[row_slice])
                ),
            )


def _find_shard_matches(df: DataFrame, shard: Broadcast) -> DataFrame:
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, _STREAM_BATCH_BYTES):
            yield from shard.value.findings(batch)

    match_schema = f"n_words bigint, spans {SPANS_SCHEMA}, item_ids array<string>"
    return df.mapInArrow(
        match_batches, f"{df.schema.toNullable().toDDL()}, {match_schema}"
    )


def _is_contaminated(shard: Broadcast) -> Column:
    """Return whether the ``text`` column contains a matching window from any item in ``shard``."""

    def has_match(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.bincount(shard.value.windows(texts)[1], minlength=len(texts)) > 0
        )

    return make_text_udf(has_match, "boolean", _STREAM_BATCH_BYTES)("text")


def _text_digest() -> Column:
    return sha2("text", 256).alias("digest")


class Benchmark:
    """Benchmark test items and the thresholds at which a passage counts as contaminated.

    A passage is contaminated if it matches ``min_words`` consecutive words of an item, or consecutive words that make
    up at least the fraction ``coverage`` of the item. By default, items shorter than ``min_words`` must therefore match
    in full. Items with no words never match. Items with a null id are matched but omitted from ``item_ids``, and
    duplicate ids are listed once.

    Items are split into shards of about ``shard_bytes``, each with its own automaton. Every additional shard costs
    another pass over the corpus and materializes only its matches. Only the specified columns are read, so other
    column names cannot conflict.
    """

    def __init__(
        self,
        items: DataFrame,
        id_column: str = "item_id",
        text_column: str = "text",
        min_words: int = 10,
        coverage: float = 1.0,
        shard_bytes: int = SHARD_BYTES,
    ):
        if min_words < 1 or not 0 < coverage <= 1:
            raise ValueError(
                "min_words must be positive, and coverage above 0 and at most 1"
            )
        self._items = items.select(
            col(id_column).cast("string").alias("id"), col(text_column).alias("text")
        )
        self._limits = (min_words, coverage)
        self._shard_bytes = shard_bytes

    def _passes(
        self, find_matches: Callable[[Broadcast], DataFrame]
    ) -> tuple[Broadcast, DataFrame | None]:
        """Shard the distinct items and run ``find_matches`` on every shard except the last.

        Returns the last shard's broadcast and the union of the materialized matches (``None`` for a single shard).
        """
        items, matches = self._items.distinct(), []
        n_shards = (
            items.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // self._shard_bytes + 1

        def broadcast_shard(shard_index: int) -> Broadcast:
            shard_items = items.where(
                (col("text") != "")
                & (pmod(xxhash64("id", "text"), lit(n_shards)) == shard_index)
            )
            columns = [
                column.combine_chunks() for column in shard_items.toArrow().columns
            ]
            return broadcast(
                items.sparkSession, _BenchmarkShard.of(*columns, *self._limits)
            )

        for shard in map(broadcast_shard, range(n_shards - 1)):
            matches.append(materialize(find_matches(shard)))
            shard.destroy()
        return broadcast_shard(n_shards - 1), (
            reduce(DataFrame.union, matches) if matches else None
        )

    def remove_leaks(
        self, documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id, ``n_words``, ``n_hit``, ``item_ids``, contaminated ``spans`` and cleaned ``text``.

        Item ids are sorted as strings. Texts are scanned in full regardless of length, and uncontaminated texts,
        including null and empty ones, are returned unchanged. Rows with null or duplicate ids get no special
        treatment. Empty input produces empty output.
        """
        texts = documents.select(id_column, text_column).toDF("id", "text")
        has_leaks = size("spans") > 0

        def find_matches_by_digest(shard: Broadcast) -> DataFrame:
            matches = _find_shard_matches(texts.select("text"), shard).where(has_leaks)
            return matches.select(_text_digest(), "spans", "item_ids").dropDuplicates(
                ["digest"]
            )

        last_shard, prior_matches = self._passes(find_matches_by_digest)
        result = _find_shard_matches(texts, last_shard)
        if prior_matches is not None:
            prior_matches = prior_matches.groupBy("digest").agg(
                collect_list(struct("spans", "item_ids")).alias("earlier")
            )
            merged_columns = {
                name: array_union(name, flatten(f"earlier.{name}"))
                for name in ("spans", "item_ids")
            }
            result = join_aggregate(
                result.select("*", _text_digest()), prior_matches, "digest", "left"
            )
            result = result.withColumns(
                {
                    name: coalesce(merged, name)
                    for name, merged in merged_columns.items()
                }
            )
        result = result.withColumn(
            "cut",
            remove_spans(when(has_leaks, col("text")), col("spans"), ALPHANUMERIC),
        )
        return result.select(
            col("id").alias(id_column),
            "n_words",
            col("cut.n_removed").alias("n_hit"),
            sort_array(array_compact("item_ids")).alias("item_ids"),
            "cut.spans",
            when(has_leaks, col("cut.text")).otherwise(col("text")).alias("text"),
        )

    def drop_leaking(
        self, documents: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows with no :meth:`remove_leaks` matches, with all columns unchanged. Skips the item id lookup."""
        rows = documents.select(struct("*"), text_column).toDF("row", "text")
        last_shard, contaminated_digests = self._passes(
            lambda shard: rows.where(_is_contaminated(shard))
            .select(_text_digest())
            .distinct()
        )
        if contaminated_digests is not None:
            rows = rows.select("*", _text_digest()).join(
                contaminated_digests, "digest", "left_anti"
            )
        return rows.where(~_is_contaminated(last_shard)).select("row.*")
