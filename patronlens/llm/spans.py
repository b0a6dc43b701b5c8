"""Merging word spans and removing them from texts. Spans use zero-based word indices with an exclusive ``end``."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from patronlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    to_struct_array,
)
from patronlens.llm.tasks import make_text_udf
from patronlens.llm.words import TokenizedTexts

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def merge_spans(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent spans within each text, and return them sorted by text index and start."""
    stride = ends.max(initial=0) + 1
    starts = np.sort(text_indices * stride + starts)
    ends = np.sort(text_indices * stride + ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return *np.divmod(starts[is_boundary[:-1]], stride), ends[is_boundary[1:]] % stride


def remove_spans(text: Column, spans: Column, byte_classes: bytes) -> Column:
    """Remove word spans and return a struct of ``n_words``, ``n_removed``, merged ``spans`` and the remaining ``text``.

    Each span is removed with its trailing separators; all other bytes are preserved. ``byte_classes`` controls
    tokenization.
    """

    def remove_from_batch(texts: pa.Array, span_lists: pa.ListArray) -> pa.StructArray:
        words = TokenizedTexts.of(texts, byte_classes)
        flat_spans = span_lists.flatten()
        n = len(texts)
        rows = np.repeat(np.arange(n), pc.list_value_length(span_lists).fill_null(0))
        rows, starts, ends = merge_spans(
            rows,
            flat_spans.field("start").to_numpy(),
            flat_spans.field("end").to_numpy(),
        )
        word_starts = np.append(words.starts, len(words.data))
        first_word = words.offsets[rows]
        byte_starts = word_starts[first_word + starts]
        byte_ends = np.minimum(
            word_starts[first_word + ends], words.text_offsets[rows + 1]
        )
        kept_ranges = zip(
            [0, *byte_ends.tolist()],
            [*byte_starts.tolist(), len(words.data)],
            strict=True,
        )
        sizes = np.diff(words.text_offsets) - np.bincount(
            rows, byte_ends - byte_starts, n
        ).astype(np.int64)
        return to_struct_array(
            n_words=words.counts,
            n_removed=np.bincount(rows, ends - starts, n).astype(np.int64),
            spans=to_list_array(to_struct_array(start=starts, end=ends), rows, n),
            text=to_binary_array(
                b"".join(words.data[a:b] for a, b in kept_ranges),
                lengths_to_offsets(sizes),
            ).view(pa.string()),
        )

    return make_text_udf(
        remove_from_batch,
        f"n_words bigint, n_removed bigint, spans {SPANS_SCHEMA}, text string",
    )(text, spans)
