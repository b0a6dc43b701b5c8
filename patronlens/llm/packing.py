"""Pack tokenised documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

The whole corpus is treated as a single bin packing problem. Only the histogram of piece lengths is collected to
the driver, and the resulting plan is broadcast; the capacity bounds the size of both. Each piece is assigned a
slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
)

from patronlens.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from patronlens.llm.groups import hint_shuffle_hash
from patronlens.llm.packing_plan import PackingPattern, plan_sequences
from patronlens.llm.tasks import broadcast
from patronlens.llm.tokenization import Encoder
from patronlens.operators.ranking import add_row_numbers
from patronlens.workspace import materialize


def _pieces(texts: DataFrame, encoder: Encoder, capacity: int) -> DataFrame:
    """Tokenise and split the texts, and return the materialized pieces, each with a unique ``row`` id."""
    broadcast_encoder = broadcast(texts.sparkSession, encoder)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, n_tokens in broadcast_encoder.value.encode(batches):
            n_pieces = -(-n_tokens // capacity)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = concat_ranges(np.zeros_like(n_tokens), n_pieces)
            lengths = np.minimum(n_tokens[doc_idx] - piece_idx * capacity, capacity)
            columns = {
                "id": batch["id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "length": lengths,
            }
            yield pa.record_batch(
                {
                    **columns,
                    "ids": to_binary_array(
                        token_ids, token_ids.itemsize * lengths_to_offsets(lengths)
                    ),
                }
            )

    pieces = texts.mapInArrow(
        split_documents,
        f"id {dict(texts.dtypes)['id']}, piece int, length bigint, ids binary",
    )
    return materialize(
        pieces.withColumns(
            {"row": monotonically_increasing_id(), "ids_crc32": crc32("ids")}
        )
    )


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length: its rank range, pieces per sequence, and first sequence and offset."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for lengths, n_sequences in patterns:
        offset = 0
        for length, count in Counter(lengths).items():
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * n_sequences,
                    count,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += count * n_sequences
            offset += count * length
        first_sequence += n_sequences
    column_names = [
        "length",
        "first_rank",
        "end_rank",
        "each",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(slots, np.int64).reshape(-1, len(column_names)).T), column_names
    )


def pack_documents(
    documents: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document piece, with the ``sequence_id`` and ``offset`` it is packed at.

    Each row has the document id, the ``piece`` index, the ``start`` and ``length`` in tokens, the token ``ids`` as
    little-endian 32-bit integers, and their ``ids_crc32``. Only documents longer than ``capacity`` are split, into
    full pieces and a remainder. Sequences are numbered from 0 and filled contiguously. Pieces of equal length are
    assigned in order of document id (nulls last) and piece index, so the result is independent of partitioning.

    A null or empty text is encoded as just the end-of-text token. Rows with null or duplicate ids are packed like
    any other, each into its own pieces. Empty input gives empty output. Other columns are not read, so their names
    cannot conflict.
    """
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    pieces = _pieces(texts, encoder, capacity)
    ranks = add_row_numbers(
        pieces.drop("ids"),
        [asc_nulls_last("id"), "piece", "ids_crc32", "row"],
        "rank",
        ["length"],
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    slots = documents.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )

    ranked = pieces.join(hint_shuffle_hash(ranks.select("row", "rank")), "row")
    assigned = ranked.join(F.broadcast(slots), "length").where(
        "rank >= first_rank AND rank < end_rank"
    )
    return assigned.select(
        col("id").alias(id_column),
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        "length",
        "ids_crc32",
        expr("first_sequence + (rank - first_rank) div each").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % each * length").alias("offset"),
        "ids",
    )


def assemble_sequences(pieces: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Aggregate the output of :func:`pack_documents` into one row per ``sequence_id``.

    Each row has the concatenated token ``ids`` and the ``pieces`` metadata needed to build attention masks.
    """
    sorted_parts = sort_array(
        collect_list(struct("offset", "length", id_column, "piece", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )
