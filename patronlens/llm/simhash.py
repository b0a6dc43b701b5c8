"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002) of word shingles.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched and clustered into components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, xxhash64

from patronlens.llm.arrays import lengths_to_offsets
from patronlens.llm.groups import keep_first_per_group
from patronlens.llm.pigeonring import find_spanning_edges
from patronlens.llm.tasks import make_text_udf
from patronlens.llm.words import NON_SPACE, iter_word_chunks
from patronlens.operators.graph.components import connected_components
from patronlens.operators.joins import join_aggregate
from patronlens.workspace import materialize

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    float
)


def _iter_shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and 8-byte hash of each full shingle, one chunk at a time.

    Trailing words carry over to the next chunk, so shingles that cross a chunk boundary are included.
    """
    tokens = pa.array([b""] * (shingle_words - 1), pa.binary())
    text_indices = np.full(shingle_words - 1, -1)
    digest = xxhash.xxh64_digest
    for words in iter_word_chunks(texts, NON_SPACE, lower=True):
        tokens = pa.concat_arrays([tokens, words.values()])
        text_indices = np.append(text_indices, words.owners())
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(tokens)], tokens), b" "
        )[0].as_py()
        offsets = lengths_to_offsets(pc.binary_length(tokens).to_numpy() + 1)
        starts = np.flatnonzero(
            text_indices[: len(words)] == text_indices[shingle_words - 1 :]
        )
        bounds = zip(
            offsets[starts].tolist(),
            (offsets[starts + shingle_words] - 1).tolist(),
            strict=True,
        )
        hashes = b"".join([digest(joined[a:b], _SEED) for a, b in bounds])
        yield text_indices[starts], np.frombuffer(hashes, np.uint8).reshape(-1, 8)
        tokens = tokens[len(words) :]
        text_indices = text_indices[len(words) :]


def compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute the :func:`simhash` of each text. Bit counts are additive, so texts are tokenized one chunk at a time."""
    n = len(texts)
    bit_counts = np.zeros((n, 64))
    n_shingles = np.zeros(n, np.int64)
    for text_indices, hashes in _iter_shingle_hashes(texts, shingle_words):
        histograms = (
            np.bincount(text_indices * 256 + byte, minlength=n * 256).reshape(n, 256)
            for byte in hashes.T
        )
        bit_counts += np.hstack([histogram @ _BYTE_TO_BITS for histogram in histograms])
        n_shingles += np.bincount(text_indices, minlength=n)
    fingerprints = (
        np.packbits(2 * bit_counts > n_shingles[:, None]).view(">u8").astype(np.uint64)
    )
    short_rows = np.flatnonzero(n_shingles == 0)
    shingles = (
        b" ".join((text or b"").lower().split())
        for text in texts.take(short_rows).cast(pa.binary()).to_pylist()
    )
    fingerprints[short_rows] = np.fromiter(
        (xxhash.xxh64_intdigest(s, _SEED) if s else 0 for s in shingles), np.uint64
    )
    return pa.array(fingerprints.view(np.int64))


def simhash(text: str | Column, shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes, duplicates included.

    Texts are split on ASCII whitespace and only A-Z are lowercased. A text shorter than a shingle is treated as
    a single shingle, and a text without words has fingerprint zero.
    """
    return make_text_udf(
        lambda texts: compute_fingerprints(texts, shingle_words), "bigint"
    )(text)


def _assign_components(
    documents: DataFrame,
    id_column: str,
    text_column: str,
    shingle_words: int,
    distance: int,
) -> DataFrame:
    """Return each row's ``id``, ``text_hash`` and ``fingerprint``, plus group id and aggregates (null for singletons)."""
    rows = documents.select(
        col(id_column).alias("id"),
        xxhash64(text_column).alias("text_hash"),
        simhash(text_column, shingle_words).alias("fingerprint"),
    )
    rows = materialize(rows)
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min("id").alias("id"), count("*").alias("n_rows")
        )
    )
    edges = find_spanning_edges(fingerprints, distance).select(
        col("src").cast("string"), col("dst").cast("string")
    )
    components = connected_components(materialize(edges), task_links=0)
    components = components.select(
        col("vertex").cast("bigint").alias("fingerprint"),
        col("component").cast("bigint"),
    )
    labeled = fingerprints.join(components, "fingerprint", "left").where(
        isnotnull("component") | (col("n_rows") > 1)
    )
    labeled = materialize(
        labeled.withColumn("group", coalesce("component", "fingerprint"))
    )
    group_stats = labeled.groupBy("group").agg(
        F.min("id").alias("first_id"), F.sum("n_rows").alias("group_size")
    )
    return rows.join(
        join_aggregate(labeled.select("fingerprint", "group"), group_stats, "group"),
        "fingerprint",
        "left",
    )


def find_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Return the id, ``fingerprint``, ``component_id`` and ``component_size`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the smallest id in
    the connected component. The search is exact and texts are never truncated. Null and empty texts have
    fingerprint zero and are matched like any other. Duplicate rows are all counted and returned. ``component_id``
    is null only if every id in the component is null. Empty input returns an empty result.
    Other columns are not read, so their names cannot conflict.
    """
    return _assign_components(
        documents, id_column, text_column, shingle_words, max_distance
    ).select(
        col("id").alias(id_column),
        "fingerprint",
        coalesce("first_id", "id").alias("component_id"),
        coalesce("group_size", lit(1)).alias("component_size"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep one row with the smallest id per :func:`find_near_duplicates` component, preserving all columns."""
    grouped = _assign_components(
        documents, id_column, text_column, shingle_words, max_distance
    ).where(isnotnull("group"))
    members = materialize(
        grouped.select(col("id").alias("member_id"), "text_hash", "group").distinct()
    )
    return keep_first_per_group(documents, members, id_column, text_column)
