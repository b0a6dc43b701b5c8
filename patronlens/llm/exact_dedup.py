"""Exact deduplication by 128-bit content hash, verified by a byte comparison within each hash group.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single space. Only
hashes are grouped across the full corpus; texts are shuffled only when they share a hash. Everything runs in the JVM.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    unhex,
    xxhash64,
)

from patronlens.llm.groups import (
    id_sort_key,
    keep_first_per_group,
    split_by_bloom_filter,
)
from patronlens.operators.joins import join_aggregate
from patronlens.workspace import materialize

ContentHash = Callable[[Column], Column]


def normalize_whitespace(text: str | Column) -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to a single space. Nulls become empty strings."""
    # A single space is already normalized, so excluding it from the pattern avoids most replacements.
    return regexp_replace(
        coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )


def md5(content: Column) -> Column:
    """Return the MD5 digest as a 16-byte binary value."""
    return unhex(F.md5(content))


def _filter_duplicate_hashes(digests: DataFrame) -> DataFrame:
    duplicate_hashes = materialize(
        digests.groupBy("hash").count().where("count > 1").select("hash")
    )
    return digests.join(duplicate_hashes, "hash", "left_semi")


def find_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: ContentHash = md5,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and the ``text_sha256`` of its normalized text.

    Each duplicate group keeps the row with the smallest id, with null ids sorting last. Texts can be of any length,
    and null and empty texts are treated as equal. Fully identical rows are all counted and returned, but at most one
    is marked ``kept``. Empty input produces empty output. Distinct texts that collide under ``content_hash`` are not
    merged. Other columns are ignored, so their names cannot conflict.
    """
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))

    def normalize_and_hash(df: DataFrame) -> DataFrame:
        normalized = df.select("id", normalize_whitespace("text").alias("content"))
        return normalized.withColumns(
            {"hash": content_hash(col("content")), "text_sha256": sha2("content", 256)}
        )

    digests = materialize(normalize_and_hash(texts).drop("content"))
    candidate_ids = materialize(
        _filter_duplicate_hashes(digests).select(col("id").alias("suspect")).distinct()
    )
    is_candidate = col("id").eqNullSafe(col("suspect"))

    prefiltered, _ = split_by_bloom_filter(texts, candidate_ids)
    candidates = normalize_and_hash(
        prefiltered.join(candidate_ids.hint("merge"), is_candidate, "left_semi")
    )
    candidates = materialize(
        candidates.withColumn("place", id_sort_key(monotonically_increasing_id()))
    )
    groups = candidates.groupBy("hash", "content").agg(
        F.min("place").alias("first"), count("*").alias("group_size")
    )
    verified = join_aggregate(candidates, groups, ["hash", "content"]).select(
        "id", "first.id", "group_size", col("place") == col("first"), "text_sha256"
    )
    singletons = digests.join(candidate_ids, is_candidate, "left_anti").select(
        "id", "id", lit(1), lit(True), "text_sha256"
    )
    return verified.union(singletons).toDF(
        id_column, "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    content_hash: ContentHash = md5,
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` marks as ``kept``, with all columns unchanged."""
    digests = documents.select(
        col(id_column).alias("member_id"),
        xxhash64(text_column).alias("text_hash"),
        content_hash(normalize_whitespace(text_column)).alias("hash"),
    )
    members = materialize(
        _filter_duplicate_hashes(materialize(digests))
        .withColumnRenamed("hash", "group")
        .distinct()
    )
    return keep_first_per_group(
        documents, members, id_column, text_column, normalize_whitespace("text")
    )
