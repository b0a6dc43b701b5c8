"""Helpers for joining results back to documents and keeping one document per group."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from patronlens.workspace import materialize

# Maximum number of 64-bit words in a Bloom filter, enough for about ten million ids.
BLOOM_FILTER_WORDS = 1 << 20
_BLOOM_BITS_PER_ID = 4


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Mark the narrow side of a join with documents as the shuffle hash build side, so the texts need no sort.

    This side grows with the corpus, so it is never broadcast.
    """
    return df.hint("shuffle_hash")


def _bloom_index_and_mask(n_words: int) -> tuple[Column, Column]:
    """Return the word index and bit mask for the ``id`` column in a blocked Bloom filter."""
    id_hash = xxhash64("id")
    bit_positions = [
        shiftrightunsigned(id_hash, 58 - 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_ID)
    ]
    masks = [
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    ]
    return pmod(id_hash, lit(n_words)), reduce(
        lambda acc, mask: acc.bitwiseOR(mask), masks
    )


def split_by_bloom_filter(
    df: DataFrame, ids: DataFrame, n_words: int = BLOOM_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``id`` may be in the single-column ``ids`` and the rest, shuffling neither part.

    Only a Bloom filter of at most ``n_words`` rows is broadcast. False positives increase as the filter fills up, but
    there are no false negatives. Null ids match each other, and both id columns must have the same type.
    """
    word_index, mask = _bloom_index_and_mask(n_words)
    bloom_filter = materialize(
        ids.toDF("id")
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    probed = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    might_contain = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(might_contain).select(*df.columns), probed.where(
        ~might_contain
    ).select(*df.columns)


def id_sort_key(*tiebreakers: str | Column) -> Column:
    """Return a sort key that orders rows by ``id`` (nulls last), then by ``tiebreakers``."""
    return struct(isnull("id"), "id", *tiebreakers)


def keep_first_per_group(
    documents: DataFrame,
    members: DataFrame,
    id_column: str,
    text_column: str,
    *extra_keys: Column
) -> DataFrame:
    """Deduplicate ``documents``, keeping the first row of each group by :func:`id_sort_key`.

    ``members`` has one row per ``member_id`` and ``text_hash`` (XXH64), with its ``group``. Documents with no group
    are kept, and bypass the join unless they are false positives of :func:`split_by_bloom_filter`. ``extra_keys`` are
    expressions over ``text`` that subdivide the groups. Map-side aggregation reduces each group to one row per task
    before the shuffle, so groups can be of any size.
    """
    rows = documents.select(col(id_column).alias("id"), struct("*").alias("row"))
    candidates, non_members = split_by_bloom_filter(rows, members.select("member_id"))
    text = col("row")[text_column]
    is_member = col("id").eqNullSafe(col("member_id")) & (
        xxhash64(text) == col("text_hash")
    )
    candidates = candidates.join(members.hint("merge"), is_member, "left")
    matched = candidates.where(isnotnull("group")).withColumn("text", text)
    first_rows = matched.groupBy("group", *extra_keys).agg(
        min_by("row", id_sort_key("text_hash")).alias("row")
    )
    retained_dfs = (
        df.select("row")
        for df in (non_members, candidates.where(isnull("group")), first_rows)
    )
    return reduce(DataFrame.union, retained_dfs).select("row.*")
