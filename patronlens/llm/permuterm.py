"""Find words at edit distance 1 using their sorted rotations (the permuterm index of Garfield, 1976).

Append a terminator to the word ``xcy`` and rotate it to ``y$xc``. All words that differ from it only at ``c`` then
fall in the range of rotations with the prefix ``y$x``, and the word ``xy``, with ``c`` deleted, has a rotation equal
to that prefix. A range therefore has at most one row per alphabet character plus one, regardless of vocabulary skew.
"""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    inline,
    lit,
    nth_value,
    repeat,
    sequence,
    struct,
    substring,
)

TERMINATOR = "\0"
# Literal rotations take space quadratic in the word length, so longer prefixes are stored as rolling hashes.
MAX_UNHASHED_LENGTH = 64

_HASH_MODULUS = 2**127 - 1
_HASH_BASE = 0x2360ED051FC65DA44385DF649FCCF645
_HASH_BATCH_ROWS = 1 << 16


def _build_literal_rotations(words: DataFrame) -> DataFrame:
    """Emit each rotation keyed by the ``prefix`` before its last character, and again in full with ``is_whole`` set.

    Deleting any character from a run of identical ones gives the same word, so ``opens_run`` flags only the first.
    """
    length, start = col("length"), col("start")
    doubled_word = repeat(concat("word", lit(TERMINATOR)), 2)
    doubled = words.select(
        "number", F.length("word").alias("length"), doubled_word.alias("twice")
    )
    rotated = doubled.withColumn("start", explode(sequence(lit(1), length + 1)))
    truncated = substring("twice", start, length), substring("twice", start + length, 1)
    full = substring("twice", start, length + 1), lit("")
    variants = [
        struct(prefix.alias("prefix"), last.alias("last"))
        for prefix, last in (truncated, full)
    ]
    return (
        rotated.select(inline(array(*variants)), "number")
        .where(col("last") != TERMINATOR)
        .selectExpr(
            "prefix",
            "last = '' AS is_whole",
            "NOT endswith(prefix, last) AS opens_run",
            "number",
        )
    )


def _iter_rolling_hashes(word: str) -> Iterator[tuple[str, bool, bool]]:
    """Yield the rows of :func:`_build_literal_rotations` with 127-bit prefix hashes, in constant time per row."""
    terminated = word + TERMINATOR
    hash_value = 0
    leading_power = pow(_HASH_BASE, len(word), _HASH_MODULUS)
    for char in terminated:
        hash_value = (hash_value * _HASH_BASE + ord(char) + 1) % _HASH_MODULUS
    for prev_char, char in itertools.pairwise(TERMINATOR + terminated):
        hash_value = (hash_value - leading_power * (ord(char) + 1)) % _HASH_MODULUS
        if len(word) > MAX_UNHASHED_LENGTH and char != TERMINATOR:
            yield f"{hash_value:x}", False, char != prev_char
        hash_value = (hash_value * _HASH_BASE + ord(char) + 1) % _HASH_MODULUS
        yield f"{hash_value:x}", True, False


def _build_hashed_rotations(words: DataFrame) -> DataFrame:
    def hash_rotations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        output_rows = (
            (*rotation, row["number"])
            for row in input_rows
            for rotation in _iter_rolling_hashes(row["word"])
        )
        while chunk := list(itertools.islice(output_rows, _HASH_BATCH_ROWS)):
            columns = map(pa.array, zip(*chunk, strict=True))
            yield pa.record_batch(
                list(columns), ["prefix", "is_whole", "opens_run", "number"]
            )

    schema = "prefix string, is_whole boolean, opens_run boolean, number bigint"
    return words.select("word", "number").mapInArrow(hash_rotations, schema)


def find_edit_neighbors(words: DataFrame, max_length: int) -> DataFrame:
    """Return the neighbor count ``n_near`` and the ``lowest`` neighbor number for each word ``number`` with neighbors.

    Neighbors differ by one inserted, deleted or substituted code point. ``words`` must be materialized, distinct
    and numbered, and no word may contain :data:`TERMINATOR` or be longer than ``max_length``. Counts and minimums
    come from window aggregates over each prefix, so word pairs are never generated.
    """
    rotations = _build_literal_rotations(
        words.where(F.length("word") <= MAX_UNHASHED_LENGTH)
    )
    if max_length >= MAX_UNHASHED_LENGTH:
        hashed_rotations = _build_hashed_rotations(
            words.where(F.length("word") >= MAX_UNHASHED_LENGTH)
        )
        rotations = rotations.where(F.length("prefix") <= MAX_UNHASHED_LENGTH).union(
            hashed_rotations
        )
    prefix_window = (
        Window.partitionBy("prefix")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_prefix_stats = rotations.repartitionByRange("prefix").select(
        "*",
        count("*").over(prefix_window).alias("n_rows"),
        count_if("is_whole").over(prefix_window).alias("n_whole"),
        count_if("opens_run").over(prefix_window).alias("n_longer"),
        F.min("number").over(prefix_window).alias("first"),
        nth_value("number", 2).over(prefix_window).alias("second"),
    )
    return (
        with_prefix_stats.where("n_rows > 1")
        .groupBy("number")
        .agg(
            expr(
                "sum(if(is_whole, n_longer, n_rows - 1 - if(opens_run, 0, n_whole)))"
            ).alias("n_near"),
            expr("min(if(number = first, second, first))").alias("lowest"),
        )
    )
