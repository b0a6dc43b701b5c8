"""Grouping of rare spelling variants under much more frequent words at edit distance 1."""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    translate,
    zeroifnull,
)

from patronlens.llm.permuterm import TERMINATOR, find_edit_neighbors
from patronlens.workspace import freeing_shuffles, materialize, materialize_with_metric

LATIN_LETTER = r"[A-Za-zÀ-ÿ]"


def ascii_lower(text: str | Column) -> Column:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def count_words(
    documents: DataFrame,
    text_column: str = "text",
    min_length: int = 7,
    letter_pattern: str = LATIN_LETTER,
) -> DataFrame:
    """Return each ASCII-lowercased ``word`` of at least ``min_length`` code points with its count ``n``.

    A word is a maximal run of ``letter_pattern`` matches. Texts are never truncated, and duplicate rows are all
    counted. Null and empty texts have no words, and empty input returns an empty result. Other columns are not
    read, so their names and values do not matter.
    """
    matches = regexp_extract_all(
        text_column, lit(f"{letter_pattern}{{{min_length},}}"), 0
    )
    words = documents.select(explode(matches).alias("word"))
    return words.groupBy(ascii_lower("word").alias("word")).agg(count("*").alias("n"))


def _without_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a table that grows with the vocabulary is never broadcast."""
    return df.hint("merge")


def _resolve_roots(forms: DataFrame, max_chain_length: int) -> DataFrame:
    """Add the ``root`` of each ``number``'s chain of forms by pointer jumping: each join doubles the hops followed."""
    forms = forms.withColumn("root", col("form"))
    for _ in range((max_chain_length - 1).bit_length()):
        forms = materialize(forms)
        ancestors = forms.selectExpr("number AS root", "root AS further")
        forms = forms.join(_without_broadcast(ancestors), "root", "left")
        forms = forms.select(
            "number", "form", coalesce("further", "root").alias("root")
        )
    return forms


def group_variants(
    counts: DataFrame, min_count: int = 2, dominance: float = 10
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for words seen at least ``min_count`` times.

    Two words are neighbors if they differ by one inserted, deleted or substituted code point. A word's form is its
    most frequent neighbor (ties broken by code-point order) if that neighbor is at least ``dominance`` times as
    frequent, and null otherwise. The root is found by following forms transitively, so all variants share a root.

    ``counts`` has one row per word, as returned by :func:`count_words`. Words may be of any length. Rows with a null
    and words containing NUL are dropped, other columns are not read, and empty input returns an empty result.
    """
    if min_count < 1 or dominance <= 1:
        raise ValueError("min_count must be positive, and dominance above 1")
    words = counts.select("word", "n").where(
        (col("n") >= min_count) & ~col("word").contains(TERMINATOR)
    )
    with freeing_shuffles(counts.sparkSession):
        words, (max_length, max_count) = materialize_with_metric(
            words, array(F.max(length("word")), F.max("n"))
        )
        # Number words by descending frequency, so the best form is the neighbor with the lowest number.
        words = materialize(
            words.orderBy(desc("n"), "word").withColumn(
                "number", monotonically_increasing_id()
            )
        )
        neighbors = materialize(find_edit_neighbors(words, max_length or 0))

    def alias_words(prefix: str) -> DataFrame:
        return _without_broadcast(words.toDF(f"{prefix}_word", f"{prefix}_n", prefix))

    candidates = (
        neighbors.selectExpr("number", "lowest AS form")
        .join(_without_broadcast(words), "number")
        .join(alias_words("form"), "form")
    )
    forms = candidates.where(
        col("form_n") >= dominance * col("n").cast("decimal(19,0)")
    ).select("number", "form")
    forms = _resolve_roots(
        forms,
        math.floor(math.log((max_count or min_count) / min_count, dominance) + 1e-9),
    )
    forms = forms.join(alias_words("form"), "form").join(alias_words("root"), "root")
    return (
        words.join(_without_broadcast(neighbors), "number", "left")
        .join(_without_broadcast(forms), "number", "left")
        .select(
            "word",
            col("form_word").alias("form"),
            coalesce("root_word", "word").alias("root"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            "form_n",
        )
    )
