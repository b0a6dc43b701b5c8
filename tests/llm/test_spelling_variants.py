"""Tests for grouping spelling variants. All misspellings are synthetic."""

import random
import re
from collections import Counter

import pytest

from patronlens.llm.permuterm import MAX_UNHASHED_LENGTH
from patronlens.llm.spelling_variants import count_words, group_variants
from tests.llm.brute_force import find_spelling_variants
from tests.llm.examples import DOCUMENTS_SCHEMA, add_conflicting_columns
from tests.support import assert_rows

WORD_COUNTS_SCHEMA = "word string, n bigint"


def test_resolves_variants_to_root_and_breaks_ties_lexicographically(frame):
    counts = {
        "spelling": 2000,
        "speling": 200,
        "spelinq": 20,
        "spelinqq": 2,
        "dwelling": 2000,
        "swelling": 201,
    }
    assert_rows(
        group_variants(
            frame(
                [*counts.items(), ("welling", 5), ("smelling", 1)], WORD_COUNTS_SCHEMA
            )
        ),
        [
            ("spelling", None, "spelling", 2000, 2, None),
            ("speling", "spelling", "spelling", 200, 2, 2000),
            ("spelinq", "speling", "spelling", 20, 2, 200),
            ("spelinqq", "spelinq", "spelling", 2, 1, 20),
            ("dwelling", None, "dwelling", 2000, 2, None),
            ("swelling", None, "swelling", 201, 3, None),
            ("welling", "dwelling", "dwelling", 5, 2, 2000),
        ],
    )
    tied_df = group_variants(
        frame([("aé", 50), ("az", 50), ("a𝔃", 50), ("a", 2)], WORD_COUNTS_SCHEMA)
    )
    assert tied_df.where("word = 'a'").first().form == "az"


@pytest.mark.parametrize(
    ("stem", "dominance"),
    [("", 10), ("", 1.5), ("ab" * (MAX_UNHASHED_LENGTH // 2 - 2), 10)],
)
def test_dense_vocabulary_matches_brute_force(frame, stem, dominance):
    rng = random.Random(len(stem))
    words = ("".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(900))
    counts = {word[:2] + stem + word[2:]: 2 * 3 ** rng.randint(0, 25) for word in words}
    assert_rows(
        group_variants(frame(counts.items(), WORD_COUNTS_SCHEMA), dominance=dominance),
        find_spelling_variants(counts, dominance),
    )


def test_handles_edge_case_rows(frame):
    long_word = "x" * 30_000 + "y" * 30_000
    rows = [
        (1, None),
        (2, ""),
        (None, "Ärgerlich,ärgerlich ÄRGERLICH short×word"),
        (3, f"{long_word} " * 20 + long_word[1:]),
    ]
    rows += [*rows, (4, "ärgerlich " * 30_000), (5, "onlyonce")]
    words = (
        word for _, text in rows for word in re.findall("[A-Za-zÀ-ÿ]{7,}", text or "")
    )
    counts = Counter(word.encode().lower().decode() for word in words)
    counts_df = count_words(
        add_conflicting_columns(frame(rows, DOCUMENTS_SCHEMA)).selectExpr(
            "*", "1 AS word", "2 AS n"
        )
    )
    assert_rows(counts_df, counts.items())
    invalid_df = frame(
        [(None, 5), ("nothing", None), ("ärger\0lich", 5)], WORD_COUNTS_SCHEMA
    )
    assert_rows(
        group_variants(add_conflicting_columns(counts_df.union(invalid_df))),
        find_spelling_variants(counts - Counter(["onlyonce"])),
    )


def test_empty_input_returns_no_rows(no_documents):
    assert group_variants(count_words(no_documents)).isEmpty()


def test_dominance_must_be_greater_than_one(frame):
    with pytest.raises(ValueError, match="dominance"):
        group_variants(frame([], WORD_COUNTS_SCHEMA), dominance=1)
