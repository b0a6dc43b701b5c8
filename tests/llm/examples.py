"""Synthetic test documents covering edge cases."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id bigint, text string"


def generate_text(seed: int, n_words: int, vocab_size: int = 500) -> str:
    """Generate random words, some containing punctuation and non-ASCII letters."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=n_words)
    return " ".join(
        f"wé{word_id}," if word_id % 7 == 3 else f"w{word_id}" for word_id in word_ids
    )


EDGE_CASE_DOCUMENTS = [
    (7, generate_text(1, 60)),
    (3, generate_text(1, 60)),
    (3, generate_text(1, 60)),
    (None, generate_text(1, 60)),
    (8, generate_text(1, 60).replace(" ", " \t\r\n\x0b\x0c")),
    (9, " " + generate_text(1, 60).replace("w", "W")),
    (None, generate_text(2, 30)),
    (None, generate_text(2, 30)),
    (None, generate_text(3, 30)),
    (4, generate_text(4, 40)),
    (4, generate_text(4, 40)),
    (10, None),
    (11, ""),
    (12, " \n "),
    (None, None),
    (13, "one"),
    (14, "two\u00a0words here"),
    (-(2**63), "É 👍🏽 e\u0301 \x00 it's <|endoftext|>"),
    (2**63 - 1, generate_text(5, 30_000) + " " + generate_text(1, 60)),
    (15, "x" * 70_000),
    (16, "again " * 300),
]

# Column names that the operators use internally, and names that need quoting.
CONFLICTING_COLUMNS = (
    "id row group hash content count kept keep_id member_id text_hash fingerprint carried statistics score spans cut "
    "variant n_words piece length rank part start ids host path key rule verdict n_chars a.b ` "
    "found matches labels number form conv place fault edits copy long step"
).split()


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Repartition ``df`` and add :data:`CONFLICTING_COLUMNS`, one of which is null."""
    extra_cols = [
        lit(name if name != "kept" else None).cast("string").alias(name)
        for name in CONFLICTING_COLUMNS
    ]
    return df.repartition(3).select("*", *extra_cols)
