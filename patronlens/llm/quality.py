"""Document quality classifier built from a small set of interpretable rules over text statistics.

Scores depend only on the text. Scoring takes a single scan and no shuffle.
"""

import bisect
import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, length, struct, xxhash64

from patronlens.llm.rule_ensemble import RuleEnsemble
from patronlens.llm.text_statistics import FEATURE_NAMES, compute_text_statistics

# Maximum number of labelled rows used for training. Their statistics are collected to the driver, not their texts.
MAX_TRAINING_ROWS = 30_000
DEFAULT_THRESHOLD = 0.3


def sample_by_hash(labels: DataFrame, n_rows: int) -> DataFrame:
    """Return the ``n_rows`` rows of the distinct ``labels`` with the lowest ``id`` hash, breaking ties by ``label``.

    A histogram of hash bit lengths pre-filters the input to about twice ``n_rows``. Without it, every partition
    would send its own top ``n_rows`` to the single task that merges them.
    """
    bit_length = length(F.bin(xxhash64("id").bitwiseXOR(-(2**63))))
    counts = dict(labels.groupBy(bit_length).count().collect())
    max_bit_length = bisect.bisect_left(
        list(itertools.accumulate(counts.get(bits, 0) for bits in range(65))), n_rows
    )
    return (
        labels.where(bit_length <= max_bit_length)
        .orderBy(xxhash64("id"), "label")
        .limit(n_rows)
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
) -> RuleEnsemble:
    """Fit a binary classifier on up to ``max_rows`` labelled documents, sampled by a hash of their ids.

    Rows with a null id or a label other than 0 or 1 (including null) are skipped. Duplicate rows count once, and an
    id with both labels counts once per label. Row order does not affect the result. With no labelled documents,
    the model scores every document 0.5.
    """
    valid_labels = labels.select(
        col(id_column).alias("id"), col(label_column).cast("double").alias("label")
    )
    valid_labels = valid_labels.where(
        isnotnull("id") & col("label").isin(0, 1)
    ).distinct()
    sampled_labels = sample_by_hash(valid_labels, max_rows)
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    examples = texts.join(broadcast(sampled_labels), "id").select(
        "id", "label", compute_text_statistics("text").alias("of")
    )
    examples = examples.select("id", "label", "of.*").distinct()
    sample = examples.orderBy(*examples.columns).limit(max_rows).toArrow()
    return RuleEnsemble.fit(
        {name: sample[name].to_numpy() for name in FEATURE_NAMES},
        sample["label"].to_numpy(),
    )


def _with_quality_score(
    documents: DataFrame, passthrough: Column, model: RuleEnsemble, text_column: str
) -> DataFrame:
    features = documents.select(
        passthrough.alias("carried"),
        compute_text_statistics(text_column).alias("statistics"),
    )
    return features.select("carried", model.score(col("statistics")).alias("score"))


def score_quality(
    documents: DataFrame,
    model: RuleEnsemble,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return each row's id, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= threshold``, else 0).

    Texts are never truncated. Null and empty texts are scored with all-zero statistics, and identical texts get
    identical scores. Rows with null or duplicate ids are scored like any other. Empty input gives empty output.
    Other columns are not read, so their names cannot conflict.
    """
    scored = _with_quality_score(
        documents, col(id_column), model, text_column
    ).withColumnRenamed("carried", id_column)
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    documents: DataFrame,
    model: RuleEnsemble,
    text_column: str = "text",
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Keep the rows that :func:`score_quality` predicts as 1, with all columns unchanged."""
    return (
        _with_quality_score(documents, struct("*"), model, text_column)
        .where(col("score") >= threshold)
        .select("carried.*")
    )
