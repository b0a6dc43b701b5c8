"""Tests for the document quality classifier."""

import math
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import expr, xxhash64

from patronlens.llm import queries
from patronlens.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    sample_by_hash,
    score_quality,
)
from patronlens.llm.rule_ensemble import Condition, RuleEnsemble
from patronlens.llm.text_statistics import compute_text_statistics
from tests.llm.brute_force import split_on_whitespace
from tests.llm.examples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_rows, get_data_dir, rows_of

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_predicts_held_out_labels(spark, scale):
    data_dir = get_data_dir(scale)
    scored_pdf = queries.quality_scores(spark, data_dir).toPandas()
    assert (
        len(scored_pdf)
        == queries.read_corpus_table(spark, data_dir, "documents").count()
    )
    assert scored_pdf.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored_pdf.doc_id
    ]
    assert (
        scored_pdf.score.between(0, 1).all()
        and (scored_pdf.predicted == (scored_pdf.score >= 0.3)).all()
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out].merge(
        queries.read_corpus_table(spark, data_dir, "labels").toPandas()
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).groupby(
        held_out_pdf.quality
    ).mean().min() > 0.97


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = get_data_dir("sf0.01")
    flipped_quality = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = queries.read_corpus_table(spark, data_dir, "labels").withColumn(
        "quality", flipped_quality
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_corpus_table(spark, data_dir, "documents").repartition(
        5
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.train_quality_model(
        spark, str(tmp_path)
    ) == queries.train_quality_model(spark, data_dir)


def test_compiled_rule_scores_match_python_reference(spark):
    data_dir, expected = get_data_dir("sf0.01"), []
    model = queries.train_quality_model(spark, data_dir)
    documents_df = queries.read_corpus_table(spark, data_dir, "documents")
    for doc_id, stats in rows_of(
        documents_df.select("doc_id", compute_text_statistics("text"))
    ):
        matched_rules = [
            rule
            for rule in model.weights
            if all(
                (stats[name] > threshold) == above for name, above, threshold in rule
            )
        ]
        expected.append(
            (
                doc_id,
                1
                / (
                    1
                    + math.exp(
                        -model.intercept - sum(map(model.weights.get, matched_rules))
                    )
                ),
            )
        )
    assert_rows(score_quality(documents_df, model).select("doc_id", "score"), expected)


@pytest.mark.parametrize("n_rows", [1, 301, 5_000])
def test_hash_sample_matches_full_sort(spark, n_rows):
    labels_df = spark.range(4_000, numPartitions=16).selectExpr(
        "id div 2 AS id", "id % 2 AS label"
    )
    sorted_rows = sorted(rows_of(labels_df.select(xxhash64("id"), "id", "label")))
    assert_rows(
        sample_by_hash(labels_df, n_rows), [row[1:] for row in sorted_rows[:n_rows]]
    )


def test_computes_statistics_for_short_and_null_text(frame):
    texts_df = frame(
        [(1, "Ab ab ab ab ab\n| 12!"), (2, None)], DOCUMENTS_SCHEMA
    ).orderBy("doc_id")
    (actual,), (null_text_stats,) = rows_of(
        texts_df.select(compute_text_statistics("text"))
    )
    byte_counts = {
        "lower": 9,
        "upper": 1,
        "digit": 2,
        "space": 5,
        "line_break": 1,
        "exclamation": 1,
        "symbol": 1,
    }
    word_totals = {
        "mean_word_length": 14,
        "short_words": 7,
        "non_words": 1,
        "distinct_words": 4,
        "top_word": 4,
    }
    word_totals |= {"stuttered_words": 3, "repeated_triples": 1}
    expected = {f"{name}_share": n / 20 for name, n in byte_counts.items()} | {
        name: n / 7 for name, n in word_totals.items()
    }
    assert {name: value for name, value in actual.items() if value} == pytest.approx(
        expected | {"n_words": 7}
    )
    assert not any(null_text_stats.values())


def test_distinct_word_ratio_is_independent_of_text_length(frame):
    texts_df = frame(
        [(1, generate_text(1, 500)), (2, generate_text(2, 50_000))], DOCUMENTS_SCHEMA
    )
    short_ratio, long_ratio = (
        stats["distinct_words"]
        for (stats,) in rows_of(texts_df.select(compute_text_statistics("text")))
    )
    assert short_ratio == pytest.approx(long_ratio, abs=0.05)


def test_ground_truth_conjunction_has_highest_weight():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4000) for name in "abcd"}
    model = RuleEnsemble.fit(
        features, ((features["a"] > 0.5) & (features["b"] <= 0.7)).astype(float)
    )
    top_rule = max(model.weights, key=model.weights.get)
    assert {
        (name, above, round(threshold, 1)) for name, above, threshold in top_rule
    } == {("a", True, 0.5), ("b", False, 0.7)}
    assert len(model.weights) < 20 and " if a > 0." in str(model)


def test_rules_score_and_filter_edge_case_rows(odd_documents):
    model = RuleEnsemble(
        -2.0, {(Condition("n_words", True, 2.5), Condition("n_words", False, 100)): 2.0}
    )
    accepted_rows = [
        row
        for row in EDGE_CASE_DOCUMENTS
        if 2 < len(split_on_whitespace(row[1])) <= 100
    ]
    expected = [
        (row[0], 0.5, 1) if row in accepted_rows else (row[0], 1 / (1 + np.e**2), 0)
        for row in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(score_quality(odd_documents, model), expected)
    filtered_df = drop_low_quality(odd_documents, model)
    assert filtered_df.dtypes == odd_documents.dtypes
    assert_rows(filtered_df.select("doc_id", "text"), accepted_rows)


def test_handles_edge_case_labels(frame, odd_documents):
    labels = [
        (3, 1),
        (3, 1),
        (4, 1),
        (7, 1),
        (8, 1),
        (9, 0),
        (9, 1),
        (10, 0),
        (11, 0),
        (12, 0),
        (None, 0),
        (13, None),
    ]
    model = fit_quality_model(
        odd_documents,
        add_conflicting_columns(frame([*labels, (14, 5), (99, 1)], LABELS_SCHEMA)),
    )
    predictions = {
        doc_id: label
        for doc_id, _, label in rows_of(score_quality(odd_documents, model))
    }
    assert [predictions[doc_id] for doc_id in (3, 4, 10, 11)] == [1, 1, 0, 0]
    single_class_model = fit_quality_model(
        odd_documents, frame(labels[:4], LABELS_SCHEMA), max_rows=2
    )
    assert drop_low_quality(odd_documents, single_class_model).count() == len(
        EDGE_CASE_DOCUMENTS
    )


def test_handles_empty_tables(frame, odd_documents, no_documents):
    model = fit_quality_model(odd_documents, frame([], LABELS_SCHEMA))
    assert model == fit_quality_model(no_documents, frame([(1, 1)], LABELS_SCHEMA))
    assert_rows(
        score_quality(odd_documents, model).select("score").distinct(), [(0.5,)]
    )
    assert score_quality(no_documents, model).isEmpty()
