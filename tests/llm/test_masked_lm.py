"""Tests for masked language model training and scoring."""

import math
import random
import re
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from patronlens.llm import masked_lm, queries
from patronlens.llm.arrays import mix64
from patronlens.llm.masked_lm import Predictor, score_documents, train_masked_model
from patronlens.llm.token_counts import (
    MAX_BROADCAST_COUNTS,
    LOG_UNIT,
    count_tokens,
    split_counts_by_frequency,
    tokenize,
)
from patronlens.llm.window_network import NetworkShape, WindowNetwork, init_weights
from tests.llm.examples import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, generate_text
from tests.support import get_data_dir, rows_of

SMALL_SHAPE = NetworkShape(n_classes=6)


@pytest.fixture
def weights() -> np.ndarray:
    return (
        np.random.default_rng(0)
        .normal(0, 0.3, len(init_weights(SMALL_SHAPE, 0)))
        .astype(np.float32)
    )


def build_network(weights: np.ndarray) -> WindowNetwork:
    return WindowNetwork(
        SMALL_SHAPE, weights, 1.0 + np.arange(SMALL_SHAPE.n_leaves) % 7
    )


def compute_reference_log_probabilities(
    predictor: Predictor, counts: Counter, text: str | None
) -> list[float]:
    """Compute log-probabilities from the raw weights and corpus ``counts``, using one forward pass per token."""
    shape = predictor.shape
    leaf_by_token = {
        token: leaf for leaf, token in enumerate(predictor.vocabulary.to_pylist())
    }
    n, (embeddings, hidden_weights, output_weights) = shape.n_classes, shape.split(
        predictor.weights.astype(float)
    )

    @cache
    def get_path(token: bytes) -> tuple[int, ...]:
        if token in leaf_by_token:
            return divmod(leaf_by_token[token], n)
        affixes = np.array(
            [int.from_bytes((2 * token)[:2]), int.from_bytes((2 * token)[-2:])],
            np.uint64,
        )
        return (
            n - 1 - max(shape.n_deep_classes - len(token), 0),
            *(mix64(affixes) % n).tolist(),
        )

    def get_embedding(token: bytes | None) -> np.ndarray:
        *path_prefix, a, b = get_path(token) if token else (0, -1)
        return embeddings[shape.n_shallow * len(path_prefix) + a * n + b]

    shallow_counts, deep_counts = np.split(predictor.uses, [shape.n_shallow])
    leaf_counts = [*shallow_counts.reshape(-1, n, 1), *deep_counts.reshape(-1, n, n)]
    class_counts = np.array([subtree.sum() for subtree in leaf_counts])
    log_probs = []
    padded = [None] * shape.reach + reference_tokenize(text) + [None] * shape.reach
    for window in zip(
        *(padded[offset:] for offset in range(2 * shape.reach + 1)), strict=False
    ):
        token, context = (
            window[shape.reach],
            window[: shape.reach] + window[shape.reach + 1 :],
        )
        hidden = np.append(
            np.tanh(np.concatenate(list(map(get_embedding, context))) @ hidden_weights)[
                :-1
            ],
            1,
        )
        a, b, *rest = get_path(token)
        levels = [
            (0, class_counts, a),
            (1 + a, leaf_counts[a].sum(axis=1), b),
            *[(1 + n + b, leaf_counts[a][b], c) for c in rest],
        ]
        level_scores = [
            (np.exp(hidden @ output_weights[layer]) * priors, target)
            for layer, priors, target in levels
        ]
        probs = [scores[target] / scores.sum() for scores, target in level_scores] + [
            counts[token] / leaf_counts[a][b][c] for c in rest
        ]
        log_probs.append(math.log(math.prod(probs)))
    return log_probs


def reference_tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+", (text or "").encode().lower()
    )


def mean_log_likelihood(documents_df, model) -> float:
    return (
        score_documents(documents_df, model)
        .selectExpr("sum(log_likelihood) / sum(n_tokens)")
        .first()[0]
    )


def test_leaf_probabilities_sum_to_one(weights):
    contexts = np.tile([3, SMALL_SHAPE.n_leaves, 0, 47], (SMALL_SHAPE.n_leaves, 1))
    log_probs = build_network(weights).log_probabilities(
        contexts, np.arange(SMALL_SHAPE.n_leaves)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, rel=1e-5)


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(1)
    gradient = np.zeros_like(weights)
    batch = rng.integers(0, SMALL_SHAPE.n_leaves + 1, (40, 4)), np.sort(
        rng.integers(0, SMALL_SHAPE.n_leaves, 40)
    )
    build_network(weights).add_gradient(*batch, SMALL_SHAPE.split(gradient))
    for index in range(0, len(gradient), 7):
        step = np.float32(0.01) * (np.arange(len(gradient)) == index)
        log_probs_minus, log_probs_plus = (
            build_network(weights + delta).log_probabilities(*batch)
            for delta in (-step, step)
        )
        assert gradient[index] == pytest.approx(
            (log_probs_minus - log_probs_plus).sum() / 0.02, abs=2e-3
        )


def test_predictions_use_left_and_right_context(frame):
    # Synthetic corpus of random pairs: "a3" is predictable only from the next token, and "b3" only from the previous one.
    rng = random.Random(0)
    texts = [
        " ".join(f"a{n} b{n}" for n in rng.choices(range(10), k=500))
        for _ in range(401)
    ]
    model = train_masked_model(
        frame(enumerate(texts[1:]), DOCUMENTS_SCHEMA).repartition(2), shape=SMALL_SHAPE
    )
    log_probs, _ = model.predictor.predict(tokenize(pa.array(texts[:1])))
    assert min(log_probs[0::2].mean(), log_probs[1::2].mean()) > math.log(0.8)


def test_training_improves_held_out_likelihood_and_learns_rare_word_context(spark):
    documents_df = queries.read_corpus_table(spark, get_data_dir("sf0.1"), "documents")
    train_df = documents_df.where("doc_id % 10 != 0")
    held_out_df = documents_df.where("doc_id % 10 = 0")
    untrained, trained = (
        train_masked_model(train_df, epochs=epochs) for epochs in (0, 1)
    )
    assert (
        mean_log_likelihood(held_out_df, trained)
        > mean_log_likelihood(held_out_df, untrained) + 0.9
    )

    # Swapping rare words of equal length within a text changes the score, since the model distinguishes them by context.
    texts, vocabulary = [
        reference_tokenize(text) for text, in rows_of(held_out_df.select("text"))
    ], trained.predictor.vocabulary
    vocabulary, swapped = set(vocabulary.to_pylist()), [
        list(tokens) for tokens in texts
    ]
    for tokens in swapped:
        rare_indices = [
            index
            for index, token in enumerate(tokens)
            if len(token) == 8 and token not in vocabulary
        ]
        for index, token in zip(
            rare_indices,
            [tokens[index] for index in reversed(rare_indices)],
            strict=True,
        ):
            tokens[index] = token
    before, after = (
        trained.predictor.predict(tokenize(pa.array(map(b" ".join, corpus))))[0]
        for corpus in (texts, swapped)
    )
    assert abs(before.sum() - after.sum()) > 1


def test_model_is_independent_of_partitioning(spark, monkeypatch):
    documents_df = queries.read_corpus_table(spark, get_data_dir("sf0.01"), "documents")
    single_partition_model = train_masked_model(documents_df.coalesce(1), n_batches=6)
    monkeypatch.setattr(masked_lm, "_PART_TOKENS", (1, 4000))
    multi_partition_model = train_masked_model(
        documents_df.repartition(64), n_batches=6
    )
    assert mean_log_likelihood(documents_df, multi_partition_model) == pytest.approx(
        mean_log_likelihood(documents_df, single_partition_model), abs=1e-3
    )


def test_query_scores_every_document(spark):
    data_dir = get_data_dir("sf0.001")
    scored_df = queries.lm_scores(spark, data_dir).where(
        "perplexity > 1 AND log_likelihood < 0"
    )
    assert (
        scored_df.select("doc_id").distinct().count()
        == queries.read_corpus_table(spark, data_dir, "documents").count()
    )


def test_corpus_token_probabilities_sum_to_one(frame):
    # Synthetic words of varying length, each with a distinct count. They far outnumber the network's leaves.
    words = [
        letter * length for letter in "abcdefgh" for length in (*range(1, 20), 100)
    ]
    words += [
        f"{first}x{last}"
        for first in "abcdefghijklmnopqrstuvw"
        for last in "abcdefghijklmnopqrstuvw"
    ]
    corpus_df = frame(
        [(n, f"{word} " * n) for n, word in enumerate(words, 1)], DOCUMENTS_SCHEMA
    )
    model = train_masked_model(corpus_df, shape=SMALL_SHAPE, n_batches=4)
    scored_df = score_documents(
        frame(enumerate([*words, "zzz"]), DOCUMENTS_SCHEMA), model, broadcast_counts=50
    )
    *seen_probs, unseen_prob = (
        math.exp(row.log_likelihood) for row in scored_df.orderBy("doc_id").collect()
    )
    assert sum(seen_probs) == pytest.approx(1, rel=1e-4)
    assert seen_probs[words.index("bbb")] == pytest.approx(
        (words.index("bbb") + 1) * unseen_prob, rel=1e-4
    )


@pytest.mark.parametrize("max_common", [0, 100, 10_000])
def test_counts_beyond_broadcast_limit_remain_in_tail_table(frame, max_common):
    text = generate_text(0, 3000)
    common_counts, tail_df = split_counts_by_frequency(
        count_tokens(frame([(1, text)], DOCUMENTS_SCHEMA)), max_common
    )
    n_repeated = sum(
        n > 1 for n in Counter(tokenize(pa.array([text])).values().to_pylist()).values()
    )
    assert len(common_counts.hashes) <= max_common
    assert len(common_counts.hashes) + tail_df.count() == n_repeated


def test_supports_counts_up_to_max_bigint(frame):
    counts_df = frame(
        [(b"a", 2**63 - 1), (b"b", 10**7), (b"c", 2), (b"d", 1)],
        "token binary, n bigint",
    )
    common_counts, tail_df = split_counts_by_frequency(counts_df, max_common=2)
    totals, unmatched_tokens = common_counts.look_up(tokenize(pa.array(["a", "b c d"])))
    assert LOG_UNIT * totals == pytest.approx([math.log(2**63), math.log(10**7)])
    assert unmatched_tokens.values().to_pylist() == [b"c", b"d"]
    assert rows_of(tail_df.select("token")) == [(b"c",)]


@pytest.mark.parametrize(
    ("shape", "broadcast_counts"),
    [(None, MAX_BROADCAST_COUNTS), (SMALL_SHAPE, 200), (SMALL_SHAPE, 0)],
)
def test_edge_case_scores_match_per_document_reference(
    odd_documents, shape, broadcast_counts
):
    model = train_masked_model(odd_documents, shape=shape, n_batches=4)
    expected = []
    counts = Counter(
        token for _, text in EDGE_CASE_DOCUMENTS for token in reference_tokenize(text)
    )
    for doc_id, text in EDGE_CASE_DOCUMENTS:
        log_probs = np.array(
            compute_reference_log_probabilities(model.predictor, counts, text)
        )
        perplexity = (
            pytest.approx(math.exp(-log_probs.mean()), rel=1e-4)
            if len(log_probs)
            else None
        )
        expected.append(
            (
                doc_id,
                len(log_probs),
                pytest.approx(log_probs.sum(), rel=1e-4),
                perplexity,
            )
        )
    scored_df = score_documents(odd_documents, model, broadcast_counts=broadcast_counts)
    actual = sorted(rows_of(scored_df), key=lambda row: (str(row[0]), row[2]))
    assert actual == sorted(expected, key=lambda row: (str(row[0]), row[2].expected))


def test_model_trained_on_empty_input_is_uniform(frame, no_documents):
    model = train_masked_model(no_documents, n_batches=2)
    assert score_documents(no_documents, model).isEmpty()
    scored_row = score_documents(
        frame([(1, "Hello, world!")], DOCUMENTS_SCHEMA), model
    ).first()
    assert (scored_row.n_tokens, scored_row.perplexity) == pytest.approx(
        (4, NetworkShape().n_leaves), rel=1e-4
    )
