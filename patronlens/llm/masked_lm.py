"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) using a model trained on the corpus.

Tokens are words and runs of punctuation, with ASCII letters lowercased. The network predicts each token from its left
and right context. Each frequent token has its own leaf in the output hierarchy. Rare tokens are mapped to a leaf in
three levels: length, prefix and suffix. Tokens that collide on all three split the leaf's probability by their exact
corpus counts. The model therefore covers every token in the corpus, and its size grows with the corpus.

Every token is a training target. Documents are assigned to batches by a hash of their text. For each batch, tasks sum
the gradients of their context windows, Spark aggregates the partial sums, and one optimizer step is applied, so the
model does not depend on how the corpus is partitioned. The network shape bounds the data collected to the driver:
frequent tokens and gradients.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    try_divide,
    xxhash64,
    zeroifnull,
)

from patronlens.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    concat_ranges,
    to_struct_array,
    mix64,
)
from patronlens.llm.groups import hint_shuffle_hash
from patronlens.llm.tasks import (
    broadcast,
    rebatch_by_size,
    make_text_udf,
    iter_text_slices,
)
from patronlens.llm.token_counts import (
    MAX_BROADCAST_COUNTS,
    LOG_UNIT,
    count_tokens,
    split_counts_by_frequency,
    tokenize,
)
from patronlens.llm.window_network import (
    NetworkShape,
    WindowNetwork,
    init_weights,
    clip_weights,
)
from patronlens.llm.words import TokenizedTexts
from patronlens.workspace import (
    freeing_shuffles,
    materialize,
    new_scratch_path,
    scratch_scope,
)

_MAX_VOCAB_TOKEN_BYTES = 64
# Windows are sorted by target within chunks of this many bytes of text or leaves, then evaluated in fixed-size batches.
_SORT_BATCH_BYTES = 1 << 20
_WINDOW_BATCH_SIZE = 1920
# Tokens per partition of a training batch: the minimum (if the batch has that many) and the approximate maximum.
_PART_TOKENS = (30_000, 20_000_000)
# Maximum number of gradients collected to the driver. With more tasks, they are pre-aggregated into this many groups.
_MAX_COLLECTED_GRADIENTS = 16
# Exponential decay rates for Adam's first and second moment estimates (Kingma and Ba, 2015).
_ADAM_BETAS = np.array([[0.5], [0.95]], np.float32)


def _hash_tokens_to_leaves(tokens: TokenizedTexts, shape: NetworkShape) -> np.ndarray:
    """Map each token to a deep leaf using its byte length and hashes of its first two and last two bytes."""
    data = np.frombuffer(tokens.data, np.uint8)
    last_byte = tokens.ends - 1
    byte_pair_classes = (
        (mix64(np.arange(1 << 16, dtype=np.uint64)) % shape.n_classes)
        .astype(np.intp)
        .reshape(256, 256)
    )
    prefix_class = byte_pair_classes[
        data[tokens.starts], data[np.minimum(tokens.starts + 1, last_byte)]
    ]
    suffix_class = byte_pair_classes[
        data[np.maximum(last_byte - 1, tokens.starts)], data[last_byte]
    ]
    length_class = np.minimum(last_byte - tokens.starts, shape.n_deep_classes - 1)
    return (
        shape.n_shallow
        + (length_class * shape.n_classes + prefix_class) * shape.n_classes
        + suffix_class
    )


def _iter_context_windows(
    leaves: np.ndarray, shape: NetworkShape
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (token indices, context leaves, target leaves) from padded ``leaves``, sorted by target."""
    positions = np.flatnonzero(leaves != shape.n_leaves)
    order = np.argsort(leaves[positions], kind="stable")
    context_offsets = np.r_[-shape.reach : 0, 1 : shape.reach + 1][:, None]
    for start in range(0, len(order), _WINDOW_BATCH_SIZE):
        token_indices = order[start : start + _WINDOW_BATCH_SIZE]
        target_positions = positions.take(token_indices)
        yield token_indices, leaves.take(
            target_positions + context_offsets
        ).T, leaves.take(target_positions)


@dataclass(frozen=True)
class Predictor:
    """The frequent-token vocabulary, corpus counts per leaf (``uses``, 1 if unseen), and network shape and weights."""

    vocabulary: pa.Array
    uses: np.ndarray
    shape: NetworkShape
    weights: np.ndarray

    def network(self) -> WindowNetwork:
        """Build the network from the current weights."""
        return WindowNetwork(self.shape, self.weights, self.uses)

    def leaves(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return the leaf id of each token."""
        leaves = (
            pc.index_in(tokens.values(), self.vocabulary)
            .fill_null(-1)
            .to_numpy()
            .copy()
        )
        rare_indices = np.flatnonzero(leaves < 0)
        leaves[rare_indices] = _hash_tokens_to_leaves(
            tokens.only(rare_indices), self.shape
        )
        return leaves

    def lay_out(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the leaf ids of ``tokens`` with each text padded on both sides, and the offsets of the padded texts."""
        pad_width = self.shape.reach
        pad_id = self.shape.n_leaves
        offsets = tokens.offsets + 2 * pad_width * np.arange(len(tokens.offsets))
        leaves = np.full(offsets[-1], pad_id, np.min_scalar_type(pad_id))
        leaves[concat_ranges(offsets[:-1] + pad_width, tokens.counts)] = self.leaves(
            tokens
        )
        return leaves, offsets

    def predict(self, tokens: TokenizedTexts) -> tuple[np.ndarray, TokenizedTexts]:
        """Return each token's log-probability given its context, and the rare tokens, scored here with a count of 1."""
        network = self.network()
        leaves = self.lay_out(tokens)[0]
        token_leaves = leaves[leaves != self.shape.n_leaves]
        is_rare = token_leaves >= self.shape.n_shallow
        log_probs = -np.log(self.uses).take(token_leaves) * is_rare
        for token_indices, contexts, targets in _iter_context_windows(
            leaves, self.shape
        ):
            log_probs[token_indices] += network.log_probabilities(contexts, targets)
        return log_probs, tokens.only(np.flatnonzero(is_rare))


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained ``predictor`` and the materialized ``counts`` of all tokens in its training corpus."""

    predictor: Predictor
    counts: DataFrame


def _init_unigram_predictor(
    counts: DataFrame, shape: NetworkShape, seed: int
) -> Predictor:
    """Build an untrained predictor from the corpus token ``counts``."""
    candidates_df = counts.where(length("token") <= _MAX_VOCAB_TOKEN_BYTES).orderBy(
        desc("n"), "token"
    )
    vocabulary = (
        candidates_df.limit(shape.n_shallow).toArrow()["token"].combine_chunks()
    )
    leaf_counts = np.ones(shape.n_leaves)
    encoder = Predictor(vocabulary, leaf_counts[:0], shape, leaf_counts[:0])
    leaf_udf = make_text_udf(
        lambda tokens: pa.array(encoder.leaves(tokenize(tokens))), "int"
    )
    leaves, totals = (
        counts.select(leaf_udf("token").alias("leaf"), "n")
        .groupBy("leaf")
        .sum("n")
        .toArrow()
        .columns
    )
    leaf_counts[leaves.to_numpy()] = totals.to_numpy()
    return Predictor(vocabulary, leaf_counts, shape, init_weights(shape, seed))


def _build_training_batches(
    texts: DataFrame, predictor: Predictor, n_batches: int
) -> tuple[DataFrame, int]:
    """Return the texts as padded ``leaves``, stored as Parquet by ``batch``, and the partition count per batch."""
    spark = texts.sparkSession
    tokens_per_batch = predictor.uses.sum() / n_batches
    max_partitions, min_partitions = (
        math.ceil(tokens_per_batch / size) for size in _PART_TOKENS
    )
    n_partitions = max(
        min(max_partitions, spark.sparkContext.defaultParallelism), min_partitions
    )
    predictor_bc = broadcast(spark, predictor)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            leaves, offsets = predictor_bc.value.lay_out(tokenize(batch["text"]))
            yield pa.record_batch(
                {
                    "leaves": to_binary_array(leaves, leaves.itemsize * offsets),
                    "batch": batch["batch"],
                }
            )

    batched_df = texts.withColumn(
        "batch", pmod(xxhash64("text"), lit(n_batches)).cast("int")
    )
    encoded_df = batched_df.mapInArrow(encode, "leaves binary, batch int")
    # Duplicate texts share a batch, so salt with the input partition id to spread them across tasks.
    bucket = pmod(xxhash64("leaves", spark_partition_id()), lit(n_partitions))
    bucketed_df = encoded_df.withColumn(
        "part", (col("batch") * n_partitions + bucket).cast("int")
    )
    path = new_scratch_path(spark, "batches")
    writer = (
        bucketed_df.repartitionById(n_batches * n_partitions, "part")
        .drop("part")
        .write.partitionBy("batch")
    )
    writer.option("parquet.enable.dictionary", False).parquet(path, compression="none")
    return spark.read.schema(encoded_df.schema).parquet(path), n_partitions


def _compute_gradient(
    batch: DataFrame, predictor: Predictor, n_partitions: int
) -> np.ndarray:
    """Compute the gradient of the negative log-likelihood, summed over all tokens in ``batch``."""
    predictor_bc = broadcast(batch.sparkSession, predictor)
    n_weights = len(predictor.weights)

    def sum_gradients(record_batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        gradients = (
            np.frombuffer(value.as_buffer(), np.float32)
            for record_batch in record_batches
            for value in record_batch["slopes"]
        )
        return sum(gradients, np.zeros(n_weights)).astype(np.float32)

    def aggregate_group(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"slopes": [sum_gradients(record_batches).tobytes()]})

    def compute_partition_gradient(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        network = predictor_bc.value.network()
        shape = predictor_bc.value.shape
        total = np.zeros(n_weights)
        for texts in (
            record_batch["leaves"][chunk]
            for record_batch in record_batches
            for chunk in iter_text_slices(record_batch["leaves"], _SORT_BATCH_BYTES)
        ):
            chunk_gradient = np.zeros(n_weights, np.float32)
            layer_gradients = shape.split(chunk_gradient)
            leaves = np.frombuffer(
                to_bytes_and_offsets(texts)[0], np.min_scalar_type(shape.n_leaves)
            )
            for _, contexts, targets in _iter_context_windows(leaves, shape):
                network.add_gradient(contexts, targets, layer_gradients)
            total += chunk_gradient
        yield pa.record_batch({"slopes": [total.astype(np.float32).tobytes()]})

    partial_sums_df = batch.select("leaves").mapInArrow(
        compute_partition_gradient, "slopes binary"
    )
    if n_partitions > _MAX_COLLECTED_GRADIENTS:
        grouped = partial_sums_df.withColumn(
            "group", spark_partition_id() % _MAX_COLLECTED_GRADIENTS
        ).groupBy("group")
        partial_sums_df = grouped.applyInArrow(aggregate_group, "slopes binary")
    gradient = sum_gradients(iter(partial_sums_df.toArrow().to_batches()))
    predictor_bc.destroy()
    return gradient


def train_masked_model(
    documents: DataFrame,
    text_column: str = "text",
    shape: NetworkShape | None = None,
    epochs: int = 1,
    n_batches: int = 32,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> MaskedLanguageModel:
    """Train on every token in ``documents`` for ``epochs`` epochs, with one Adam step for each of ``n_batches``.

    Duplicate rows count once per occurrence, and null or empty texts are ignored. If there are no tokens, the model is
    uniform over all leaves. Other columns are not read, so they may have any name. Repartitioning the documents
    affects the weights only through floating-point rounding.
    """
    spark = documents.sparkSession
    texts = documents.select(col(text_column).alias("text"))
    with freeing_shuffles(spark):
        counts = count_tokens(texts)
        predictor, n_steps = (
            _init_unigram_predictor(counts, shape or NetworkShape(), seed),
            epochs * n_batches,
        )
        with scratch_scope(spark):
            (batches_df, n_partitions), moments = (
                _build_training_batches(texts, predictor, n_batches),
                0,
            )
            for step in range(n_steps):
                gradient = _compute_gradient(
                    batches_df.where(col("batch") == step % n_batches),
                    predictor,
                    n_partitions,
                )
                moments = _ADAM_BETAS * moments + (1 - _ADAM_BETAS) * np.stack(
                    [gradient, gradient * gradient]
                )
                first_moment, second_moment = moments / (1 - _ADAM_BETAS ** (step + 1))
                step_size = learning_rate * min(1, 2 - 2 * step / n_steps)
                weights = predictor.weights - step_size * first_moment / np.sqrt(
                    second_moment + 0.01
                )
                clip_weights(predictor.shape, weights)
                predictor = replace(predictor, weights=weights)
    return MaskedLanguageModel(predictor, counts)


def score_documents(
    documents: DataFrame,
    model: MaskedLanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_counts: int = MAX_BROADCAST_COUNTS,
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``log_likelihood`` summed over its tokens, and ``perplexity``.

    Every token is scored regardless of text length, and identical texts get identical scores. Unseen tokens are given
    a count of 1. Null or empty texts have a log-likelihood of 0 and a null perplexity. Null and duplicate ids get no
    special handling, other columns may have any name, and empty input gives empty output.

    Up to ``broadcast_counts`` token counts are broadcast and the rest are joined. The limit does not affect the scores.
    """
    common_counts, tail_counts_df = split_counts_by_frequency(
        model.counts, broadcast_counts
    )
    model_bc = broadcast(documents.sparkSession, (model.predictor, common_counts))

    def score_batch(texts: pa.Array) -> pa.StructArray:
        (predictor, counts), tokens = model_bc.value, tokenize(texts)
        log_probs, rare_tokens = predictor.predict(tokens)
        log_count, unmatched_tokens = counts.look_up(rare_tokens)
        return to_struct_array(
            n_tokens=tokens.counts,
            predicted=np.bincount(tokens.owners(), log_probs, len(texts)).astype(float),
            common=log_count,
            unlisted=pa.ListArray.from_arrays(
                unmatched_tokens.offsets, unmatched_tokens.values()
            ),
        )

    schema = "n_tokens bigint, predicted double, common bigint, unlisted array<binary>"
    score_udf = make_text_udf(score_batch, schema, _SORT_BATCH_BYTES)
    scored_df = documents.select(
        col(id_column).alias("id"), score_udf(text_column).alias("of")
    )
    scored_df = materialize(
        scored_df.select(monotonically_increasing_id().alias("row"), "id", "of.*")
    )
    tail_scores_df = scored_df.select("row", explode("unlisted").alias("token")).join(
        hint_shuffle_hash(tail_counts_df), "token"
    )
    tail_scores_df = tail_scores_df.groupBy("row").agg(F.sum("log_count").alias("tail"))
    log_likelihood = col("predicted") + LOG_UNIT * (col("common") + zeroifnull("tail"))
    return scored_df.join(hint_shuffle_hash(tail_scores_df), "row", "left").select(
        col("id").alias(id_column),
        "n_tokens",
        log_likelihood.alias("log_likelihood"),
        exp(try_divide(-log_likelihood, "n_tokens")).alias("perplexity"),
    )
