"""A small neural network that predicts a masked token from its left and right context.

The context embeddings feed a single hidden layer. The output is a hierarchical softmax: tokens are the leaves of a
tree, with one softmax per node on the path to a leaf (Goodman, 2001; Morin and Bengio, 2005). The first leaves are at
depth 2 and the rest at depth 3, so a prediction costs a few small softmaxes regardless of vocabulary size.
"""

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from patronlens.llm.arrays import lengths_to_offsets, find_run_offsets

# Bounding the summed weights, the biases and the log priors keeps every exponential within float32 range.
_MAX_LOGIT = 45
_MAX_BIAS = 10
_MIN_PRIOR = -30
# The scores for a batch of this size fit in the CPU cache, and BLAS multiplies them without copying them first.
_ROW_BATCH_SIZE = 960


class NetworkShape(NamedTuple):
    """Network dimensions. Each node has ``n_classes`` children, and the window spans ``reach`` tokens on each side."""

    n_classes: int = 64
    reach: int = 2
    embedding: int = 8
    hidden: int = 15

    @property
    def n_deep_classes(self) -> int:
        """The number of root children whose leaves are at depth 3. These are the root's last children."""
        return max(self.n_classes // 5, 1)

    @property
    def n_shallow(self) -> int:
        """The number of leaves at depth 2."""
        return (self.n_classes - self.n_deep_classes) * self.n_classes

    @property
    def n_leaves(self) -> int:
        """The total number of leaves. Also used as the padding index for positions outside the text."""
        return self.n_shallow + self.n_deep_classes * self.n_classes**2

    def layers(self) -> list[tuple[int, ...]]:
        """Return the weight shapes of the embedding, hidden and output layers."""
        return [
            (self.n_shallow + self.n_classes**2 + 1, self.embedding),
            (2 * self.reach * self.embedding, self.hidden + 1),
            (2 * self.n_classes + 1, self.hidden + 1, self.n_classes),
        ]

    def split(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight vector into views with the shapes given by :meth:`layers`."""
        offsets = lengths_to_offsets([math.prod(layer) for layer in self.layers()])
        return list(map(np.reshape, np.split(weights, offsets[1:-1]), self.layers()))


def init_weights(shape: NetworkShape, seed: int) -> np.ndarray:
    """Initialize the weights so that the network predicts its priors regardless of context."""
    rng = np.random.default_rng(seed)
    weights = np.zeros(sum(map(math.prod, shape.layers())), np.float32)
    embeddings, hidden_weights, _ = shape.split(weights)
    embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
    hidden_weights[:] = rng.normal(0, len(hidden_weights) ** -0.5, hidden_weights.shape)
    return weights


def clip_weights(shape: NetworkShape, weights: np.ndarray) -> None:
    """Clip the output weights in place, so that softmax is stable without subtracting the maximum logit."""
    outputs = shape.split(weights)[2]
    limit = _MAX_LOGIT / shape.hidden
    outputs[:, :-1].clip(-limit, limit, out=outputs[:, :-1])
    outputs[:, -1].clip(-_MAX_BIAS, _MAX_BIAS, out=outputs[:, -1])


class _Softmax(NamedTuple):
    """An output ``layer``'s unnormalized ``odds`` for ``rows``, with row ``totals`` and flat target indices ``cells``."""

    layer: int
    rows: slice
    odds: np.ndarray
    totals: np.ndarray
    cells: np.ndarray


class WindowNetwork:
    """The network for a given set of ``weights``. Each softmax adds fixed log priors derived from ``leaf_counts``.

    The last hidden unit is a constant 1 that acts as the bias input. Depth-3 leaves whose paths differ only in the
    first branch share their final output layer and their embedding.
    """

    def __init__(
        self, shape: NetworkShape, weights: np.ndarray, leaf_counts: np.ndarray
    ):
        n, n_shallow = shape.n_classes, shape.n_shallow
        # An unpickled array has its own dtype instance, which makes ``np.add.at`` many times slower.
        self.shape, (self._embeddings, self._mixing, self._outputs) = (
            shape,
            shape.split(weights.view(np.float32)),
        )
        deep_counts = leaf_counts[n_shallow:].reshape(-1, n)
        class_counts = np.append(
            leaf_counts[:n_shallow], deep_counts.sum(axis=1)
        ).reshape(n, n)
        counts = np.vstack([class_counts.sum(axis=1), class_counts, deep_counts])
        self._layer_of = np.append(
            np.arange(n + 1), n + 1 + np.arange(len(deep_counts)) % n
        )
        self._nodes = self._outputs[self._layer_of]
        self._nodes[:, -1] += np.log(counts / counts.sum(axis=1, keepdims=True)).clip(
            _MIN_PRIOR
        )
        self._nodes *= math.log2(math.e)
        self._backwards = self._outputs.transpose(0, 2, 1).copy()
        rows = [
            np.arange(n_shallow),
            n_shallow + np.arange(deep_counts.size) % n**2,
            [len(self._embeddings) - 1],
        ]
        self._row_of = np.concatenate(rows)
        self._ones = np.ones(n, np.float32)
        self._cells = np.arange(self._embeddings.size).reshape(self._embeddings.shape)
        self._row_starts = n * np.arange(_ROW_BATCH_SIZE)

    def _hidden(self, embedding_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self._embeddings.take(embedding_ids, axis=0).reshape(
            len(embedding_ids), -1
        )
        hidden = np.tanh(inputs @ self._mixing)
        hidden[:, -1] = 1
        return inputs, hidden

    def _softmaxes(self, hidden: np.ndarray, targets: np.ndarray) -> Iterator[_Softmax]:
        """Yield the softmaxes on the paths to ``targets`` (sorted ascending), in batches of rows that share a node."""
        n = self.shape.n_classes
        targets = targets.astype(np.intp)
        first_deep = np.searchsorted(targets, self.shape.n_shallow)
        last_nodes, last_branches = np.divmod(
            targets[first_deep:] - self.shape.n_shallow, n
        )
        targets[first_deep:] = self.shape.n_shallow + last_nodes
        classes = targets // n
        levels = [(0, 0 * classes, classes), (0, 1 + classes, targets - n * classes)]
        for offset, nodes, branches in [
            *levels,
            (first_deep, n + 1 + last_nodes, last_branches),
        ]:
            for start, end in itertools.pairwise(find_run_offsets(nodes).tolist()):
                for lo in range(start, end, _ROW_BATCH_SIZE):
                    node = nodes[lo]
                    hi = min(lo + _ROW_BATCH_SIZE, end)
                    rows = slice(offset + lo, offset + hi)
                    target_idx = self._row_starts[: hi - lo] + branches[lo:hi]
                    scores = hidden[rows].dot(self._nodes[node])
                    yield _Softmax(
                        self._layer_of[node],
                        rows,
                        np.exp2(scores, out=scores),
                        scores.dot(self._ones),
                        target_idx,
                    )

    def log_probabilities(
        self, contexts: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of each leaf in ``targets`` (sorted ascending) given its row of ``contexts``."""
        hidden = self._hidden(self._row_of.take(contexts))[1]
        log_probs = np.zeros(len(targets))
        for _, rows, scores, totals, target_idx in self._softmaxes(hidden, targets):
            log_probs[rows] += np.log(scores.take(target_idx)) - np.log(totals)
        return log_probs

    def add_gradient(
        self, contexts: np.ndarray, targets: np.ndarray, grads: list[np.ndarray]
    ) -> None:
        """Accumulate the gradient of the summed negative :meth:`log_probabilities` into the per-layer ``grads``."""
        embedding_ids = self._row_of.take(contexts)
        inputs, hidden = self._hidden(embedding_ids)
        hidden_grad = np.zeros_like(hidden)
        for layer, rows, errors, totals, target_idx in self._softmaxes(hidden, targets):
            # Normalizing the narrower, hidden-width matrices is cheaper than normalizing the scores.
            errors.ravel()[target_idx] -= totals
            scales = (1 / totals).repeat(hidden.shape[1]).reshape(len(totals), -1)
            grads[2][layer] += (hidden[rows] * scales).T.dot(errors)
            hidden_grad[rows] += errors.dot(self._backwards[layer]) * scales
        hidden_grad *= 1 - hidden * hidden
        grads[1] += inputs.T @ hidden_grad
        np.add.at(
            grads[0].ravel(),
            self._cells.take(embedding_ids, axis=0).ravel(),
            (hidden_grad @ self._mixing.T.copy()).ravel(),
        )
