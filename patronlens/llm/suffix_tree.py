"""Per-task subtrees of a corpus's suffix tree, and extraction of maximal repeats from their internal nodes."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from patronlens.llm.words import TokenizedTexts


class Subtree(NamedTuple):
    """A compacted trie stored as its ``leaves`` in sorted order and their longest common prefix (LCP) array ``depths``.

    ``depths[i]`` is the depth of the lowest common ancestor of leaves ``i - 1`` and ``i``. The leaves under an
    internal node of depth ``d`` therefore form a contiguous run with LCP values of at least ``d``.
    """

    leaves: np.ndarray
    depths: np.ndarray

    @classmethod
    def of(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int = 1
    ) -> Self:
        """Build the trie of the sequences at ``starts`` with ``lengths``, read in direction ``step``.

        ``symbols`` in those sequences must be positive, because zero is used as padding.
        """
        offsets = np.arange(lengths.max(initial=0) + 1)
        paths = symbols.take(starts[:, None] + step * offsets, mode="clip") * (
            offsets < lengths[:, None]
        )
        leaves = np.argsort(paths.view(f"S{paths.itemsize * len(offsets)}").ravel())
        paths = paths[leaves]
        depths = np.zeros(len(leaves), np.int64)
        depths[1:] = ((paths[1:] != paths[:-1]) | (paths[1:] == 0)).argmax(axis=1)
        return cls(leaves, depths)

    def below_deep_nodes(self, depth: int) -> Self:
        """Return the tree pruned to the leaves that share at least ``depth`` leading symbols with another leaf."""
        matches_previous = self.depths >= depth
        keep_mask = matches_previous | np.roll(matches_previous, -1)
        return type(self)(self.leaves[keep_mask], self.depths[keep_mask])

    def nodes(self, depth: int) -> np.ndarray:
        """Return, for each leaf, the id of its highest ancestor at ``depth`` or deeper."""
        return np.cumsum(self.depths < depth)


def _common_prefix_lengths(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray, step: int
) -> np.ndarray:
    """Return the LCP length of each pair of sequences. ``starts`` and ``lengths`` have shape ``(2, n_pairs)``."""
    offsets = np.arange(lengths.max(initial=0) + 1)
    paths_a, paths_b = (
        symbols.take(path_starts[:, None] + step * offsets, mode="clip")
        for path_starts in starts
    )
    return ((paths_a != paths_b) | (offsets >= lengths.min(axis=0)[:, None])).argmax(
        axis=1
    )


class Repeats(NamedTuple):
    """Word ranges ``[start, end)`` in each ``later`` context that also occur in the corresponding ``first`` context."""

    later: np.ndarray
    first: np.ndarray
    start: np.ndarray
    end: np.ndarray


def find_maximal_repeats(
    contexts: pa.Array, n_before: np.ndarray, min_words: int, min_depth: int
) -> Repeats:
    """Find maximal repeats of at least ``min_words`` words, each with the first context containing one of its windows.

    A context consists of ``n_before`` preceding words followed by the leading words of a suffix. Suffixes that diverge
    at an internal node of depth ``min_depth`` or more share a right-maximal repeat. A second tree, built over the
    preceding words in reverse, gives its left extension. A repeat that extends past the end of a context continues
    in the next context of the same text.
    """
    words = TokenizedTexts.of(contexts)
    symbols = np.append(
        words.values().dictionary_encode().indices.to_numpy() + 1, np.int32(0)
    )
    starts = words.offsets[:-1] + n_before
    n_after = words.counts - n_before
    forward = Subtree.of(symbols, starts, n_after).below_deep_nodes(min_depth)
    suffixes = forward.leaves
    backward = Subtree.of(symbols, starts[suffixes] - 1, n_before[suffixes], step=-1)
    backward_rank = np.argsort(backward.leaves)
    corpus_order = np.argsort(suffixes)
    pairs = []
    for depth in range(min_depth, min_words + 1):
        backward_depth = min_words - depth
        nodes = (
            forward.nodes(depth) * (len(suffixes) + 1)
            + backward.nodes(backward_depth)[backward_rank]
        )
        candidates = corpus_order[
            ((n_before >= backward_depth) & (n_after >= depth))[suffixes[corpus_order]]
        ]
        _, first_indices, inverse = np.unique(
            nodes[candidates], return_index=True, return_inverse=True
        )
        pairs.append(
            np.delete(
                suffixes[candidates] << 32
                | suffixes[candidates[first_indices]][inverse],
                first_indices,
            )
        )
    pairs = np.stack(np.divmod(np.unique(np.concatenate(pairs)), 1 << 32))
    left = _common_prefix_lengths(symbols, starts[pairs] - 1, n_before[pairs], -1)
    right = _common_prefix_lengths(symbols, starts[pairs], n_after[pairs], 1)
    return Repeats(*pairs, n_before[pairs[0]] - left, n_before[pairs[0]] + right)
