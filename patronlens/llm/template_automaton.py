"""Compile text templates with optional and replaceable regions into a single word-level NFA.

In a template, ``[...]`` is optional, ``{...|...}`` is an alternation, and ``<name:12>`` matches any 0 to 12 words.
Regions can be nested. All other words are required and must match exactly, ignoring ASCII case and ASCII
punctuation. The automaton has one state per template word and no epsilon transitions (Glushkov, 1961).
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

from patronlens.llm.arrays import concat_ranges

_TEMPLATE_TOKEN_PATTERN = re.compile(rb"<[^<>:]*:\d+>|[][{|}<>]|[0-9a-z\x80-\xff]+")
_CLOSING_BRACKETS = {b"[": b"]", b"{": b"}"}
# Word id used for wildcard states and for out-of-vocabulary words.
_WILDCARD = -1
# Number of start positions processed per batch. Bounds memory usage on texts with many matches.
_START_BATCH_SIZE = 1 << 15


class _Fragment(NamedTuple):
    """The first and last state sets of a template region, and whether the region is optional."""

    first: frozenset[int] = frozenset()
    last: frozenset[int] = frozenset()
    is_optional: bool = True


@dataclass
class _TemplateCompiler:
    """Accumulates the state ``labels`` (word ids) and the ``follows`` relation as (source, target) state pairs."""

    vocabulary: dict[bytes, int] = field(default_factory=dict)
    labels: list[int] = field(default_factory=lambda: [_WILDCARD])
    follows: set[tuple[int, int]] = field(default_factory=set)

    def word(self, word_id: int) -> _Fragment:
        self.labels.append(word_id)
        return _Fragment(*[frozenset([len(self.labels) - 1])] * 2, False)

    def then(self, head: _Fragment, tail: _Fragment) -> _Fragment:
        self.follows.update(
            (source, target) for source in head.last for target in tail.first
        )
        return _Fragment(
            head.first | tail.first if head.is_optional else head.first,
            head.last | tail.last if tail.is_optional else tail.last,
            head.is_optional and tail.is_optional,
        )

    def region(
        self, tokens: Iterator[bytes], closing_bracket: bytes | None = None
    ) -> _Fragment:
        """Compile ``tokens`` up to ``closing_bracket``, or to the end of the input if none is given."""
        alternatives = [_Fragment()]
        while (token := next(tokens, None)) != closing_bracket:
            if token in (None, b"]", b"}", b"<", b">"):
                raise ValueError("its markup is not balanced")
            if token == b"|":
                alternatives.append(_Fragment())
                continue
            if token in _CLOSING_BRACKETS:
                fragment = self.region(tokens, _CLOSING_BRACKETS[token])
            elif token.startswith(b"<"):
                fragment = _Fragment()
                for _ in range(int(token[:-1].partition(b":")[2])):
                    fragment = self.then(self.word(_WILDCARD), fragment)._replace(
                        is_optional=True
                    )
            else:
                fragment = self.word(
                    self.vocabulary.setdefault(token, len(self.vocabulary))
                )
            alternatives[-1] = self.then(alternatives[-1], fragment)
        first_sets, last_sets, optional_flags = zip(*alternatives, strict=True)
        return _Fragment(
            frozenset().union(*first_sets),
            frozenset().union(*last_sets),
            closing_bracket == b"]" or any(optional_flags),
        )


@dataclass(frozen=True)
class TemplateAutomaton:
    """An NFA that accepts the word sequences matching a set of templates. State 0 is the start state.

    Attributes:
        vocabulary: the words in the templates. Input texts are encoded as indices into this array.
        keys, targets: the transitions, sorted by ``state << 32 | word + 1``. A key can have multiple targets.
        accepts: for each state, the index of the template it accepts, or -1.
    """

    vocabulary: pa.Array
    keys: np.ndarray
    targets: np.ndarray
    accepts: np.ndarray

    @classmethod
    def of(cls, templates: Sequence[str]) -> Self:
        """Compile ``templates``. Each must contain a required word and must begin and end with literal words."""
        compiler = _TemplateCompiler()
        accepting_states = {}
        for template_id, template in enumerate(templates):
            try:
                root = compiler.region(
                    iter(_TEMPLATE_TOKEN_PATTERN.findall(template.encode().lower()))
                )
                if root.is_optional or any(
                    compiler.labels[state] == _WILDCARD
                    for state in root.first | root.last
                ):
                    raise ValueError("it must begin and end with fixed words")
            except ValueError as error:
                raise ValueError(
                    f"cannot use the template {template[:60]!r}: {error}"
                ) from None
            compiler.follows.update((0, state) for state in root.first)
            accepting_states.update(dict.fromkeys(root.last, template_id))
        transitions = sorted(
            (state << 32 | compiler.labels[target] + 1, target)
            for state, target in compiler.follows
        )
        accepts = np.array(
            [accepting_states.get(state, -1) for state in range(len(compiler.labels))]
        )
        keys, targets = np.array(transitions, np.int64).reshape(-1, 2).T.copy()
        return cls(
            pa.array(list(compiler.vocabulary), pa.binary()), keys, targets, accepts
        )

    def _advance(
        self, states: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``states`` and the target state of every transition on the corresponding word."""
        keys = np.concatenate([states << 32 | word_ids + 1, states << 32])
        start, end = (
            np.searchsorted(self.keys, keys, side) for side in ("left", "right")
        )
        return (
            np.repeat(np.tile(np.arange(len(states)), 2), end - start),
            self.targets[concat_ranges(start, end - start)],
        )

    def matches(self, word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the template index, start and end of every match in ``word_ids``.

        Matches never cross the text boundaries in ``offsets``. Candidates advance in lockstep, one word per step, and
        are dropped at the first word with no valid transition.
        """
        is_start_word = np.zeros(len(self.vocabulary) + 1, bool)
        is_start_word[self.keys[self.keys >> 32 == 0] - 1] = True
        candidate_starts = np.flatnonzero(is_start_word[word_ids])
        results = [np.zeros((3, 0), np.int64)]
        for batch_start in range(0, len(candidate_starts), _START_BATCH_SIZE):
            starts = candidate_starts[batch_start : batch_start + _START_BATCH_SIZE]
            states, n_consumed = np.zeros_like(starts), 0
            while len(starts):
                source_indices, states = self._advance(
                    states, word_ids[starts + n_consumed]
                )
                starts, states = np.divmod(
                    np.unique(starts[source_indices] * len(self.accepts) + states),
                    len(self.accepts),
                )
                template_ids = self.accepts[states]
                n_consumed = n_consumed + 1
                results.append(
                    np.stack([template_ids, starts, starts + n_consumed])[
                        :, template_ids >= 0
                    ]
                )
                has_next_word = (
                    starts + n_consumed
                    < offsets[np.searchsorted(offsets, starts, "right")]
                )
                starts = starts[has_next_word]
                states = states[has_next_word]
        return np.hstack(results)
