"""Tests that chunked processing matches whole-text results with low memory usage. All texts are synthetic."""

import itertools
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from patronlens.llm.simhash import compute_fingerprints
from patronlens.llm.text_statistics import measure
from patronlens.llm.words import CHUNK_BYTES
from tests.llm import brute_force
from tests.llm.examples import generate_text

GAP = " " * (2 * CHUNK_BYTES)
GIANT_WORD = "X" * (2 * CHUNK_BYTES)
TEXTS = [
    "a few words first",
    generate_text(1, 250_000, 60),
    None,
    f"one{GAP}two",
    f"same{GAP}same{GAP}same same",
    f"{GIANT_WORD} b {GIANT_WORD} c",
    GAP,
    "Last",
]


def test_shingles_span_chunk_boundaries():
    actual = compute_fingerprints(pa.array(TEXTS), 3).to_pylist()
    assert [fingerprint % 2**64 for fingerprint in actual] == list(
        map(brute_force.fingerprint, TEXTS)
    )


def test_statistics_span_chunk_boundaries():
    for text, actual in zip(TEXTS, measure(pa.array(TEXTS)).to_pylist(), strict=True):
        words, text_bytes = brute_force.split_on_whitespace(text), (text or "").encode()
        trigrams = list(zip(words, words[1:], words[2:], strict=False))
        totals = {
            "mean_word_length": len("".join(words).encode()),
            "distinct_words": sum(
                len(set(words[i : i + 100])) for i in range(0, len(words), 100)
            ),
            "top_word": max(Counter(words).values(), default=0),
            "stuttered_words": sum(a == b for a, b in itertools.pairwise(words)),
            "repeated_triples": len(trigrams) - len(set(trigrams)),
        }
        expected = {name: total / max(len(words), 1) for name, total in totals.items()}
        expected |= {
            "n_words": len(words),
            "space_share": text_bytes.count(b" ") / max(len(text_bytes), 1),
        }
        assert {name: actual[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize(
    ("function", "per_byte"),
    [(measure, 8), (lambda texts: compute_fingerprints(texts, 3), 2)],
)
def test_peak_memory_growth_per_input_byte_is_bounded(function, per_byte):
    passage = generate_text(2, 20_000).replace("w", "word") + " "
    peak_by_size = {}
    for text in (passage * 15, passage * 45):
        texts = pa.array([text])
        tracemalloc.start()
        function(texts)
        peak_by_size[texts.nbytes] = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
    (short_size, short_peak), (long_size, long_peak) = peak_by_size.items()
    assert long_peak - short_peak < per_byte * (long_size - short_size)
