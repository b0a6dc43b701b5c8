"""Document-level features that separate prose from low-quality text in any whitespace-delimited language."""

import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from patronlens.llm.arrays import to_struct_array, find_run_offsets, mix64
from patronlens.llm.tasks import make_text_udf
from patronlens.llm.words import NON_SPACE, hash_ngrams, iter_word_chunks

# Character classes for the byte ratio features. All other bytes count as symbols.
_CHAR_CLASSES = {
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "non_ascii": "".join(map(chr, range(128, 256))),
    "digit": string.digits,
    "space": " \t",
    "line_break": "\r\n",
    "punctuation": ".,;:'\"()-",
    "exclamation": "!?",
}
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES.values())
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
_BYTE_RATIO_FEATURES = [f"{name}_share" for name in (*_CHAR_CLASSES, "symbol")]
_WORD_RATIO_FEATURES = [
    "short_words",
    "non_words",
    "distinct_words",
    "top_word",
    "stuttered_words",
    "repeated_triples",
]
# Distinct words are counted per segment of this many words, because the type-token ratio falls with text length.
_SEGMENT_WORDS = 100

FEATURE_NAMES = [
    "n_words",
    "mean_word_length",
    *_BYTE_RATIO_FEATURES,
    *_WORD_RATIO_FEATURES,
]


def _pack_keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Pack each text index and hash into a single integer key that sorts by text index first."""
    return text_indices << 40 | (hashes >> 24).view(np.int64)


def _merge_sorted_keys(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate and sort the keys in ``chunks``. Clears the input list to free memory."""
    keys = np.concatenate(chunks)
    chunks.clear()
    keys.sort()
    return keys


def _count_duplicates(keys: np.ndarray, n_texts: int) -> np.ndarray:
    """Count the duplicates in the sorted ``keys`` for each text, excluding first occurrences."""
    return np.diff(
        np.searchsorted(keys[1:][keys[1:] == keys[:-1]], np.arange(n_texts + 1) << 40)
    )


def _max_run_lengths(keys: np.ndarray, n_texts: int) -> np.ndarray:
    """Return the count of the most frequent key for each text. ``keys`` must be sorted."""
    run_offsets = find_run_offsets(keys)
    max_lengths = np.zeros(n_texts, np.int64)
    np.maximum.at(max_lengths, keys[run_offsets[:-1]] >> 40, np.diff(run_offsets))
    return max_lengths


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the :data:`FEATURE_NAMES` features, tokenizing ``texts`` in chunks and keeping only three keys per word."""
    n_texts, totals = len(texts), defaultdict(int)
    n_words, byte_counts = np.zeros(n_texts, np.int64), np.zeros(
        (n_texts, len(_BYTE_RATIO_FEATURES)), np.int64
    )
    word_keys, segment_keys, trigram_keys = [], [], []
    # Carry the last two words over into the next chunk. The initial placeholders belong to no text.
    window_text_indices = np.full(2, -1)
    window_hashes = np.zeros(2, np.uint64)
    for words in iter_word_chunks(texts, NON_SPACE):
        byte_classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)
        bin_indices = (
            np.repeat(
                np.arange(n_texts) * len(_BYTE_RATIO_FEATURES),
                np.diff(words.text_offsets),
            )
            + byte_classes
        )
        byte_counts += np.bincount(bin_indices, minlength=byte_counts.size).reshape(
            byte_counts.shape
        )

        text_indices = words.owners()
        hashes = words.hashes()
        word_lengths = words.ends - words.starts
        window_text_indices = np.append(window_text_indices[-2:], text_indices)
        window_hashes = np.append(window_hashes[-2:], hashes)
        word_features = {
            "mean_word_length": word_lengths,
            "short_words": word_lengths <= 3,
            "non_words": byte_classes[words.starts]
            > list(_CHAR_CLASSES).index("digit"),
            "stuttered_words": (window_text_indices[1:-1] == text_indices)
            & (window_hashes[1:-1] == hashes),
        }
        for name, weights in word_features.items():
            totals[name] = totals[name] + np.bincount(text_indices, weights, n_texts)
        segment_ids = (
            np.arange(len(words)) + (n_words - words.offsets[:-1])[text_indices]
        ) // _SEGMENT_WORDS
        word_keys.append(_pack_keys(text_indices, hashes))
        segment_keys.append(
            _pack_keys(text_indices, mix64(hashes + segment_ids.view(np.uint64)))
        )
        trigram_keys.append(
            _pack_keys(text_indices, hash_ngrams(window_hashes, slice(len(words)), 3))[
                window_text_indices[:-2] == text_indices
            ]
        )
        n_words += words.counts
    totals["distinct_words"] = n_words - _count_duplicates(
        _merge_sorted_keys(segment_keys), n_texts
    )
    totals["repeated_triples"] = _count_duplicates(
        _merge_sorted_keys(trigram_keys), n_texts
    )
    totals["top_word"] = _max_run_lengths(_merge_sorted_keys(word_keys), n_texts)
    features = {"n_words": n_words.astype(float)}
    features |= dict(
        zip(
            _BYTE_RATIO_FEATURES,
            byte_counts.T / np.maximum(byte_counts.sum(axis=1), 1),
            strict=True,
        )
    )
    features |= {name: total / np.maximum(n_words, 1) for name, total in totals.items()}
    return to_struct_array(**{name: features[name] for name in FEATURE_NAMES})


def compute_text_statistics(text: str | Column) -> Column:
    """Return a struct of the :data:`FEATURE_NAMES` features, mostly byte or word ratios. All are 0 for empty text."""
    return make_text_udf(
        measure, ", ".join(f"{name} double" for name in FEATURE_NAMES)
    )(text)
