"""Vectorized word tokenization for batches of texts.

Separators are ASCII characters, so texts are split as UTF-8 bytes and never decoded.
"""

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from patronlens.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Byte-to-character-class lookup tables. A word is a maximal run of bytes of one class; class 0 marks separators.
NON_SPACE = bytes(chr(byte) not in string.whitespace for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
ALPHANUMERIC_OR_MARKS = bytes(map(sum, zip(NON_SPACE, ALPHANUMERIC, strict=True)))

# The word arrays take over ten times the memory of the text, so larger inputs are tokenized in chunks.
CHUNK_BYTES = 1 << 20


@dataclass(frozen=True)
class TokenizedTexts:
    """The words in a batch of texts, indexed consecutively across the batch.

    Attributes:
        data: the concatenated bytes of all texts.
        text_offsets: the start offset of each text in ``data``.
        starts, ends: the byte range of each word in ``data``.
        offsets: the index of each text's first word, followed by the total word count.
    """

    data: bytes
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, char_classes: bytes = NON_SPACE, lower: bool = False
    ) -> Self:
        """Tokenize ``texts``, lowercasing ASCII letters if ``lower`` is set. Null texts have no words."""
        data, text_offsets = to_bytes_and_offsets(texts)
        byte_classes = np.frombuffer(data.translate(char_classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
        starts = boundaries[word_runs]
        offsets = np.searchsorted(starts, text_offsets)
        return cls(
            data.lower() if lower else data,
            text_offsets,
            starts,
            boundaries[word_runs + 1],
            offsets,
        )

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def only(self, indices: np.ndarray) -> Self:
        """Return the same texts with only the words at ``indices``, which must be sorted ascending."""
        offsets = np.searchsorted(indices, self.offsets)
        return replace(
            self, starts=self.starts[indices], ends=self.ends[indices], offsets=offsets
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every sliding window of ``length`` words within a single text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - length + 1, 0))

    def values(self) -> pa.BinaryArray:
        """Return the bytes of each word."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(
            np.arange(0, 2 * len(self), 2)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word. Words of up to 16 bytes are read as two integers to avoid a call per word."""
        sizes = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=1)
        hashes = uint64_view[self.starts] << (8 * np.maximum(8 - sizes, 0)).astype(
            np.uint64
        )
        over_8_bytes = np.flatnonzero(sizes > 8)
        hashes[over_8_bytes] += mix64(uint64_view[self.ends[over_8_bytes] - 8])
        over_16_bytes = over_8_bytes[sizes[over_8_bytes] > 16]
        bounds = zip(
            self.starts[over_16_bytes].tolist(),
            self.ends[over_16_bytes].tolist(),
            strict=True,
        )
        hashes[over_16_bytes] = np.fromiter(
            (xxhash.xxh3_64_intdigest(self.data[lo:hi]) for lo, hi in bounds), np.uint64
        )
        return mix64(mix64(hashes) + sizes.astype(np.uint64))


def iter_word_chunks(
    texts: pa.Array,
    char_classes: bytes,
    lower: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[TokenizedTexts]:
    """Tokenize ``texts`` about ``chunk_bytes`` at a time. Every chunk lists all texts, clipped to its byte range."""
    data, offsets = to_bytes_and_offsets(texts)
    separator = re.compile(
        b"[%s]"
        % re.escape(bytes(byte for byte in range(256) if not char_classes[byte]))
    )
    start, end = 0, -1
    while end < len(data):
        match = separator.search(data, start + chunk_bytes)
        end = match.end() if match else len(data)
        yield TokenizedTexts.of(
            to_binary_array(data, offsets.clip(start, end)), char_classes, lower
        )
        start = end


def encode_words(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``vocabulary`` index (-1 if absent) of each lowercased alphanumeric word, and per-text offsets."""
    word_ids, counts = [], 0
    for words in iter_word_chunks(texts, ALPHANUMERIC, lower=True):
        word_ids.append(
            pc.index_in(words.values(), vocabulary).fill_null(-1).to_numpy()
        )
        counts += words.counts
    return np.concatenate(word_ids), lengths_to_offsets(counts)


def hash_ngrams(
    word_hashes: np.ndarray, starts: np.ndarray | slice, length: int
) -> np.ndarray:
    """Return a polynomial hash of the n-gram of ``length`` words beginning at each of ``starts``."""
    hashes = word_hashes[starts]
    for offset in range(1, length):
        hashes = hashes * 0x9E3779B97F4A7C15 + word_hashes[offset:][starts]
    return hashes
