"""Encode texts to token ids using a ``tokenizers`` file, with a per-worker cache to avoid re-encoding words."""

import itertools
import json
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from patronlens.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from patronlens.llm.tasks import rebatch_by_size

# Bytes of text encoded per batch. The word cache is scanned once per batch.
_BATCH_BYTES = 1 << 24
_REMEMBERED_BYTES = 1 << 24
_WORD_BATCH_SIZE = 2_000

# The split pattern of BPE vocabularies with end-of-word markers, and the normalizers that treat each word independently.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_LEVEL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
# Bit flags for byte pairs that no token spans: a visible character then whitespace, or a letter then punctuation.
_BEFORE_SPLIT_FLAGS = bytes(
    (32 < byte < 127) + 2 * (chr(byte) in string.ascii_letters) for byte in range(256)
)
_AFTER_SPLIT_FLAGS = bytes(
    (chr(byte) in " \n") + 2 * (chr(byte) in ".,;:!?#$%&*") for byte in range(256)
)
# Latin-1 letters. A run of these always forms a single pre-token and is normalized character by character.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD_PATTERN = re.compile(f" ?[{_LETTERS}]+")


def _find_split_points(data: bytes) -> np.ndarray:
    """Return a mask of the offsets in ``data`` where the text on either side can be encoded independently."""
    before_flags = np.frombuffer(data.translate(_BEFORE_SPLIT_FLAGS), np.uint8).copy()
    # These UTF-8 lead bytes cover U+00C0 to U+07FF, a range that contains no whitespace.
    lead_bytes = np.frombuffer(data, np.uint8)[:-1]
    before_flags[1:] |= (lead_bytes >= 0xC3) & (lead_bytes <= 0xDF)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = (
        before_flags[:-1]
        & np.frombuffer(data.translate(_AFTER_SPLIT_FLAGS), np.uint8)[1:]
    )
    return is_split_point


def _supports_splitting(config: dict) -> bool:
    """Check whether the tokenizer is known to produce the same ids for text split at :func:`_find_split_points`."""

    def get_steps(component: str, sequence_key: str) -> list[dict]:
        return (
            config[component].get(sequence_key, [config[component]])
            if config[component]
            else []
        )

    def is_split_safe(token: dict) -> bool:
        content = token["content"]
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not (
            needs_context
            or _find_split_points(content.encode()).any()
            or content.isspace()
            or content.strip().isalpha()
        )

    word_splitter = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _WORD_LEVEL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(
            step == word_splitter or step.get("use_regex")
            for step in pre_tokenizers[:1]
        )
        and all(
            step == word_splitter
            or (step["type"] == "ByteLevel" and not step["add_prefix_space"])
            for step in pre_tokenizers
        )
        and not config["model"].get("dropout")
        and all(map(is_split_safe, config["added_tokens"]))
    )


class Encoder:
    """Encodes texts with the tokenizer at ``path``, without special tokens, and appends ``end_id`` to each.

    The file is loaded on construction, so executors do not need a copy. Most words in a corpus repeat, so their
    ids are kept in a size-bounded cache. If the tokenizer's tokens may span words, texts are encoded whole instead.
    """

    def __init__(self, path: str, end_id: int = 0):
        self.tokenizer = Tokenizer.from_file(path)
        self.end_id = end_id
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.n_ids = max(end_id, *self.tokenizer.get_vocab().values()) + 1
        self._cuts_words = _supports_splitting(json.loads(self.tokenizer.to_str()))
        self._spelling = self._model_spelling() if self._cuts_words else None
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, "<u4")
        self._offsets = np.zeros(1, np.int64)

    def _model_spelling(self) -> dict[int, str]:
        """Build a translation table from each letter and a leading space to its normalized, pre-tokenized form."""

        def preprocess(text: str) -> str:
            text = (
                self.tokenizer.normalizer.normalize_str(text)
                if self.tokenizer.normalizer
                else text
            )
            return self.tokenizer.pre_tokenizer.pre_tokenize_str(text)[0][0]

        return str.maketrans(
            {letter: preprocess(letter) for letter in _LETTERS}
            | {" ": preprocess(" a")[:-1]}
        )

    def _ids_of(self, words: list[str]) -> list[list[int]]:
        """Encode ``words``. Plain words go directly to the model, which takes a third of the full pipeline's time."""
        tokenize = self.tokenizer.model.tokenize
        encode = self.tokenizer.encode
        translation_table = self._spelling
        return [
            (
                [token.id for token in tokenize(word.translate(translation_table))]
                if translation_table and _PLAIN_WORD_PATTERN.fullmatch(word)
                else encode(word, add_special_tokens=False).ids
            )
            for word in words
        ]

    def _split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the dictionary-encoded words of ``texts`` and each text's offset into them."""
        data, text_offsets = to_bytes_and_offsets(texts)
        is_split_point = (
            _find_split_points(data)
            if self._cuts_words
            else np.zeros(len(data) + 1, bool)
        )
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point)
        return to_binary_array(data, split_points).dictionary_encode(), np.searchsorted(
            split_points, text_offsets
        )

    def _remember(self, word_arrays: list[pa.Array]) -> list[np.ndarray]:
        """Encode and cache any uncached words, then return the cache indices for each array in ``word_arrays``."""
        while self._words.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be seen first, so evict the newer half of the cache.
            n_retained = len(self._words) // 2
            self._words, self._offsets = (
                self._words[:n_retained],
                self._offsets[: n_retained + 1],
            )
        batch_words = pa.concat_arrays(word_arrays).dictionary_encode()
        # Build the hash table from the batch's words, which keeps it much smaller than one built from the cache.
        batch_indices = pc.index_in(self._words, batch_words.dictionary)
        cache_indices = np.full(len(batch_words.dictionary), -1)
        cache_indices[batch_indices.drop_null()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        new_words = batch_words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = [self._ids[: self._offsets[-1]]]
        lengths = [np.diff(self._offsets)]
        for start in range(0, len(new_words), _WORD_BATCH_SIZE):
            chunk = new_words[start : start + _WORD_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            encoded = self._ids_of([word.decode(errors="replace") for word in chunk])
            ids.append(np.fromiter(itertools.chain.from_iterable(encoded), "<u4"))
            lengths.append(np.fromiter(map(len, encoded), np.int64))
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), np.concatenate(ids)
        self._offsets = lengths_to_offsets(np.concatenate(lengths))
        return np.split(
            cache_indices.take(batch_words.indices),
            np.cumsum(list(map(len, word_arrays))),
        )[:-1]

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Encode the ``text`` column, yielding chunks of (rows, little-endian 32-bit token ids, token count per row)."""
        for batch in rebatch_by_size(batches, _BATCH_BYTES):
            chunks = [
                (rows, *self._split(rows["text"])) for rows in rebatch_by_size([batch])
            ]
            cache_indices_by_chunk = self._remember(
                [words.dictionary for _, words, _ in chunks]
            )
            for (rows, words, text_offsets), cache_indices in zip(
                chunks, cache_indices_by_chunk, strict=True
            ):
                starts, ends = (
                    self._offsets[cache_indices + shift].take(words.indices)
                    for shift in (0, 1)
                )
                offsets = lengths_to_offsets(ends - starts)[text_offsets]
                ids = np.insert(
                    self._ids.take(concat_ranges(starts, ends - starts)),
                    offsets[1:],
                    self.end_id,
                )
                yield rows, ids, np.diff(offsets) + 1
            pa.default_memory_pool().release_unused()
