"""Shared Zstandard dictionaries, which let records of only a few hundred bytes compress well individually.

A dictionary's training data affects the compression ratio, never the decompressed content.
"""

import zstandard


def train_dictionary(samples: list[bytes], max_bytes: int, level: int) -> bytes:
    """Train a dictionary of at most ``max_bytes``, falling back to the raw samples if there are too few to train on."""
    try:
        return zstandard.train_dictionary(
            max_bytes, samples, k=256, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:max_bytes]
