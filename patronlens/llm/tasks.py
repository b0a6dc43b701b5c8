"""Helpers for running vectorized text processing in Spark tasks, in size-limited slices that bound memory use."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from patronlens.llm.arrays import lengths_to_offsets, iter_batch_slices

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of ``texts`` of about ``target_bytes`` each. Individual texts are never split."""
    return iter_batch_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()),
        target_bytes,
    )


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` so that each has about ``target_bytes`` in its ``text`` column."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], target_bytes):
            yield batch[row_slice]


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str, target_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF. Its first argument receives the texts, about ``target_bytes`` at a time."""

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        row_slices = iter_text_slices(columns[0], target_bytes)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate the call in every filter that uses its result.
    return arrow_udf(apply_in_slices, return_type).asNondeterministic()


class _PickleByValue:
    """Wrapper that unpickles to ``value``, using cloudpickle to include the classes it needs from this package."""

    def __init__(self, value: Any):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a ``value`` of bounded size to the Python workers, which cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
