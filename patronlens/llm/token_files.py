"""On-disk storage for token ids: one zstandard frame per document, compressed with a shared dictionary.

Directory layout:

- ``dictionary.zstd``: trained on token id arrays, so that even short documents compress well individually.
- ``shards/*.bin``: the frames, in ascending document id order. Each frame decompresses to little-endian
  16-bit integers, or 32-bit if the vocabulary requires it.
- ``index/``: a Parquet table with each document's shard, byte offset and size.
- ``manifest.json``: the dictionary's SHA-256 and the list of shards. Written last, it marks the output as complete.

Each task attempt writes a uniquely named shard, and only the attempt that Spark commits is recorded in the
index. A lost executor can therefore leave an orphaned file behind, but cannot corrupt the output.
"""

import hashlib
import itertools
import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, substring, xxhash64

from patronlens import filesystem
from patronlens.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    find_run_offsets,
    iter_batch_slices,
)
from patronlens.llm.compression import train_dictionary
from patronlens.llm.tasks import broadcast
from patronlens.llm.tokenization import Encoder

DICTIONARY_BYTES = 110 * 1024
# The dictionary is trained on prefixes of at most this many documents. This affects file sizes, not the token ids.
TRAINING_DOCUMENTS = 2_000
_TRAINING_CHARACTERS = 4_000
_READ_BATCH_TOKENS = 1 << 21


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_output(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    fs.create_dir(path.rpartition("/")[0])
    return fs.open_output_stream(path, compression=None)


def _open_input(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


def _serialize_token_ids(
    ids: np.ndarray, counts: np.ndarray, id_type: str
) -> list[bytes]:
    ids = ids.astype(id_type)
    return to_binary_array(ids, ids.itemsize * lengths_to_offsets(counts)).to_pylist()


def _train_dictionary(
    texts: DataFrame, encoder: Encoder, id_type: str, level: int
) -> bytes:
    fraction = min(1.0, TRAINING_DOCUMENTS / max(texts.count(), 1))
    sample = texts.sample(fraction=fraction, seed=0).select(
        substring("text", 1, _TRAINING_CHARACTERS).alias("text")
    )
    sample = (
        sample.orderBy(xxhash64("text"))
        .limit(TRAINING_DOCUMENTS)
        .toArrow()
        .to_batches()
    )
    payloads = [
        payload
        for _, ids, counts in encoder.encode(sample)
        for payload in _serialize_token_ids(ids, counts, id_type)
    ]
    return train_dictionary(payloads, DICTIONARY_BYTES, level)


def write_token_files(
    documents: DataFrame,
    encoder: Encoder,
    path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    level: int = 3,
) -> None:
    """Write the token ids of ``documents`` to a new directory, which both Spark and PyArrow must be able to access.

    Texts are never truncated; a null or empty text is encoded as just the end token. Null document ids sort last.
    Rows with duplicate ids are all written, ordered by text hash. Empty input produces a readable, empty dataset.
    Other columns are ignored, so their names cannot conflict.
    """
    spark = documents.sparkSession
    filesystem.require_paths_absent(spark, path)
    base_uri = filesystem.get_qualified_uri(spark, path)
    id_type = "<u2" if encoder.n_ids <= 1 << 16 else "<u4"
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    dictionary = _train_dictionary(texts, encoder, id_type, level)
    broadcast_encoder = broadcast(spark, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.bin"
        n_bytes = 0
        n_tokens = 0
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        with _open_output(f"{base_uri}/shards/{shard}") as file:
            for batch, ids, counts in broadcast_encoder.value.encode(
                itertools.chain([first_batch], batches)
            ):
                frames = [
                    compressor.compress(payload)
                    for payload in _serialize_token_ids(ids, counts, id_type)
                ]
                file.write(b"".join(frames))
                byte_offsets, token_offsets = n_bytes + lengths_to_offsets(
                    list(map(len, frames))
                ), n_tokens + lengths_to_offsets(counts)
                n_bytes, n_tokens = byte_offsets[-1], token_offsets[-1]
                location_columns = {
                    "shard": pa.repeat(shard, len(batch)),
                    "offset": byte_offsets[:-1],
                    "size": np.diff(byte_offsets),
                }
                yield pa.record_batch(
                    {
                        "id": batch["id"],
                        **location_columns,
                        "start": token_offsets[:-1],
                        "n_tokens": np.diff(token_offsets),
                    }
                )

    sort_keys = [asc_nulls_last("id"), xxhash64("text")]
    index_schema = f"id {dict(texts.dtypes)['id']}, shard string, offset bigint, size bigint, start bigint, n_tokens bigint"
    index = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, index_schema)
    )
    index.write.parquet(f"{path}/index")
    shard_token_counts = (
        spark.read.schema(index_schema)
        .parquet(f"{path}/index")
        .groupBy("shard")
        .sum("n_tokens")
        .collect()
    )
    manifest = {
        "id_column": id_column,
        "id_type": id_type,
        "end_id": encoder.end_id,
        "tokenizer_sha256": hashlib.sha256(
            encoder.tokenizer.to_str().encode()
        ).hexdigest(),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "tokens_by_shard": dict(sorted(shard_token_counts)),
    }
    for name, content in (
        ("dictionary.zstd", dictionary),
        ("manifest.json", json.dumps(manifest, indent=1).encode()),
    ):
        with _open_output(f"{base_uri}/{name}") as file:
            file.write(content)


def read_token_files(
    spark: SparkSession, path: str, where: Column | None = None
) -> DataFrame:
    """Read each document's id, global token offset ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers).

    ``where`` is a predicate on the id column. It is pushed down to the index, so only matching frames are read.
    Raises an error if the dictionary does not match the manifest or a frame fails its checksum.
    """
    base_uri = filesystem.get_qualified_uri(spark, path)
    with _open_input(f"{base_uri}/manifest.json") as manifest_file, _open_input(
        f"{base_uri}/dictionary.zstd"
    ) as dictionary_file:
        manifest = json.loads(manifest_file.read())
        dictionary = dictionary_file.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {path} is not the one that its shards were written with"
        )
    id_column = manifest["id_column"]
    id_type = manifest["id_type"]
    tokens_by_shard = manifest["tokens_by_shard"]
    shard_starts = broadcast(
        spark,
        dict(
            zip(
                tokens_by_shard,
                itertools.accumulate(tokens_by_shard.values(), initial=0),
                strict=False,
            )
        ),
    )

    def read_contiguous_frames(
        entries: pa.RecordBatch, decompressor: zstandard.ZstdDecompressor
    ) -> pa.RecordBatch:
        """Read contiguous frames from one shard with a single range request."""
        shard = entries["shard"][0].as_py()
        byte_offsets = lengths_to_offsets(entries["size"].to_numpy())
        with _open_input(f"{base_uri}/shards/{shard}") as file:
            data = file.read_at(byte_offsets[-1], entries["offset"][0].as_py())
        payloads = [
            decompressor.decompress(data[start:end])
            for start, end in itertools.pairwise(byte_offsets.tolist())
        ]
        ids = np.frombuffer(b"".join(payloads), id_type)
        token_offsets = lengths_to_offsets(list(map(len, payloads))) // ids.itemsize
        columns = {
            id_column: entries[0],
            "start": entries["start"].to_numpy() + shard_starts.value[shard],
        }
        return pa.record_batch(
            {
                **columns,
                "n_tokens": np.diff(token_offsets),
                "ids": to_binary_array(ids.astype("<u4"), 4 * token_offsets),
            }
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )
        for batch in batches:
            skipped_bytes = (
                batch["offset"].to_numpy()
                - lengths_to_offsets(batch["size"].to_numpy())[:-1]
            )
            for start, end in itertools.pairwise(
                find_run_offsets(
                    batch["shard"].dictionary_encode().indices.to_numpy(), skipped_bytes
                )
            ):
                for row_slice in iter_batch_slices(
                    lengths_to_offsets(batch["n_tokens"][start:end].to_numpy()),
                    _READ_BATCH_TOKENS,
                ):
                    yield read_contiguous_frames(
                        batch[start:end][row_slice], decompressor
                    )

    index = spark.read.parquet(f"{path}/index").withColumnRenamed("id", id_column)
    filtered_index = index if where is None else index.where(where)
    return filtered_index.mapInArrow(
        read_partition,
        f"`{id_column}` {index.dtypes[0][1]}, start bigint, n_tokens bigint, ids binary",
    )
