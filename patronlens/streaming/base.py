"""Shared building blocks for streaming jobs: the file source, checkpointing and micro-batch handling."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from patronlens.workspace import new_scratch_path, scratch_scope


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in the directory ``path``, using an explicit schema."""
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(path)


class StreamJob(ABC):
    """Base class for a streaming job that stores its checkpoint and tables under ``path``.

    After a failure, Spark replays the unfinished batch with the same id and rows. For exactly-once
    semantics, subclasses use the batch id as the version number when writing, and read their tables
    as they were before that version.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Define the streaming transformation that produces the new or updated rows of each batch."""

    @abstractmethod
    def store(self, changes_df: DataFrame, batch_id: int) -> None:
        """Apply one batch of :meth:`changes` to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last stored batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query. Without a ``trigger_interval``, it processes the available data and stops."""
        return (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.path}/_checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self._on_batch)
            .start()
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Compute the batch exactly once, which commits the streaming state. Read it back in the job's
        # session, because the stream's session disables adaptive query execution, and with it skew handling.
        with scratch_scope(self.spark):
            path = new_scratch_path(self.spark, "batch")
            batch_df.write.parquet(path)
            self.store(self.spark.read.schema(batch_df.schema).parquet(path), batch_id)
