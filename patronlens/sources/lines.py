"""Read text files as one row per line, and quarantine invalid lines."""

from collections.abc import Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, monotonically_increasing_id, when

from patronlens.operators.ranking import add_global_index
from patronlens.sources.stored import VersionedFolder
from patronlens.workspace import materialize

FILE_SPLIT_COLUMNS = ["file_path", "file_block_start"]


class InvalidLineError(ValueError):
    """Raised when a strict reader encounters an invalid line."""


def add_file_metadata(scan_df: DataFrame, numbered: bool) -> DataFrame:
    """Add ``file_name`` to a file scan and, if ``numbered``, the columns :func:`materialize_lines` numbers it by."""
    columns = [col("_metadata.file_name").alias("file_name"), *scan_df.columns]
    if not numbered:
        return scan_df.select(*columns)
    split_columns = [
        col(f"_metadata.{name}").alias(name) for name in FILE_SPLIT_COLUMNS
    ]
    return scan_df.select(
        monotonically_increasing_id().alias("line_id"), *columns, *split_columns
    )


def materialize_lines(lines: DataFrame) -> DataFrame:
    """Materialize ``lines`` in one scan. Numbered lines get a consecutive 0-based ``line_id`` in file path order."""
    materialized_df = materialize(lines)
    return (
        add_global_index(materialized_df, FILE_SPLIT_COLUMNS, "line_id").drop(
            *FILE_SPLIT_COLUMNS
        )
        if FILE_SPLIT_COLUMNS[0] in materialized_df.columns
        else materialized_df
    )


def scan_text_files(
    spark: SparkSession, path: str, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Read lines into ``raw_line``, splitting on LF only. By default Spark would also split on a lone CR."""
    schema = ", ".join(f"{name} string" for name in ("raw_line", *partition_columns))
    return spark.read.schema(schema).text(path, lineSep="\n")


def read_lines(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read each ``raw_line`` of a file, directory or glob and apply :func:`add_file_metadata`. Accepts LF or CRLF."""
    line = col("raw_line")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return add_file_metadata(scan_text_files(spark, path), numbered).withColumn(
        "raw_line", stripped_line
    )


def read_first_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of the first non-empty file, without scanning the remaining files."""
    scan_df = scan_text_files(spark, path)
    for uri in sorted(scan_df.inputFiles()):
        in_file = col("_metadata.file_path").endswith(urlsplit(uri).path)
        first_row = scan_df.where(
            in_file & (col("_metadata.file_block_start") == 0)
        ).first()
        if first_row is not None:
            return first_row.raw_line.removesuffix("\r")
    return None


def materialize_classified_lines(
    classified_df: DataFrame, accepted_statuses: Sequence[str]
) -> DataFrame:
    """Materialize classified lines for reuse, keeping the raw text of rejected lines only."""
    is_rejected = ~col("line_status").isin(*accepted_statuses)
    return materialize_lines(
        classified_df.withColumn("raw_line", when(is_rejected, col("raw_line")))
    )


def get_rejected_lines(
    classified_df: DataFrame, accepted_statuses: Sequence[str]
) -> DataFrame:
    """Return the lines whose ``line_status`` is not accepted, with the columns needed to locate and fix them."""
    output_columns = ("line_id", "file_name", "raw_line", "line_status")
    rejected_df = classified_df.where(~col("line_status").isin(*accepted_statuses))
    return rejected_df.select(
        *[name for name in output_columns if name in classified_df.columns]
    )


def quarantine_rejected_lines(
    classified_df: DataFrame,
    accepted_statuses: Sequence[str],
    rejects_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return the accepted lines. Publish the rest as a new version at ``rejects_path``, or raise if ``strict``."""
    classified_df = materialize_classified_lines(classified_df, accepted_statuses)
    rejected_df = get_rejected_lines(classified_df, accepted_statuses)
    if strict and (line := rejected_df.first()):
        raise InvalidLineError(
            f"{line.line_status} line in {line.file_name}: {line.raw_line!r}"
        )
    if rejects_path:
        VersionedFolder(classified_df.sparkSession, rejects_path).publish(
            rejected_df.write.parquet
        )
    return classified_df.where(col("line_status").isin(*accepted_statuses)).drop(
        "file_name", "raw_line"
    )
