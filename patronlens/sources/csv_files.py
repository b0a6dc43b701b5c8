"""Read and write CSV files of users, businesses and star ratings, with header rows.

Three dialects are supported. *Plain* files are raw exports: every comma is a delimiter, quotes are ordinary
characters, and malformed lines are expected. *Quoted* files follow RFC 4180 with one record per line.
*Multiline* files also allow line breaks inside quotes, which requires an initial pass to count the quotes.
"""

import uuid
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_csv,
    get,
    lit,
    nullif,
    split,
    struct,
    to_csv,
    when,
)

from patronlens.functions.numeric import parse_decimal, is_finite
from patronlens.sources.lines import (
    read_first_line,
    read_lines,
    quarantine_rejected_lines,
    add_file_metadata,
)
from patronlens.sources.records import read_records

Dialect = Literal["plain", "quoted", "multiline"]

RECORD_SCHEMA = "user_id string, business_id string, stars double"

# CSV options that let any string round-trip through a write and a read unchanged.
QUOTED_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

VALID_STATUSES = ("rated", "unrated")


def classify_csv_lines(lines: DataFrame, header: str | None) -> DataFrame:
    """Parse plain CSV lines, adding ``line_status``, ``user_id``, ``business_id`` and ``stars``.

    The status is ``header`` (at any position in the file), ``rejected`` (an id is missing or empty), ``unrated``
    (the third field is not a finite number) or ``rated``. Ids are not trimmed; extra fields are ignored.
    """
    fields = split("raw_line", ",", 4)
    parsed_df = lines.select(
        "*",
        nullif(get(fields, 0), lit("")).alias("user_id"),
        nullif(get(fields, 1), lit("")).alias("business_id"),
        parse_decimal(get(fields, 2)).alias("stars"),
    )
    status = (
        when(col("raw_line") == lit(header), "header")
        .when(col("user_id").isNull() | col("business_id").isNull(), "rejected")
        .when(is_finite("stars"), "rated")
        .otherwise("unrated")
    )
    is_valid = col("line_status").isin(*VALID_STATUSES)
    return parsed_df.withColumn("line_status", status).select(
        *lines.columns,
        "line_status",
        when(is_valid, col("user_id")).alias("user_id"),
        when(is_valid, col("business_id")).alias("business_id"),
        when(col("line_status") == "rated", col("stars")).alias("stars"),
    )


def _build_read_options() -> dict[str, str]:
    # Use a random null sentinel, because the reader's default is the empty string, which is a valid id.
    return {name: str(value) for name, value in QUOTED_CSV_OPTIONS.items()} | {
        "nullValue": uuid.uuid4().hex
    }


def read_quoted_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read quoted CSV files, each with its own header, mapping fields to ``schema`` by position.

    Missing fields, unquoted empty fields and values of the wrong type are read as null.
    """
    return spark.read.schema(schema).options(**_build_read_options()).csv(path)


def read_multiline_csv(
    spark: SparkSession, path: str, schema: str, partition_by: str | None = None
) -> DataFrame:
    """Like :func:`read_quoted_csv`, but allow quoted line breaks and include the metadata from ``read_records``."""
    records = read_records(spark, path, [partition_by] if partition_by else [])
    fields = explode(array(from_csv("raw_line", schema, _build_read_options()))).alias(
        "fields"
    )
    metadata_columns = records.drop("raw_line").columns
    return records.select(*metadata_columns, fields).select(
        *metadata_columns, "fields.*"
    )


def _classify_quoted_records(
    spark: SparkSession, path: str, header: str | None, numbered: bool, multiline: bool
) -> DataFrame:
    """Read and classify quoted CSV records, returning the same columns as :func:`classify_csv_lines`."""
    header_names = (header or "").split(",")
    has_row_ids = numbered and [name.strip() for name in header_names[3:4]] == [
        "row_id"
    ]
    schema = f"{RECORD_SCHEMA}, row_id bigint" if has_row_ids else RECORD_SCHEMA
    if multiline:
        records = read_multiline_csv(spark, path, schema).drop("file_path")
    else:
        records = add_file_metadata(
            read_quoted_csv(spark, path, schema), numbered and not has_row_ids
        )
    if has_row_ids:
        records = records.withColumn("line_id", col("row_id")).drop("row_id")
    status = (
        when(col("user_id").isNull() | col("business_id").isNull(), "rejected")
        .when(is_finite("stars"), "rated")
        .when(array("user_id", "business_id") == lit(header_names[:2]), "header")
        .otherwise("unrated")
    )
    raw_line = to_csv(struct("user_id", "business_id", "stars"))
    return records.withColumns({"line_status": status, "raw_line": raw_line})


def read_interactions(
    spark: SparkSession,
    path: str,
    *,
    rated: bool = False,
    numbered: bool = False,
    dialect: Dialect = "plain",
    rejects_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read ``user_id`` and ``business_id`` from every valid line, skipping the header line and any repeats of it.

    Args:
        spark: the Spark session.
        path: a file, directory or glob pattern.
        rated: also return ``stars``, and treat lines without a rating as invalid.
        numbered: also return ``row_id``, the line's position across all files. Quoted files can supply their own
            in a fourth column named ``row_id``.
        dialect: how fields are quoted.
        rejects_path: where to quarantine invalid lines.
        strict: raise an error if any line is invalid.
    """
    header = read_first_line(spark, path)
    if dialect == "plain":
        classified_df = classify_csv_lines(read_lines(spark, path, numbered), header)
    else:
        classified_df = _classify_quoted_records(
            spark, path, header, numbered, dialect == "multiline"
        )
    accepted_df = quarantine_rejected_lines(
        classified_df,
        ["header", *(["rated"] if rated else VALID_STATUSES)],
        rejects_path,
        strict,
    )
    return accepted_df.where(col("line_status") != "header").select(
        *([col("line_id").alias("row_id")] if numbered else []),
        "user_id",
        "business_id",
        *(["stars"] if rated else []),
    )


def write_quoted_csv(
    df: DataFrame,
    path: str,
    partition_by: str | None = None,
    max_records_per_file: int = 5_000_000,
) -> None:
    """Write quoted CSV files with headers to a new directory, partitioned by ``partition_by`` if given."""
    writer = df.write.options(
        **QUOTED_CSV_OPTIONS, maxRecordsPerFile=max_records_per_file
    )
    (writer.partitionBy(partition_by) if partition_by else writer).csv(path)
