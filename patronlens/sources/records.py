"""Read multiline records from quoted CSV files in parallel, with one task per file split.

An escaped quote is written as two quotes, so a line break is inside a quoted field if and only if an odd number of
quotes precede it in its file. Only lines with an odd quote count therefore matter, and they alternately open and close
records. Each split counts its own odd lines, and a prefix sum over the splits determines which of them open a record
(the parity scan of Ge et al., 2019).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    lit,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sort_array,
    struct,
)

from patronlens.operators.ranking import add_global_index
from patronlens.sources.lines import (
    FILE_SPLIT_COLUMNS,
    InvalidLineError,
    scan_text_files,
    add_file_metadata,
)
from patronlens.workspace import materialize, materialize_with_metric

# A record must fit in a single row. A quoted span with more lines than this indicates an unbalanced quote.
MAX_RECORD_LINES = 10_000


def _find_multiline_spans(lines: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` line id of each multiline record."""
    odd_quote_lines = lines.where("is_odd").select(
        *FILE_SPLIT_COLUMNS, "file_name", "line_id"
    )
    odd_quote_lines = materialize(
        odd_quote_lines.withColumn(
            "turn",
            row_number().over(
                Window.partitionBy(*FILE_SPLIT_COLUMNS).orderBy("line_id")
            ),
        )
    )
    quote_pairs = add_global_index(
        odd_quote_lines, FILE_SPLIT_COLUMNS[1:], "turn", by=FILE_SPLIT_COLUMNS[:1]
    ).groupBy("file_path", "file_name", expr("turn div 2"))
    spans = quote_pairs.agg(
        F.min("line_id").alias("first"), F.max("line_id").alias("last")
    ).where("first < last")
    n_lines = col("last") - col("first") + 1
    spans, max_span_lines = materialize_with_metric(
        spans.select("file_name", "first", "last"), F.max(n_lines)
    )
    if max_span_lines > MAX_RECORD_LINES:
        file_name = spans.where(n_lines == max_span_lines).first().file_name
        raise InvalidLineError(
            f"a quote in {file_name} stays open for {max_span_lines} lines"
        )
    return spans


def read_records(
    spark: SparkSession, path: str, partition_columns: Sequence[str] = ()
) -> DataFrame:
    """Read each record as one ``raw_line``, with ``file_path``, ``file_name`` and the ``line_id`` of its first line.

    Lines are numbered from 0 across all files in path order. A record ends in LF or CRLF, and embedded line breaks
    are preserved. Empty lines and each file's header (its first record) are dropped. A final unclosed quote in a file
    does not merge any lines. ``partition_columns`` are read from partition directories such as ``state=AZ``.
    """
    line = col("raw_line")
    has_odd_quotes = (
        octet_length(line) - octet_length(replace(line, lit('"')))
    ) % 2 == 1
    lines = add_file_metadata(
        scan_text_files(spark, path, partition_columns), numbered=True
    )
    lines, n_odd_quote_lines = materialize_with_metric(
        lines.withColumn("is_odd", has_odd_quotes), count_if("is_odd")
    )
    lines = add_global_index(lines, FILE_SPLIT_COLUMNS, "line_id")
    metadata_columns = ["file_path", "file_name", *partition_columns]
    records = lines.select(*metadata_columns, "line_id", line)
    if n_odd_quote_lines:
        span_line_ids = _find_multiline_spans(lines).select(
            "first", explode(sequence("first", "last")).alias("line_id")
        )
        ordered_lines = sort_array(collect_list(struct("line_id", line)))["raw_line"]
        multiline_records = (
            records.join(span_line_ids, "line_id")
            .groupBy(*metadata_columns, "first")
            .agg(array_join(ordered_lines, "\n"))
        )
        records = (
            records.join(span_line_ids, "line_id", "left_anti")
            .select(*records.columns)
            .union(multiline_records)
        )
    is_non_empty = ~line.isin("", "\r")
    headers = (
        lines.where(is_non_empty)
        .groupBy("file_path")
        .agg(F.min("line_id").alias("line_id"))
    )
    records = records.where(is_non_empty).join(
        materialize(headers.select("line_id")), "line_id", "left_anti"
    )
    return records.withColumn("raw_line", regexp_replace(line, r"\r\z", ""))
