"""Writers for the jobs' text reports.

The profile is a single small JSON file. Every other report is a new directory of part files that the
executors write in parallel. Reading the part files in name order gives the report's row order.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    size,
    when,
)

from patronlens import filesystem
from patronlens.functions.text import format_plain_number, format_quoted_list
from patronlens.operators.itemsets import sort_itemsets

# The header lines of the delimited reports and the section titles of the itemset report.
STATE_HEADER = "state,stars"
SIMILARITY_HEADER = "business_id_1, business_id_2, similarity"
RATING_HEADER = "user_id, business_id, stars"
PREDICTION_HEADER = "user_id, business_id, prediction"
SECTION_TITLES = ("Candidates: \n", "\n\nFrequent Itemsets: \n")

# Holds headers and section titles that have no rows after them. The name sorts after Spark's numbered part files.
_LAST_PART_FILE = "part-last.txt"


def write_json_report(report_df: DataFrame, path: str) -> None:
    """Write a one-row report as a JSON object with keys in column order; structs become lists."""
    (row,) = report_df.take(2)
    filesystem.write_text_atomic(
        report_df.sparkSession, path, json.dumps(row.asDict(), indent=2)
    )


def write_delimited(
    df: DataFrame,
    path: str,
    header: str,
    separator: str = ",",
    order: Sequence[str | Column] = (),
    quoted: bool = False,
) -> None:
    """Write the columns listed in ``header``, repeating the header at the top of every part file.

    Values are quoted only if they contain the separator or a line break. With ``quoted``, values that are
    empty or contain a quote are also quoted, for readers of the quoted dialects.
    """
    dtypes = dict(df.dtypes)
    needs_quotes_pattern = r'["\r\n]|\A\z' if quoted else r"[\r\n]"

    def format_field(name: str) -> Column:
        if dtypes[name] == "double":
            return format_plain_number(name)
        value = col(name).cast("string")
        quoted_value = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(
            value.contains(separator) | value.rlike(needs_quotes_pattern), quoted_value
        ).otherwise(value)

    line = concat_ws(
        separator, *[format_field(name.strip()) for name in header.split(",")]
    )
    # The low 33 bits of this id are the row number within the partition.
    is_first_in_partition = monotonically_increasing_id().bitwiseAND(2**33 - 1) == 0
    ordered_df = df.orderBy(*order) if order else df
    observation = Observation()
    ordered_df.select(
        concat(when(is_first_in_partition, f"{header}\n").otherwise(""), line)
    ).observe(observation, count("*").alias("n_rows")).write.text(path)
    if not observation.get["n_rows"]:
        filesystem.write_text(
            df.sparkSession, f"{path}/{_LAST_PART_FILE}", f"{header}\n"
        )


def write_itemsets(
    candidates: DataFrame, frequent_itemsets: DataFrame, path: str
) -> None:
    """Write the candidate and frequent itemsets as two sorted sections, with one line per itemset size.

    A line may be too long to fit in a task's memory, so it is written one itemset at a time and may span
    part files. The inputs are read more than once, so materialize them first.
    """
    itemsets = (
        candidates.select(lit(0).alias("section"), "items")
        .unionByName(frequent_itemsets.select(lit(1).alias("section"), "items"))
        .withColumn("size", size("items"))
    )
    # Collects only one row per report line: the first itemset on that line.
    first_itemsets = sorted(
        itemsets.groupBy("section", "size").agg(F.min("items").alias("items")).collect()
    )
    prefix, next_title_index = lit(", "), 0
    for section, _, items in first_itemsets:
        is_line_start = (col("section") == section) & (col("items") == lit(items))
        prefix = when(
            is_line_start,
            "".join(SECTION_TITLES[next_title_index : section + 1]) or "\n\n",
        ).otherwise(prefix)
        next_title_index = section + 1
    # The writer appends a line separator to every row, so use each itemset's closing parenthesis as that separator.
    formatted_df = sort_itemsets(itemsets, "section").select(
        concat(prefix, lit("("), format_quoted_list("items"))
    )
    formatted_df.write.text(path, lineSep=")")
    if remaining_titles := "".join(SECTION_TITLES[next_title_index:]):
        filesystem.write_text(
            frequent_itemsets.sparkSession,
            f"{path}/{_LAST_PART_FILE}",
            remaining_titles,
        )


def write_betweenness(scores: DataFrame, path: str) -> None:
    """Write ``('src', 'dst'), value`` per edge, ordered by descending score (at six decimals) and then by ids."""
    line = concat(
        lit("("),
        format_quoted_list(array("src", "dst")),
        lit("), "),
        format_plain_number("betweenness"),
    )
    scores.orderBy(F.round("betweenness", 6).desc(), "src", "dst").select(
        line
    ).write.text(path)


def write_communities(communities: DataFrame, path: str) -> None:
    """Write ``'a', 'b', 'c'`` per community, ordered by size and then by first member."""
    communities.orderBy(size("members"), col("members")[0]).select(
        format_quoted_list("members")
    ).write.text(path)
