"""Tests for CSV files with line breaks in quoted fields. All files are synthetic, some deliberately malformed."""

import csv
import random

import pytest

from patronlens.sources import records
from patronlens.sources.csv_files import read_interactions
from patronlens.sources.lines import InvalidLineError, scan_text_files
from tests.support import assert_rows, rows_of, settings


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["LF", "CR LF"])
def test_multiline_csv_round_trips_across_input_splits(spark, tmp_path, line_end):
    rng, path = random.Random(1), tmp_path / "in.csv"
    fragments = [
        "a",
        "é",
        ",",
        '"',
        '""',
        "\n",
        "\n\n",
        "\r\n",
        " ",
        "\nu,b,1\n",
        "user_id,business_id,stars\n",
    ]
    rows = [
        (f"u{i}{''.join(rng.choices(fragments, k=i % 6))}", rng.choice(fragments), 1.5)
        for i in range(1500)
    ]
    rows.insert(700, ("over\n" * 3000, "several splits", 2.0))
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("user_id", "business_id", "stars"), *rows]
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert (
            scan_text_files(spark, str(path))
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 10
        )
        actual = read_interactions(
            spark,
            str(path),
            rated=True,
            numbered=True,
            dialect="multiline",
            strict=True,
        )
    assert rows_of(actual.orderBy("row_id").drop("row_id")) == rows


def test_unclosed_quote_does_not_affect_next_file(spark, tmp_path):
    files = {
        "1.csv": 'user,business\n"a\nb",c\n\nd,"e\nf,g',
        "2.csv": "",
        "3.csv": '\n"the\nuser",place\n"h\n",i\n',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    actual = read_interactions(spark, str(tmp_path), dialect="multiline")
    assert_rows(actual, [("a\nb", "c"), ("d", "e"), ("f", "g"), ("h\n", "i")])


def test_quote_spanning_more_than_max_record_lines_raises(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        'user,business\na",b\n' + "c,d\n" * records.MAX_RECORD_LINES + 'e",f\n'
    )
    with pytest.raises(InvalidLineError, match="in.csv stays open"):
        read_interactions(spark, str(tmp_path), dialect="multiline")
