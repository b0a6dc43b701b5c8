"""Tests for line parsers, readers and stored tables. All malformed lines are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, spark_partition_id

from patronlens.functions.text import (
    format_one_decimal,
    format_plain_number,
    format_quoted_list,
)
from patronlens.sources import bucketed, csv_files
from patronlens.sources.csv_files import (
    RECORD_SCHEMA,
    classify_csv_lines,
    read_interactions,
    write_quoted_csv,
)
from patronlens.sources.lines import (
    InvalidLineError,
    read_first_line,
    read_lines,
    materialize_lines,
)
from patronlens.sources.stored import VersionedTable
from tests.examples import EDGE_CASE_IDS
from tests.support import assert_rows, rows_of, track_rows_read, settings

LINES_SCHEMA = "line_id bigint, raw_line string"
VALID_REVIEW_LINE = (
    '{"user_id":"u","business_id":"b","stars":4.5,"useful":2,"text":"t"}'
)


def test_csv_line_statuses(frame):
    rated = {"u,b,4": 4.0, "u,b, -.5 ,extra,": -0.5, "u,b,+1e2": 100.0, "u,b,3.": 3.0}
    unrated = [
        "u,b",
        "u,b,",
        "u,b,five",
        "u,b,NaN",
        "u,b,1e999",
        "u,b,4d",
        "u,b,0x1p2",
        "u,b,\t4",
        'u,b,"4"',
    ]
    cases = [
        ("h, h", "header", None, None, None),
        (' "u,b" ,1', "rated", ' "u', 'b" ', 1.0),
        *[(line, "rated", "u", "b", stars) for line, stars in rated.items()],
        *[(line, "unrated", "u", "b", None) for line in unrated],
        *[
            (line, "rejected", None, None, None)
            for line in (None, "", "u", "u;b;4", ",b,4", "u,,4")
        ],
    ]
    assert_rows(
        classify_csv_lines(
            frame([case[:1] for case in cases], "raw_line string"), "h, h"
        ),
        cases,
    )


def test_line_numbers_are_consecutive_across_files_and_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(300)]
    (tmp_path / "a empty.txt").write_text("")
    (tmp_path / "b 100%.txt").write_text("\r\n".join(lines[:20]))
    (tmp_path / "c.txt").write_text("\n".join(lines[20:]) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        assert_rows(
            materialize_lines(read_lines(spark, str(tmp_path), numbered=True)).drop(
                "file_name"
            ),
            enumerate(lines),
        )
        assert read_first_line(spark, str(tmp_path)) == "line 0"


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path):
    lines = [f"line {i}" for i in range(3000)]
    (tmp_path / "in.txt").write_text("\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "7000"}):
        numbered = materialize_lines(read_lines(spark, str(tmp_path), numbered=True))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        assert_rows(numbered.drop("file_name"), enumerate(lines))


@pytest.mark.parametrize("dialect", ["plain", "quoted", "multiline"])
def test_reader_drops_headers_and_quarantines_malformed_lines(spark, tmp_path, dialect):
    path = tmp_path / "in.csv"
    rejects_dir = tmp_path / "rejects"
    path.write_text(
        "user_id, business_id, stars\nu,a,1\n,b,2\nuser_id, business_id, stars\nu,c,x\nu,d,4,extra\n"
    )
    assert_rows(
        read_interactions(spark, str(path), dialect=dialect),
        [("u", "a"), ("u", "c"), ("u", "d")],
    )
    ratings = read_interactions(
        spark,
        str(path),
        rated=True,
        numbered=True,
        dialect=dialect,
        rejects_path=str(rejects_dir),
    )
    assert rows_of(ratings.orderBy("row_id").drop("row_id")) == [
        ("u", "a", 1.0),
        ("u", "d", 4.0),
    ]
    quarantined = spark.read.parquet(f"{rejects_dir}/*").select(
        "file_name", "line_status"
    )
    assert_rows(quarantined, [("in.csv", "rejected"), ("in.csv", "unrated")])
    with pytest.raises(InvalidLineError, match="in.csv"):
        read_interactions(spark, str(path), dialect=dialect, strict=True)


@pytest.mark.parametrize(
    ("dialect", "broken"), [("quoted", []), ("multiline", ["two\nlines", "a\rb"])]
)
def test_edge_case_ids_round_trip_through_quoted_csv(
    spark, frame, tmp_path, dialect, broken
):
    rows = [
        (id_, id_, 1.5)
        for id_ in [
            *EDGE_CASE_IDS,
            *broken,
            "a,b",
            '"',
            '""',
            "#note",
            "ends\\",
            "\t",
            r"\N",
        ]
    ]
    write_quoted_csv(
        frame([*rows, (None, "b", 1.0)], RECORD_SCHEMA), str(tmp_path / "out")
    )
    assert_rows(
        read_interactions(spark, str(tmp_path / "out"), rated=True, dialect=dialect),
        rows,
    )


def test_single_quoted_csv_is_read_in_multiple_partitions(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        "user_id,business_id,stars\n" + "".join(f'"u,{i}",b,1\n' for i in range(2000))
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "5000"}):
        df = csv_files.read_quoted_csv(spark, str(tmp_path), RECORD_SCHEMA)
        assert df.select(spark_partition_id()).distinct().count() > 3
        assert_rows(df, [(f"u,{i}", "b", 1.0) for i in range(2000)])


def test_formats_numbers_and_ids_as_text(frame):
    values = [0.0, 0.25, -0.04, 0.00012, 12.0, 1e7, 123456789.125]
    formatted = frame([(x,) for x in values], "x double").select(
        format_plain_number("x"), format_one_decimal(col("x"))
    )
    expected_rounded = ["0.0", "0.3", "0.0", "0.0", "12.0", "10000000.0", "123456789.1"]
    assert_rows(formatted, zip(map(str, values), expected_rounded, strict=True))
    assert_rows(
        frame([(["it's", "a\\"],)], "ids array<string>").select(
            format_quoted_list("ids")
        ),
        [(r"'it\'s', 'a\\'",)],
    )


def test_versioned_table_upserts_compacts_and_ignores_replayed_batch(
    spark, frame, tmp_path
):
    table = VersionedTable(
        spark, str(tmp_path), "k string, v int", key=["k"], max_deltas=2
    )
    assert_rows(table.read(), [])
    for batch_id in range(5):
        table.add(
            frame([(None, batch_id), (f"k{batch_id}", batch_id)], table.schema),
            batch_id,
        )
    table.add(frame([("replayed", 0)], table.schema), 4)
    assert_rows(table.read(), [(None, 4), *[(f"k{i}", i) for i in range(5)]])
    assert_rows(table.read(before=2), [(None, 1), ("k0", 0), ("k1", 1)])
    assert [version.number for version in table.versions() if version.is_full] == [3]
    assert len(table.superseded()) == 3


def test_failed_write_leaves_versioned_table_unchanged(spark, frame, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(spark.range(100).where("assert_true(id < 99) IS NULL"))
    assert_rows(table.read(), [(0,), (1,)])
    table.replace(table.read().selectExpr("id + 5 AS id"))
    assert_rows(table.read(), [(5,), (6,)])


def test_bucketed_table_prunes_buckets_on_key_lookup(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(bucketed, "ROWS_PER_BUCKET", 300)
    table = bucketed.BucketedTable(
        spark, str(tmp_path), "k bigint, v bigint", key=["k"], max_deltas=2, by="k"
    )
    keys = frame([(7,), (7,), (8,), (None,), (-1,)], "k bigint")
    assert_rows(table.matching(keys), [])
    table.add(spark.range(4000).selectExpr("id AS k", "id AS v"))
    table.add(frame([], table.schema))
    for value in (1, 2):
        table.add(frame([(7, value), (None, 0)], table.schema))
        with track_rows_read(spark) as get_rows_read:
            assert_rows(table.matching(keys), [(7, value), (8, 8), (None, 0)])
        assert 250 < get_rows_read() < 1300
    assert next(table.versions()).is_full and table.read().count() == 4001
    assert_rows(table.last_added(), [(7, 2), (None, 0)])
    assert_rows(table.matching(keys, before=1), [(7, 7), (8, 8)])
