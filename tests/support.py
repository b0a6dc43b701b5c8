"""Helpers for comparing Spark results with expected rows and with DuckDB."""

import math
import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

_SPARK_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
}


def get_data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def rows_of(frame: DataFrame) -> list[tuple]:
    """Collect all rows as tuples."""
    return list(
        zip(*(column.to_pylist() for column in frame.toArrow().columns), strict=True)
    )


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right


def assert_rows(frame: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match ``expected`` in any order, comparing doubles within a tolerance."""
    actual_rows = sorted(rows_of(frame), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that the schema and rows match ``sql`` run in DuckDB over ``data_dir``. Return the row count."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        spark_types = [_SPARK_TYPES[str(duckdb_type)] for duckdb_type in relation.types]
        assert frame.dtypes == list(zip(relation.columns, spark_types, strict=True))
        expected = relation.fetchall()
    assert_rows(frame, expected)
    return len(expected)


def read_report_text(report_dir: Path) -> str:
    """Concatenate a report's part files in filename order."""
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(report_dir.glob("part-*"))
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Override Spark session config for the duration of a ``with`` block."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def _track_stage_metric(
    spark: SparkSession, metric: str
) -> Iterator[Callable[[], int]]:
    """Yield a function that sums ``metric`` over the ``with`` block's stages. Call it after the block exits."""
    jvm_context = spark.sparkContext._jsc.sc()

    def sum_metric() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        tracked_stage_ids = [
            stage_id
            for stage_id in stage_ids
            if spark.sparkContext.statusTracker().getStageInfo(stage_id)
        ]
        return sum(
            getattr(jvm_context.statusStore().lastStageAttempt(stage_id), metric)()
            for stage_id in tracked_stage_ids
        )

    start_stage_id = int(jvm_context.dagScheduler().nextStageId())
    yield sum_metric
    stage_ids = range(start_stage_id, int(jvm_context.dagScheduler().nextStageId()))


track_rows_read = partial(_track_stage_metric, metric="inputRecords")
track_rows_shuffled = partial(_track_stage_metric, metric="shuffleWriteRecords")
track_bytes_shuffled = partial(_track_stage_metric, metric="shuffleWriteBytes")


@contextmanager
def stages_run(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that counts the stages created in the ``with`` block. Call it after the block exits."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    start_stage_id = int(scheduler.nextStageId())
    yield lambda: end_stage_id - start_stage_id
    end_stage_id = int(scheduler.nextStageId())
