"""Shared fixtures: the Spark session and small tables of edge-case rows."""

import datetime
import os
import random
from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from patronlens.session import build_session
from patronlens.sources.tables import SCHEMAS
from tests.examples import EDGE_CASE_IDS, EDGE_CASE_STARS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    # On tiny tables the JVM's optimising compiler costs more time than it saves.
    os.environ.setdefault(
        "JAVA_TOOL_OPTIONS", "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    )
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.buffer.pageSize": "1m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.log.level": "ERROR",
    }
    return build_session("tests", spark_conf)


def _to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[Iterable[tuple], str], DataFrame]:
    """Return a factory that builds a DataFrame from tuples and a DDL schema."""
    return lambda rows, schema: spark.createDataFrame(
        _to_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


@pytest.fixture(scope="session")
def odd_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of synthetic Parquet tables: three clusters, with nulls, duplicates and edge-case IDs."""
    rng = random.Random(7)
    users = EDGE_CASE_IDS + [f"u{i}" for i in range(60)]
    businesses = EDGE_CASE_IDS + [f"b{i}" for i in range(24)]

    def sample_pair() -> tuple:
        cluster = rng.randrange(3)
        user = rng.choice(users[cluster::3])
        business = rng.choice([*businesses[cluster::3], "hot", "hot"])
        return rng.choices(
            [(user, business), (None, business), (user, None)], [50, 1, 1]
        )[0]

    def sample_stars() -> float | None:
        return (
            rng.choice(EDGE_CASE_STARS)
            if rng.random() < 0.1
            else float(rng.randint(1, 5))
        )

    def make_review(review_id: int) -> tuple:
        posted_at = datetime.datetime(2021, rng.randint(1, 3), 1) - datetime.timedelta(
            seconds=rng.randint(0, 1)
        )
        text = rng.choice(
            [None, "", "très bon", "two\nlines", "👍🏽 é", "x" * rng.randint(1, 300)]
        )
        return (
            review_id,
            *sample_pair(),
            sample_stars(),
            rng.choice([None, -1, 0, 3]),
            text,
            rng.choice([None, *[posted_at] * 9]),
        )

    reviews = [make_review(i) for i in range(700)]
    unseen = [
        ("new", "hot"),
        ("u1", "new"),
        ("new", "new"),
        ("solo", "hot"),
        ("u2", "lonely"),
    ]
    states = ["AZ", "NV", "az"]
    tables = {
        "reviews": reviews + rng.choices(reviews, k=40),
        "businesses": [
            (business, "name", None, states[i % 3])
            for i, business in enumerate(businesses[:-2])
        ]
        + [
            ("hot", "name", "city", state)
            for state in ("AZ", "AZ", "AZ ", "", None, "01", "a/b=é%")
        ]
        + [(None, "name", "city", "NV"), ("unreviewed", "name", "city", "CA")],
        "ratings": [(i, *sample_pair(), sample_stars()) for i in range(650)]
        + [(-1, "solo", "lonely", 4.0)],
        "test_pairs": [
            (i, *ids, sample_stars())
            for i, ids in enumerate([sample_pair() for _ in range(150)] + unseen * 2)
        ],
        "visits": [sample_pair() for _ in range(700)],
        "coreviews": [sample_pair() for _ in range(420)],
        "watched_sets": [
            (i, rng.choices(businesses[i % 3 :: 3], k=1 + i % 4)) for i in range(40)
        ]
        + list(
            enumerate(
                [
                    None,
                    [],
                    [None],
                    ["hot", None, "hot"],
                    ["hot"],
                    ["hot", "unknown"],
                    businesses,
                ],
                40,
            )
        ),
    }
    data_dir = tmp_path_factory.mktemp("odd")
    for name, rows in tables.items():
        pq.write_table(
            _to_arrow_table(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
