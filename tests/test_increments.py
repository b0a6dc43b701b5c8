"""Incremental updates must read under 10% of a large history, even with hot keys, and write only changed rows."""

import random

import pytest
from pyspark.sql.functions import lit

from patronlens import filesystem
from patronlens.jobs.similarity import BusinessSimilarityStore
from patronlens.sources.stored import VersionedTable
from patronlens.sources.tables import INTERACTIONS_SCHEMA, REVIEWS_SCHEMA, SCHEMAS
from patronlens.streaming import mining, reviews
from patronlens.workspace import materialize
from tests import brute_force
from tests.support import assert_rows, track_rows_read

N_USERS = 60_000
MAX_INCREMENTAL_ROWS = 3 * N_USERS // 10


@pytest.fixture(scope="module")
def history(spark):
    """Return interactions where paired users share two exclusive businesses and all users visit the hot business."""
    businesses_expr = "explode(array('hot', concat('x', id div 2), concat('y', id div 2))) AS business_id"
    return materialize(
        spark.range(N_USERS).selectExpr("concat('u', id) AS user_id", businesses_expr)
    )


@pytest.fixture
def batch(frame):
    """Return two visits: an existing user to another pair's business, and a new user to the hot business."""
    return frame([("u4", "x1"), ("new", "hot")], INTERACTIONS_SCHEMA)


def count_second_batch_rows_read(job, first_batch, second_batch) -> int:
    job.store(job.changes(first_batch), 0)
    changes = materialize(job.changes(second_batch))
    with track_rows_read(job.spark) as rows_read:
        job.store(changes, 1)
    return rows_read()


def test_graph_edges_update_incrementally(spark, history, batch, tmp_path):
    job = mining.GraphEdgeStream(spark, str(tmp_path), threshold=2)
    assert count_second_batch_rows_read(job, history, batch) < MAX_INCREMENTAL_ROWS
    written_df = spark.read.parquet(job.links.current()).drop("_version")
    assert_rows(written_df, [("u4", "u5", 3), ("u2", "u4", 2), ("u3", "u4", 2)])


def test_watched_supports_update_incrementally(spark, frame, history, batch, tmp_path):
    watched_sets = frame([(1, ["hot", "x1"]), (2, ["hot"])], SCHEMAS["watched_sets"])
    job = mining.WatchedSupportStream(spark, str(tmp_path), watched_sets, support=3)
    assert count_second_batch_rows_read(job, history, batch) < MAX_INCREMENTAL_ROWS
    assert_rows(job.supports.last_added(), [(1, 3, True), (2, N_USERS + 1, True)])


def test_id_dictionaries_update_incrementally(spark, history, batch, tmp_path):
    job = reviews.IdDictionaryStream(spark, str(tmp_path))
    assert count_second_batch_rows_read(job, history, batch) < MAX_INCREMENTAL_ROWS
    assert_rows(
        job.result().exceptAll(job.dictionaries.read(before=1)),
        [("user", "new", N_USERS)],
    )


def test_review_profile_updates_incrementally(spark, frame, history, tmp_path):
    job = reviews.ReviewProfileStream(spark, str(tmp_path))
    first_batch = history.withColumns(
        {"stars": lit(5.0), "useful": lit(0), "text": lit("ok")}
    )
    assert (
        count_second_batch_rows_read(
            job,
            first_batch,
            frame([(0, "new", "hot", 5.0, 1, "fine", None)], REVIEWS_SCHEMA),
        )
        < MAX_INCREMENTAL_ROWS
    )
    totals = job.result().drop("top20_user", "top20_business")
    assert_rows(totals, [(1, 3 * N_USERS + 1, 4, N_USERS + 1, N_USERS + 1)])


def test_similar_businesses_update_incrementally(spark, history, batch, tmp_path):
    store = BusinessSimilarityStore(spark, str(tmp_path))
    store.add_ratings(history)
    with track_rows_read(spark) as rows_read:
        store.add_ratings(batch)
    assert rows_read() < MAX_INCREMENTAL_ROWS
    assert_rows(
        store.pairs.last_added(), [("x1", "y1", 2, 2 / 3), ("y1", "x1", 2, 2 / 3)]
    )


def test_detects_similar_hot_businesses_without_rescanning_history(
    spark, frame, history, tmp_path
):
    half_users = N_USERS // 2
    store = BusinessSimilarityStore(spark, str(tmp_path))
    store.add_ratings(
        history.union(
            spark.range(1, half_users).selectExpr("concat('u', id)", "'also hot'")
        )
    )
    with track_rows_read(spark) as rows_read:
        store.add_ratings(
            frame(
                [("new", "hot"), ("new", "also hot"), ("u0", "also hot")],
                INTERACTIONS_SCHEMA,
            )
        )
    assert rows_read() < MAX_INCREMENTAL_ROWS
    assert_rows(
        store.read().where("id_2 = 'hot'"),
        [("also hot", "hot", half_users + 1, (half_users + 1) / (N_USERS + 1))],
    )


def test_detects_pairs_that_gradually_cross_similarity_threshold(
    spark, frame, tmp_path
):
    # Pairs start at varying similarities below the threshold. Some gain common raters, while the others diverge.
    rng = random.Random(0)
    store = BusinessSimilarityStore(spark, str(tmp_path))
    pair_specs = [
        (pair, rng.randint(10, 120), rng.uniform(0.3, 0.5)) for pair in range(150)
    ]
    rows = [
        (f"{p}-{i + int(side * n * offset_ratio)}", f"{p}{'ab'[side]}")
        for p, n, offset_ratio in pair_specs
        for side in (0, 1)
        for i in range(n)
    ]
    for step in range(4):
        store.add_ratings(frame(rows, INTERACTIONS_SCHEMA))
        exact_pairs = brute_force.compute_jaccard_pairs(row[::-1] for row in rows)
        assert_rows(store.read(), [pair for pair in exact_pairs if pair[3] >= 0.5])
        for pair, n, _ in pair_specs:
            sides = rng.choice(["a", "ab", "ab", "ab"])
            rows += [
                (f"{pair}+{step}+{i}", f"{pair}{side}")
                for i in range(rng.randint(1, n // 8))
                for side in sides
            ]


def test_append_checks_only_latest_version_folder(spark, tmp_path, monkeypatch):
    table = VersionedTable(spark, str(tmp_path), "id bigint", max_deltas=None)
    checked_paths = []
    original_exists = filesystem.exists
    for _ in range(30):
        table.publish(lambda folder: None, is_full=False)
    monkeypatch.setattr(
        filesystem,
        "exists",
        lambda session, path: checked_paths.append(path)
        or original_exists(session, path),
    )
    table.add(spark.range(1), 30)
    assert len(checked_paths) == 2
