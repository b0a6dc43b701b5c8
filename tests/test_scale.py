"""Tests for behaviour that matters on a cluster: data skew, column pruning and shared storage.

The skewed inputs have one business with 60,000 users and one user with 60,000 businesses. A self-join
on either hot key would produce 1.8 billion pairs, so these tests finish only if that join is avoided.
"""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size, spark_partition_id

from patronlens.operators import itemsets, similarity
from patronlens.operators.graph.components import connected_components
from patronlens.operators.graph.links import build_spanning_links
from patronlens.operators.graph.sweep import sweep_thresholds
from patronlens.operators.interactions import compute_cooccurrence, build_member_sets
from patronlens.operators.joins import salted_join, with_group_size
from patronlens.operators.ranking import add_row_numbers, top_k_per_group
from patronlens.plans.reviews import top_states
from patronlens.workspace import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialize_with_cleanup,
    rolling_scratch,
    scratch_scope,
    get_shared_dir,
)
from tests.support import assert_rows, get_data_dir, settings

N_ROWS = 60_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Build ratings where paired users share two businesses plus the hot one, mirrored for paired businesses."""
    ratings = spark.range(N_ROWS).selectExpr(
        "concat('one', id) AS one",
        "inline(array(('hot', 5.0D), (concat('x', id div 2), 1.0D), (concat('y', id div 2), 3.0D))) AS (other, stars)",
    )
    return materialize(
        ratings.union(ratings.select("other", "one", "stars")).toDF(
            "user_id", "business_id", "stars"
        )
    )


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_cooccurrence_with_hot_keys(skewed):
    assert_rows(
        compute_cooccurrence(skewed, "user", 2).groupBy("n_shared").count(),
        [(2, 3 * N_ROWS // 2), (3, N_ROWS // 2)],
    )


def test_frequent_itemsets_with_hot_keys(skewed):
    frequent = itemsets.mine_frequent_itemsets(itemsets.build_basket_items(skewed), 2)
    assert_rows(
        frequent.groupBy(size("items")).count(),
        [(1, 2 * N_ROWS + 1), (2, 2 * N_ROWS), (3, N_ROWS // 2)],
    )


def test_similar_and_nearest_sets_with_hot_keys(skewed):
    raters = build_member_sets(skewed, "business")
    assert_rows(
        similarity.similar_pairs(raters).groupBy("similarity").count(), [(1.0, N_ROWS)]
    )
    assert_rows(
        similarity.find_nearest_sets(raters, 2).groupBy("place").count(),
        [(1, 2 * N_ROWS + 1), (2, 2 * N_ROWS + 1)],
    )


def test_large_group_of_identical_sets_avoids_pairwise_join(spark):
    members = materialize(
        spark.range(N_ROWS).selectExpr(
            "string(id) AS id", "explode(array('a', 'b', 'c')) AS member"
        )
    )
    assert_rows(
        similarity.cluster_similar_sets(members)
        .groupBy("group_id", "group_size")
        .count(),
        [("0", N_ROWS, N_ROWS)],
    )
    assert_rows(
        similarity.find_nearest_sets(members, 1).groupBy("neighbour_id").count(),
        [("0", N_ROWS - 1), ("1", 1)],
    )


def test_spanning_edges_connect_users_with_identical_businesses(spark):
    visits = spark.range(N_ROWS).selectExpr(
        "string(id) AS user_id",
        "explode(if(id % 2 = 0, array('a', 'b', 'c'), array('a', 'd'))) AS business_id",
    )
    components = (
        connected_components(build_spanning_links(visits, 3))
        .groupBy("component", "n_vertices")
        .count()
    )
    assert_rows(components, [("0", N_ROWS // 2, N_ROWS // 2)])


def test_edges_from_two_hot_businesses_are_counted_without_enumeration(spark):
    visits = spark.range(N_ROWS).selectExpr(
        "string(id) AS user_id",
        "explode(array('hot', 'also hot', concat('x', id div 2))) AS business_id",
    )
    expected = [
        (2, N_ROWS * (N_ROWS - 1) // 2, N_ROWS, 1, N_ROWS),
        (3, N_ROWS // 2, N_ROWS, N_ROWS // 2, 2),
        (4, 0, 0, 0, 0),
    ]
    assert_rows(sweep_thresholds(visits, range(2, 5)), expected)


def test_group_size_uses_skew_join_when_counts_cannot_be_broadcast(spark, skewed):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with settings(spark, skew_join_conf):
        with_sizes = with_group_size(skewed, ["business_id"], "n")
        assert "skew=true" in get_executed_plan(
            with_sizes.agg(F.max("n"), F.max("user_id"))
        )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    df = materialize(spark.range(1000).withColumn("key", lit(0)))
    joined = salted_join(
        df, df.withColumnRenamed("id", "other"), ["key"], rows_per_salt=20
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 1000 * 1000
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "row_number(), 3, Partial" in get_executed_plan(
        top_k_per_group(skewed, ["stars"], ["user_id"], 3)
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    df = (
        spark.range(1000)
        .selectExpr("string(id) AS id", "id % 3 = 0 AS kind")
        .repartition(5)
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = add_row_numbers(df, ["id"], "idx", by=["kind"])
    groups = {
        kind: sorted(str(i) for i in range(1000) if (i % 3 == 0) == kind)
        for kind in (False, True)
    }
    assert_rows(
        numbered,
        [
            (id_, kind, idx)
            for kind, ids in groups.items()
            for idx, id_ in enumerate(ids)
        ],
    )


def test_state_ranking_prunes_unused_columns(spark):
    plan = get_executed_plan(top_states(spark, get_data_dir("sf0.001")))
    assert "ReadSchema: struct<business_id:string,stars:double>" in plan
    assert "ReadSchema: struct<business_id:string,state:string>" in plan


def materialize_to_file(df) -> Path:
    return Path(urlsplit(materialize(df).inputFiles()[0]).path)


def test_loop_retains_last_two_iterations_and_job_retains_only_result(spark):
    files = []

    def run_iterations():
        with rolling_scratch(spark) as start_iteration:
            for _ in range(4):
                start_iteration()
                files.append(materialize_to_file(spark.range(3)))
        assert [file.exists() for file in files] == [False, False, True, True]
        return spark.read.parquet(str(files[-1].parent))

    assert materialize_with_cleanup(spark, run_iterations).count() == 3
    assert not any(file.exists() for file in files)


def test_intermediate_tables_persist_in_checkpoint_dir_until_scope_exit(spark):
    unscoped_file = materialize_to_file(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialize_to_file(spark.range(3))
        assert scoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
    assert unscoped_file.exists()
    assert not scoped_file.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
