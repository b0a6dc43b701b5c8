"""Materialize intermediate results on shared storage so that they survive executor loss.

Results are written to a per-application scratch directory under ``spark.checkpoint.dir``, which is
deleted when the application ends.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from patronlens import filesystem

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_app_scratch_dirs: dict[str, str] = {}
# Per-session stack of shuffle cleanup settings, with one saved on entry to each active freeing_shuffles block.
_saved_settings: dict[SparkSession, list[str]] = {}
_settings_lock = threading.Lock()
_scope_scratch_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark_context.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
    )


def _get_app_scratch_dir(spark: SparkSession) -> str:
    parent_dir = get_shared_dir(spark)
    if parent_dir not in _app_scratch_dirs:
        _app_scratch_dirs[parent_dir] = filesystem.make_temporary_folder(
            spark, parent_dir
        )
    return _app_scratch_dirs[parent_dir]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, valid until the application or the :func:`scratch_scope` ends."""
    return f"{_scope_scratch_dir.get() or _get_app_scratch_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate results on exit. Intended for long-running loops and streams."""
    temp_dir = filesystem.TemporaryFolder(spark, _get_app_scratch_dir(spark))
    token = _scope_scratch_dir.set(temp_dir.path)
    try:
        yield
    finally:
        _scope_scratch_dir.reset(token)
        temp_dir.remove()


@contextmanager
def rolling_scratch(spark: SparkSession) -> Iterator[Callable[[], None]]:
    """Rotate scratch directories for a loop in which each iteration reads only the previous iteration's output.

    Call the yielded function at the start of each iteration to delete the intermediate results of all but the
    previous one. The results of the last two iterations remain available after the block exits.
    """
    parent_dir = _scope_scratch_dir.get() or _get_app_scratch_dir(spark)
    iteration_dirs = []

    def start_iteration() -> None:
        if len(iteration_dirs) > 1:
            iteration_dirs.pop(0).remove()
        iteration_dirs.append(filesystem.TemporaryFolder(spark, parent_dir))
        _scope_scratch_dir.set(iteration_dirs[-1].path)

    token = _scope_scratch_dir.set(parent_dir)
    try:
        yield start_iteration
    finally:
        _scope_scratch_dir.reset(token)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete each query's shuffle files on completion rather than at garbage collection.

    Blocks may overlap, including across threads. The session's original setting is restored when the last one exits.
    """
    with _settings_lock:
        _saved_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        )
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _settings_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _saved_settings[spark].pop())
            if not _saved_settings[spark]:
                del _saved_settings[spark]


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path`` (a scratch path by default) and read them back.

    This truncates the lineage and gives the query planner the table's actual size instead of an estimate.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "stage")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame that ``build_fn`` returns, then delete any intermediate results it wrote."""
    path = new_scratch_path(spark, "stage")
    with scratch_scope(spark):
        return materialize(build_fn(), path)


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize ``rows`` and compute one small aggregate ``metric`` in the same pass (0 if null or empty)."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("value")))
    return materialized_df, observation.get["value"] or 0


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    return materialize_with_metric(rows, count("*"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_keys(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Hash-partition ``rows`` across all shuffle partitions, ahead of a step with a high per-row cost.

    Adaptive query execution coalesces partitions by input size, so it would otherwise run such a step in too few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def repartition_by_blocks(rows: DataFrame, n_blocks: int, *keys: str) -> DataFrame:
    """Hash-partition ``rows`` so that each task gets only a few of the ``n_blocks`` blocks, at any input size."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(2 * min(n_cores, n_blocks), n_blocks // 2, 2), *keys)


def run_in_parallel(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int = 4
) -> list[Any]:
    """Run independent steps concurrently, so that one step's short stages use the cores another leaves idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
