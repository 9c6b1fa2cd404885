"""Helpers for materializing intermediate results that survive executor loss and running Spark actions concurrently."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# Spark's minimum file split size, and the smallest task size at which a load still benefits from parallelism.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 2**18

# Directories owned by the innermost scratch scope: its root first, followed by its checkpoint directories.
_current_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. A local session without one gets its own until it exits."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the current scratch scope, or under the checkpoint directory if there is none."""
    parent = (
        scope[0]
        if (scope := _current_scope.get())
        else f"{get_checkpoint_dir(spark)}/tillhouse"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's scratch tables to a new directory, and delete it and the block's checkpoints on exit.

    Use this for jobs that persist all output to the warehouse, so nothing reads the scratch tables afterwards.
    """
    cleanup_dirs = [new_scratch_path(spark, "scope")]
    token = _current_scope.set(cleanup_dirs)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, cleanup_dirs):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def checkpoint_dataframe(df: DataFrame, outlives_scope: bool = False) -> DataFrame:
    """Materialize ``df`` and truncate its lineage. Best for results with few columns that are read back in full."""
    get_checkpoint_dir(df.sparkSession)
    result = df.checkpoint()
    if (scope := _current_scope.get()) and not outlives_scope:
        scope.append(
            result._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
        )
    return result


def stage_to_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a scratch Parquet table and read it back.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics
    for broadcast join decisions.
    """
    spark = df.sparkSession
    staging_path = new_scratch_path(spark, "stage")
    df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(staging_path)


def build_sum_aggregates(metrics: Mapping[str, Column]) -> list[Column]:
    """Return a sum expression for each metric, aliased to its name and defaulting to 0."""
    return [
        F.coalesce(F.sum(expr), F.lit(0)).alias(name) for name, expr in metrics.items()
    ]


def stage_with_sums(
    df: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Return ``stage_to_parquet(df)`` and each metric's sum, collected during the write to avoid an extra pass.

    The metrics are observed in the write's final stage, where Spark counts each task once even if it is retried.
    """
    observation = Observation()
    staged_df = stage_to_parquet(
        df.observe(observation, *build_sum_aggregates(metrics))
    )
    return staged_df, observation.get


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``df`` is within the broadcast join threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for Spark to split across cores, ahead of expensive processing.

    Larger inputs are returned unchanged, without a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_bytes(df)
    num_partitions = min(parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > max(1, 2 * size_bytes // _MIN_SPLIT_BYTES)
        else df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
