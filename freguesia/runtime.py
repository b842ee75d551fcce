"""Helpers for reliable checkpointing, repartitioning and running Spark actions concurrently."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 4
SORTED_ROWS_PER_TASK = 500_000


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="freguesia-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``df`` and evaluate whole-table aggregates in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        df.observe(observation, *(m.alias(name) for name, m in metrics.items()))
    )
    return checkpointed, observation.get


def checkpoint_as_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet, for large results that benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def parallelism(spark: SparkSession) -> int:
    """Return the number of tasks needed to use all available cores, with a minimum of 2."""
    return max(spark.sparkContext.defaultParallelism, 2)


def estimate_task_count(spark: SparkSession, work: float, per_task: float) -> int:
    """Estimate the task count for a workload that is expensive relative to its size in bytes."""
    return max(math.ceil(work / per_task), parallelism(spark))


def repartition_by_row_count(df: DataFrame, rows_per_task: float) -> DataFrame:
    """Checkpoint ``df`` and repartition it based on its row count, for rows that are costly to process."""
    checkpointed, metrics = checkpoint_with_metrics(df, n_rows=F.count("*"))
    return checkpointed.repartition(
        estimate_task_count(df.sparkSession, metrics["n_rows"], rows_per_task)
    )


def spread_keys(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition ``df`` by ``keys`` into enough partitions to process ``n_rows`` rows in memory.

    Spark sizes partitions by compressed bytes, ignoring the row copies held by later sorts and aggregations.
    """
    return df.repartition(
        estimate_task_count(df.sparkSession, n_rows, SORTED_ROWS_PER_TASK), *keys
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], columns: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using ``columns`` as the DDL schema."""
    schema = StructType.fromDDL(columns)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
