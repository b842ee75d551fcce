"""DataFrame helpers shared by the operators."""

import math
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from freguesia.runtime import parallelism, new_scratch_path
from freguesia.sources.hadoop import HadoopPath

# Above this limit, each task processes more groups sequentially.
_MAX_TASKS = 100_000
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class StagingTable:
    """An intermediate result written to a new directory in shared storage, so it survives executor loss.

    Once ``rows`` has been written, Spark can clean up the upstream shuffle files.
    """

    def __init__(self, df: DataFrame):
        spark = df.sparkSession
        self._path = new_scratch_path(spark, "stage")
        previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP)
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(self._path, compression="zstd")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP, previous_cleanup)
        self.rows = spark.read.schema(df.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the staging directory. Call this only when ``rows`` will not be read again."""
        HadoopPath(self.rows.sparkSession, self._path).remove()


def materialise(df: DataFrame) -> DataFrame:
    return StagingTable(df).rows


def with_group_aggregates(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Add per-key aggregates to every row. Unlike a window, a join lets Spark split a skewed key across tasks."""
    return df.join(materialise(df.groupBy(key).agg(*aggregates)), key)


def with_derived(
    df: DataFrame, value: Column, derive: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate an expensive ``value`` once and add or replace the columns derived from it."""
    temp_column = f"_{uuid.uuid4().hex}"
    return (
        df.withColumn(temp_column, value)
        .withColumns(dict(derive(F.col(temp_column))))
        .drop(temp_column)
    )


def where_derived(
    df: DataFrame, value: Column, condition: Callable[[Column], Column]
) -> DataFrame:
    """Evaluate an expensive ``value`` once and keep the rows where it satisfies ``condition``."""
    temp_column = f"_{uuid.uuid4().hex}"
    return (
        df.withColumn(temp_column, value)
        .filter(condition(F.col(temp_column)))
        .drop(temp_column)
    )


def count_partitions(total_size: int | None, partition_size: int) -> int:
    """Return the number of partitions of ``partition_size`` needed to hold ``total_size`` (at least one)."""
    return max(1, math.ceil((total_size or 0) / partition_size))


def hash_partition_id(n_partitions: int | Column, *keys: str | Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(n_partitions))


def repartition_and_group(df: DataFrame, n_groups: int, *keys: str) -> GroupedData:
    """Group by ``keys``, sizing the task count for ``n_groups`` compute-heavy groups regardless of data size."""
    n_tasks = max(
        min(n_groups, 2 * parallelism(df.sparkSession)), min(n_groups // 2, _MAX_TASKS)
    )
    return df.repartition(n_tasks, *keys).groupBy(*keys)


def deterministic_sample(
    df: DataFrame, max_rows: int, *keys: str | Column
) -> tuple[DataFrame, int]:
    """Sample about ``max_rows`` rows by the hash of ``keys``, or all rows if there are fewer.

    Return the sample and its expected size.
    """
    n_rows = df.count()
    return df.filter(
        hash_partition_id(max(n_rows, 1), F.lit("sample"), *keys) < max_rows
    ), min(n_rows, max_rows)
