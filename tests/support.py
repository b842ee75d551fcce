"""Helpers shared by the tests."""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from freguesia.jobs import sql
from freguesia.sources.hadoop import HadoopPath

TABLES = (
    "raw_transacoes",
    "raw_clientes",
    "raw_files",
    "ingest_log",
    "canon_cidades",
    "landed_files",
    "landing_log",
)


def connect(data_dir: str, tables: Iterable[str] = TABLES) -> duckdb.DuckDBPyConnection:
    db = duckdb.connect()
    for table in tables:
        db.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    return db


def query(db: duckdb.DuckDBPyConnection, name: str) -> duckdb.DuckDBPyRelation:
    return db.sql(sql.build_statement(name))


def copy_tables(
    source: str, target: Path, **transforms: Callable[[pa.Table], pa.Table]
) -> str:
    """Copy the raw tables, applying any ``transforms`` keyed by table name."""
    target.mkdir(exist_ok=True)
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        pq.write_table(
            transforms[name](table) if name in transforms else table,
            target / f"{name}.parquet",
        )
    return str(target)


def build_table_like(table: pa.Table, rows: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(table.column_names, row)) for row in rows], table.schema
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, converting timezone-aware timestamps to naive UTC to match DuckDB."""

    def normalize_value(value):
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    return [
        tuple(map(normalize_value, row))
        for row in zip(*(column.to_pylist() for column in df.toArrow().columns))
    ]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
        return sorted(
            rows,
            key=lambda row: repr(
                [round(v, 5) if isinstance(v, float) else v for v in row]
            ),
        )

    def values_equal(a, b) -> bool:
        both_floats = isinstance(a, float) and isinstance(b, float)
        return (
            math.isclose(a, b, rel_tol=1e-10, abs_tol=1e-12) if both_floats else a == b
        )

    actual = sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected = sort_rows(expected)
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(values_equal, a, b))
    ]
    assert not mismatches, mismatches[:3]
    assert len(actual) == len(expected)


def get_max_partition_rows(df: DataFrame) -> int:
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame checkpointed, collected or written within the context."""
    plans = []

    def with_plan_capture(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args):
            plans.append(get_physical_plan(df))
            return action(df, *args)

        return wrapper

    actions = {
        name: with_plan_capture(getattr(ClassicDataFrame, name))
        for name in ("checkpoint", "collect")
    }
    with mock.patch.multiple(
        ClassicDataFrame,
        write=property(with_plan_capture(ClassicDataFrame.write.fget)),
        **actions,
    ):
        yield plans


def fail_at_commit(commit_no: int, after_commit: bool = False):
    """Inject a failure into the nth table write once its data is written, just before or after the commit."""
    commit = HadoopPath.create_text
    counter = itertools.count(1)

    def commit_or_fail(directory: HadoopPath, name: str, text: str) -> None:
        should_fail = next(counter) == commit_no
        if after_commit or not should_fail:
            commit(directory, name, text)
        if should_fail:
            raise InterruptedError("stopped by the test")

    return mock.patch.object(HadoopPath, "create_text", commit_or_fail)
