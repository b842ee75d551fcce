"""Versioned tables with atomic overwrites.

Each write goes to a new ``version=N`` directory and becomes visible only once its commit marker exists, so a
failed or interrupted job leaves the previous version current. Versions from earlier runs are never deleted
here; :meth:`Table.superseded` lists those a retention job can remove. Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from freguesia.sources.hadoop import HadoopPath

_COMMIT_MARKER = "_COMMIT.json"
_FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    },
}


class TableVersion(NamedTuple):
    """A committed version of a table."""

    path: str
    schema: StructType
    notes: dict[str, Any]


class Table:
    """A versioned Parquet or CSV table stored in its own directory."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self._folder = HadoopPath(spark, path)
        self.path = self._folder.uri
        self._format = file_format
        self._options = _FORMAT_OPTIONS[file_format]
        self._written: list[str] = []

    def _version_numbers(self) -> list[int]:
        return sorted(map(int, self._folder.partition_values("version")))

    def _current_number(self) -> int | None:
        versions_desc = reversed(self._version_numbers())
        return next(
            (
                n
                for n in versions_desc
                if self._folder.exists(f"version={n}/{_COMMIT_MARKER}")
            ),
            None,
        )

    def current(self) -> TableVersion | None:
        """Return the latest committed version, or None if nothing has been committed."""
        version_number = self._current_number()
        if version_number is None:
            return None
        marker = json.loads(
            self._folder.read_text(f"version={version_number}/{_COMMIT_MARKER}")
        )
        schema = StructType.fromJson(marker["schema"])
        return TableVersion(
            f"{self.path}/version={version_number}", schema, marker["notes"]
        )

    def exists(self) -> bool:
        return self._current_number() is not None

    def notes(self) -> dict[str, Any]:
        """Return the current version's commit metadata, such as the loads it contains."""
        version = self.current()
        return version.notes if version else {}

    def superseded(self) -> list[str]:
        """Return the paths of all versions older than the current one, committed or not."""
        current_version = self._current_number() or 0
        return [
            f"{self.path}/version={n}"
            for n in self._version_numbers()
            if n < current_version
        ]

    def discard_own_superseded(self) -> None:
        """Delete the superseded versions written by this instance."""
        for path in set(self._written).intersection(self.superseded()):
            HadoopPath(self.spark, path).remove()

    def _scan(self, path: str, schema: StructType) -> DataFrame:
        reader = (
            self.spark.read.format(self._format).options(**self._options).schema(schema)
        )
        df = reader.load(path)
        return df if df.columns == schema.names else df.select(schema.names)

    def read(self) -> DataFrame:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"No table has been published in {self.path}.")
        return self._scan(version.path, version.schema)

    def replace(
        self,
        df: DataFrame,
        *,
        partition_by: Sequence[str] = (),
        rows_per_file: int | None = None,
        notes: Mapping[str, Any] | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Commit ``df`` as a new table version and return the data read back from storage.

        ``verify`` is called on the written data before the commit and can raise to abort it.
        """
        version_dir = f"version={max(self._version_numbers(), default=0) + 1}"
        path = f"{self.path}/{version_dir}"
        options = self._options | (
            {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
        )
        df.write.format(self._format).options(**options).partitionBy(
            *partition_by
        ).save(path)
        self._written.append(path)
        written_df = self._scan(path, df.schema)
        if verify:
            verify(written_df)
        marker = {"schema": df.schema.jsonValue(), "notes": dict(notes or {})}
        self._folder.create_text(f"{version_dir}/{_COMMIT_MARKER}", json.dumps(marker))
        return written_df


class PartitionedTable:
    """A Parquet table whose partitions (loads, days, batches) are committed independently."""

    def __init__(
        self, spark: SparkSession, path: str, column: str, column_type: DataType
    ):
        self.spark = spark
        self._folder = HadoopPath(spark, path)
        self.path = self._folder.uri
        self.column = column
        self._column_type = column_type

    def part(self, value: object) -> Table:
        return Table(self.spark, f"{self.path}/{self.column}={value}")

    def started_parts(self) -> list[str]:
        """Return the values of all partitions that have a directory, committed or not."""
        return self._folder.partition_values(self.column)

    def read(self, values: Sequence[object] | None = None) -> DataFrame:
        """Read the committed partitions, optionally limited to ``values``, with the partition column last."""
        candidates = self.started_parts() if values is None else values
        versions = [
            version for value in candidates if (version := self.part(value).current())
        ]
        if not versions:
            raise FileNotFoundError(f"No part has been published in {self.path}.")
        schema = versions[-1].schema.add(self.column, self._column_type)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(version.path for version in versions)).select(
            schema.names
        )
