"""Table sinks that write micro-batches with exactly-once semantics.

After a restart, Spark retries the unfinished batch with the same id. Each sink commits a batch's output under
that id, so it can detect batches it has already written. Batch ids are sequential from 0, so writing a batch
never requires listing the earlier ones, regardless of how long the stream has run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from freguesia.operators.lookup import BATCH_BROADCAST_BYTES, filter_by_batch_keys
from freguesia.sources.tables import PartitionedTable

_BATCH_ID_COLUMN = "batch_id"


class Sink:
    """Base class for sinks that commit one table partition per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._batches = PartitionedTable(spark, path, _BATCH_ID_COLUMN, LongType())

    def has(self, batch_id: int) -> bool:
        return self._batches.part(batch_id).exists()

    def take(self, batch_id: int, df: DataFrame) -> None:
        self._batches.part(batch_id).replace(df)

    def _last_batch(self) -> int:
        last_started_id = max(map(int, self._batches.started_parts()), default=0)
        return last_started_id if self.has(last_started_id) else last_started_id - 1


class AppendSink(Sink):
    """A sink that appends each batch's rows to the table."""

    def read(self) -> DataFrame:
        return self._batches.read().drop(_BATCH_ID_COLUMN)


class KeyedRows(Sink):
    """A merge-on-read sink that upserts each batch's rows by key.

    A batch writes only its own rows, and reads return the latest row per key. Every ``compact_every`` batches
    the table is compacted into a full snapshot, so a read never scans more than that many partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, compact_every: int = 16
    ):
        super().__init__(spark, path)
        self._key = key
        self._compact_every = compact_every

    def _live_batches(self, last_batch_id: int) -> list[int]:
        """Return the batch ids from ``last_batch_id`` back to the most recent full snapshot, inclusive."""
        live_batch_ids = []
        for batch_id in range(last_batch_id, -1, -1):
            live_batch_ids.append(batch_id)
            if self._batches.part(batch_id).notes()["whole_table"]:
                break
        return live_batch_ids

    def _newest(self, df: DataFrame) -> DataFrame:
        values = F.struct(
            *(name for name in df.columns if name not in (self._key, _BATCH_ID_COLUMN))
        )
        return (
            df.groupBy(self._key)
            .agg(F.max_by(values, _BATCH_ID_COLUMN).alias("row"))
            .select(self._key, "row.*")
        )

    def take(self, batch_id: int, df: DataFrame) -> None:
        live_batch_ids = self._live_batches(batch_id - 1)
        should_compact = len(live_batch_ids) >= self._compact_every
        if should_compact:
            existing_df = self._batches.read(live_batch_ids)
            df = self._newest(
                df.withColumn(_BATCH_ID_COLUMN, F.lit(batch_id)).unionByName(
                    existing_df
                )
            )
        self._batches.part(batch_id).replace(
            df, notes={"whole_table": should_compact or not live_batch_ids}
        )

    def take_whole(self, batch_id: int, df: DataFrame) -> None:
        """Commit ``df`` as a full snapshot of the table. Its keys must be unique."""
        self._batches.part(batch_id).replace(
            df, notes={"whole_table": True, "unique_keys": True}
        )

    def n_rows_before(self, batch_id: int) -> int:
        """Count the existing rows a batch has to scan, including superseded ones. Requires ``batch_id > 0``."""
        return self._batches.read(self._live_batches(batch_id - 1)).count()

    def _after(self, batch_id: int, keys: DataFrame | None = None) -> DataFrame:
        df = self._batches.read(self._live_batches(batch_id))
        if keys is not None:
            df = filter_by_batch_keys(df, keys, self._key, BATCH_BROADCAST_BYTES)
        return (
            df.drop(_BATCH_ID_COLUMN)
            if self._batches.part(batch_id).notes().get("unique_keys")
            else self._newest(df)
        )

    def before(self, batch_id: int, keys: DataFrame | None = None) -> DataFrame:
        """Read the table as of the previous batch, optionally filtered to ``keys``. Requires ``batch_id > 0``."""
        return self._after(batch_id - 1, keys)

    def read(self) -> DataFrame:
        return self._after(self._last_batch())


class RunningTotalsSink(Sink):
    """A sink that adds each batch to a small table of running totals per key, such as one row per day."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self._keys = keys

    def take(self, batch_id: int, df: DataFrame) -> None:
        if batch_id > 0:
            sum_exprs = [
                F.sum(c).cast(dtype).alias(c)
                for c, dtype in df.dtypes
                if c not in self._keys
            ]
            df = (
                df.unionByName(self._batches.part(batch_id - 1).read())
                .groupBy(*self._keys)
                .agg(*sum_exprs)
            )
        super().take(batch_id, df)

    def read(self) -> DataFrame:
        return self._batches.part(self._last_batch()).read()
