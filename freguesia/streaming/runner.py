"""Helpers for starting streaming queries that write to sinks and for replaying a table as a stream."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from freguesia.runtime import parallelism, session_defaults
from freguesia.sources.hadoop import HadoopPath
from freguesia.sources.tables import Table
from freguesia.streaming.sinks import Sink

MIN_REPLAY_BATCHES = 3

# Per-buyer and per-transaction state outgrows the JVM heap, so use the RocksDB state store unless
# the session is configured otherwise.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Limit off-heap memory: each state partition on an executor has its own write buffer, which large batches fill.
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}


@dataclass(frozen=True)
class StreamingTable:
    """An output table and the streaming queries that update it."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def wait(self) -> DataFrame:
        """Block until all queries terminate, then return the table's contents."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()


def start(
    stream_df: DataFrame,
    sink: Sink,
    checkpoint_dir: str,
    *,
    prepare: Callable[[DataFrame, int], DataFrame] = lambda batch_df, _: batch_df,
    stateful: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that writes ``prepare(batch_df, batch_id)`` to the sink for each micro-batch.

    If ``every`` sets a trigger interval (such as '1 minute'), the query runs until stopped; otherwise it processes
    the available data and terminates. Restarting with the same ``checkpoint_dir`` resumes from the checkpoint.
    A ``stateful`` stream runs in update mode, so each batch contains only the aggregate rows that changed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not sink.has(batch_id):
            sink.take(batch_id, prepare(batch_df, batch_id))
        elif stateful:
            # The sink already has this batch, but Spark commits its state only if it is evaluated.
            batch_df.write.format("noop").mode("append").save()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.outputMode(
        "update" if stateful else "append"
    ).foreachBatch(process_batch)
    # A query copies the session config at startup, so these settings are only needed until then.
    with session_defaults(stream_df.sparkSession, _STATE_STORE_CONFIG):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )


def read_parquet_stream(
    spark: SparkSession,
    source_dir: str,
    schema: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def replay(
    spark: SparkSession,
    table_path: str,
    schema: str,
    staging_dir: str,
    rows_per_batch: int | None = None,
) -> DataFrame:
    """Stream all rows of a Parquet table, unchanged, over several micro-batches.

    Each batch has a fixed overhead: it processes every state partition, each of which reports to the driver, and
    scans the tables it is joined to. Larger tables therefore use larger batches rather than more of them, unless
    ``rows_per_batch`` sets an approximate maximum batch size.

    Batches consist of whole files. A directory is therefore streamed in place, and later runs pick up any new
    files. A single-file table is split into several files under ``staging_dir``. The split happens only once,
    so a restarted query sees the same files.
    """
    df = spark.read.schema(schema).parquet(table_path)
    n_rows = df.count()
    n_batches = max(
        math.ceil(n_rows / rows_per_batch) if rows_per_batch else 0, MIN_REPLAY_BATCHES
    )
    if HadoopPath(spark, table_path).is_file():
        staging_table = Table(spark, staging_dir)
        if not staging_table.exists():
            rows_per_file = n_rows // (n_batches * parallelism(spark)) + 1
            staging_table.replace(
                df, rows_per_file=rows_per_file, notes={"n_rows": n_rows}
            )
        elif staging_table.notes()["n_rows"] != n_rows:
            raise ValueError(
                f"{table_path} has changed since its replay began. Only a folder may grow."
            )
        table_path = staging_table.current().path
        df = staging_table.read()
    return read_parquet_stream(
        spark, table_path, schema, math.ceil(len(df.inputFiles()) / n_batches)
    )
