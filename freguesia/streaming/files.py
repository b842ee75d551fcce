"""Streaming job that ingests CSV files from a drop directory into the landing zone and logs them."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from freguesia.functions.measures import sum_counts
from freguesia.plans.landing import STREAM, append_to_log, land
from freguesia.runtime import parallelism, create_small_df
from freguesia.sources import listing
from freguesia.sources.csv_layout import LATIN_1
from freguesia.sources.deliveries import parse_delivery_paths
from freguesia.sources.hadoop import HadoopPath
from freguesia.sources.tables import PartitionedTable
from freguesia.streaming.runner import MIN_REPLAY_BATCHES, StreamingTable, start
from freguesia.streaming.sinks import RunningTotalsSink

FILES_PER_BATCH = 10_000

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_TOTALS_SCHEMA = """
    ingest_date date, dataset string, n_files bigint, n_bytes bigint, n_unreadable bigint, n_latin1 bigint,
    n_rows bigint
"""


def get_manifest_table(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the manifest table, which has one row per file with its JSON ``record`` or its ``problem``."""
    return PartitionedTable(spark, f"{out_dir}/manifest", "batch_id", LongType())


def get_replay_batch_size(n_files: int, max_batch_size: int = FILES_PER_BATCH) -> int:
    """Return a batch size that splits a backlog of ``n_files`` files into several micro-batches."""
    return min(max(math.ceil(n_files / MIN_REPLAY_BATCHES), 1), max_batch_size)


def _create_listing_session(spark: SparkSession) -> SparkSession:
    """Clone the session and cap its file listing parallelism to avoid running one task per file."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism(spark)
    )
    return session


def ingest_files(
    spark: SparkSession,
    drop_dir: str,
    landing_dir: str,
    out_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    log_dir: str | None = None,
) -> StreamingTable:
    """Ingest and log each file in ``drop_dir`` once, maintaining totals per ingest date and dataset.

    Files must be added to the directory atomically, for example by a rename. Their records are appended to the
    JSON Lines log in ``log_dir``, which can be shared with batch runs. A micro-batch retried after a restart may
    write exact duplicates to the log, but the manifest records each file exactly once.
    """
    spark = _create_listing_session(spark)
    drop_path = HadoopPath(spark, drop_dir)
    drop_path.create()
    manifests = get_manifest_table(spark, out_dir)
    inventories = PartitionedTable(
        spark, f"{out_dir}/inventories", "batch_id", LongType()
    )

    def find_new_empty_files(batch_id: int) -> DataFrame:
        """Find new empty files, which trigger a batch but are omitted from its rows by Spark's file source.

        Each batch saves an inventory of all directories and empty files, so the next lists only changed directories.
        """
        root_df = create_small_df(
            spark, [(listing.FOLDER, drop_path.uri, None, None)], listing.ENTRY_SCHEMA
        )
        previous_inventory_df = (
            inventories.part(batch_id - 1).read() if batch_id else root_df
        )
        is_folder = F.col("kind") == listing.FOLDER
        folders_df = previous_inventory_df.filter(is_folder)
        known_df = previous_inventory_df.filter(~is_folder)
        entries_df = listing.walk(folders_df, folders_df.count())
        new_df = entries_df.filter(F.col("n_bytes") == 0).join(
            known_df, "path", "left_anti"
        )
        inventories.part(batch_id).replace(
            entries_df.filter(is_folder).unionByName(known_df).unionByName(new_df)
        )
        return new_df.select("path", "n_bytes")

    def prepare_batch(batch_df: DataFrame, batch_id: int) -> DataFrame:
        manifest = manifests.part(batch_id)
        if not manifest.exists():
            now = datetime.now(UTC)
            files_df = parse_delivery_paths(
                batch_df.unionByName(find_new_empty_files(batch_id)),
                drop_path.uri,
                now.date(),
            )
            manifest.replace(land(files_df, landing_dir, now, route=STREAM))
        append_to_log(manifest.read(), log_dir or f"{out_dir}/ingest_log")
        return (
            manifest.read()
            .groupBy("ingest_date", "dataset")
            .agg(
                F.count("*").alias("n_files"),
                F.sum("n_bytes").alias("n_bytes"),
                F.count("problem").alias("n_unreadable"),
                F.count_if(F.col("encoding") == LATIN_1).alias("n_latin1"),
                sum_counts("n_rows").alias("n_rows"),
            )
        )

    # Select only paths and sizes, so the source never opens the files and its file size limit does not apply.
    stream_df = (
        spark.readStream.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .load(drop_path.uri)
        .filter(F.col("length") > 0)
        .select("path", F.col("length").alias("n_bytes"))
    )
    sink = RunningTotalsSink(spark, f"{out_dir}/table", ["ingest_date", "dataset"])
    query = start(
        stream_df, sink, f"{out_dir}/progress", prepare=prepare_batch, every=every
    )
    return StreamingTable(
        [query],
        lambda: (
            sink.read() if sink.has(0) else create_small_df(spark, [], _TOTALS_SCHEMA)
        ),
    )
