"""Audits of archived deliveries: headers, null values, and re-sent or duplicate files.

An archive is a table of ``file_id``, ``ingest_date``, ``dataset``, ``file_name`` and ``file_bytes``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freguesia.functions.text import upper_snake
from freguesia.operators.lookup import Lookup
from freguesia.runtime import checkpoint
from freguesia.sources.csv_files import (
    split_archived_files,
    profile_files,
    get_readable_headers,
)


def profile_nulls(archive: DataFrame) -> DataFrame:
    """Compute the null rate of each column in each readable file, before any cleaning."""
    return (
        profile_files(split_archived_files(archive))
        .select("file_id", "n_rows", F.inline("columns"))
        .select("file_id", "column_no", "raw_name", "n_rows", "n_null", "null_share")
    )


def audit_headers(archive: DataFrame) -> DataFrame:
    """List each readable file's header fields with their normalised names, flagging name collisions."""
    name_window = Window.partitionBy("file_id", "normalized_name")
    return (
        get_readable_headers(split_archived_files(archive))
        .select("file_id", F.posexplode("header").alias("position", "raw_name"))
        .select("file_id", (F.col("position") + 1).alias("column_no"), "raw_name")
        .withColumn("normalized_name", upper_snake(F.col("raw_name")))
        .withColumn("collides", F.count("*").over(name_window) > 1)
    )


def compute_checksums(archive: DataFrame) -> DataFrame:
    """Replace each file's bytes with its size and SHA-256 checksum."""
    return archive.withColumns(
        {
            "n_bytes": F.octet_length("file_bytes").cast("bigint"),
            "sha256": F.sha2("file_bytes", 256),
        }
    ).drop("file_bytes")


def detect_content_changes(archive: DataFrame) -> DataFrame:
    """Compare each file with the previous delivery of the same name, and flag duplicates within an ingest date.

    File contents are read once; only checksums are shuffled.
    """
    files = checkpoint(compute_checksums(archive))
    delivery_key = ["dataset", "file_name", "ingest_date"]
    previous_file = F.lag("file").over(
        Window.partitionBy("dataset", "file_name").orderBy("ingest_date")
    )
    previous_deliveries = (
        files.groupBy(*delivery_key)
        .agg(F.max(F.struct("file_id", "sha256")).alias("file"))
        .select(*delivery_key, previous_file.alias("previous"))
    )
    content_key = ["ingest_date", "dataset", "sha256"]
    originals = files.groupBy(*content_key).agg(
        F.min("file_id").alias("original"), F.count("*").alias("n_rows")
    )
    status = (
        F.when(F.col("previous").isNull(), "new")
        .when(F.col("previous.sha256") == F.col("sha256"), "unchanged")
        .otherwise("changed")
    )
    return (
        Lookup(originals, *content_key)
        .attach(files, "original")
        .join(previous_deliveries, delivery_key)
        .select(
            "file_id",
            "n_bytes",
            F.col("previous.file_id").alias("previous_file_id"),
            status.alias("status"),
            F.nullif("original", "file_id").alias("copy_of"),
        )
    )
