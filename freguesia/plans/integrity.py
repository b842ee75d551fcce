"""Verify the files in a landing directory against the checksums logged at ingestion."""

import hashlib
from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.operators.expand import expand_rows
from freguesia.operators.lookup import Lookup, count_by, filter_by_batch_keys
from freguesia.runtime import checkpoint
from freguesia.sources.blobs import read_blocks
from freguesia.sources.csv_files import FileSet
from freguesia.sources.deliveries import list_deliveries, unpack_archive

DAMAGED_STATUSES = ("lost", "outdated", "altered")


def restore_copies(archive: DataFrame, output_dir: str) -> DataFrame:
    """Write the latest archived copy of each path to ``output_dir`` and return the file listing.

    ``archive`` must have ``copy_id``, ``bronze_path`` and ``file_bytes`` columns.
    """
    latest_ids = archive.groupBy("bronze_path").agg(F.max("copy_id").alias("copy_id"))
    ingest_date = F.regexp_extract(
        "bronze_path", r"=([12]\d{3}-\d\d-\d\d)/", 1
    ).try_cast("date")
    files = filter_by_batch_keys(archive, latest_ids, "copy_id").select(
        F.col("copy_id").alias("file_id"),
        F.coalesce(ingest_date, F.lit(date(1970, 1, 1))).alias("ingest_date"),
        F.lit("copies").alias("dataset"),
        F.col("bronze_path").alias("file_name"),
        "file_bytes",
    )
    unpack_archive(files, output_dir)
    return list_deliveries(archive.sparkSession, output_dir, None).withColumnRenamed(
        "file_name", "bronze_path"
    )


def _compute_checksum(path: str) -> Iterator[tuple[str, int]]:
    digest, n_bytes = hashlib.sha256(), 0
    for block in read_blocks(path):
        digest.update(block)
        n_bytes += len(block)
    yield digest.hexdigest(), n_bytes


def verify_copies(copies: DataFrame, log_records: DataFrame) -> DataFrame:
    """Compare the checksums of ``copies`` with the log, joining on ``bronze_path``, and return a ``status`` per path.

    The status is 'lost' if the file is missing, 'unlogged' if it has no log record, 'intact' if it matches the
    latest record, 'outdated' if it matches an earlier one, and 'altered' otherwise. For a damaged file,
    ``restore_from`` is the first path whose content has the expected checksum. No files are modified.
    """
    files = FileSet.of(copies.select("bronze_path", "path", "n_bytes"))
    schema = "actual_sha256 string, n_bytes bigint"
    checksums = checkpoint(
        expand_rows(
            files.spread(files.files),
            _compute_checksum,
            ["path"],
            schema,
            ["bronze_path"],
        )
    )

    logged_checksums = (
        log_records.filter(F.col("is_valid") & F.col("names_a_copy"))
        .groupBy("bronze_path", "sha256")
        .agg(F.max(F.struct("ingest_ts", "line_id")).alias("logged_at"))
    )
    expected = F.col("logged_sha256")
    actual = F.col("actual_sha256")
    comparison = checkpoint(
        logged_checksums.join(checksums, "bronze_path", "full")
        .groupBy(*checksums.columns)
        .agg(
            F.max_by("sha256", "logged_at").alias("logged_sha256"),
            F.bool_or(F.col("sha256") == actual).alias("was_logged"),
        )
    )
    restore_paths = checksums.groupBy(actual.alias("logged_sha256")).agg(
        F.min("bronze_path").alias("holder")
    )
    restore_lookup = Lookup(
        count_by(comparison, "logged_sha256").join(
            restore_paths, "logged_sha256", "left"
        ),
        "logged_sha256",
    )
    status = (
        F.when(actual.isNull(), "lost")
        .when(expected.isNull(), "unlogged")
        .when(actual == expected, "intact")
        .when(F.col("was_logged"), "outdated")
        .otherwise("altered")
    )
    return restore_lookup.attach(comparison, "holder").select(
        "bronze_path",
        status.alias("status"),
        expected,
        actual,
        "n_bytes",
        F.when(status != "intact", F.col("holder")).alias("restore_from"),
    )
