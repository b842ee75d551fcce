"""Copy delivered files byte for byte to the landing zone and record their metadata."""

import hashlib
import json
import logging
from collections.abc import Collection, Iterator
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freguesia.operators.expand import expand_rows
from freguesia.runtime import checkpoint, checkpoint_with_metrics
from freguesia.sources.blobs import file_exists, read_blocks, write_file
from freguesia.sources.csv_files import FileSet, profile_files, read_splits
from freguesia.sources.csv_layout import (
    SPLIT_BYTES,
    SplitBoundaryFinder,
    get_block_size,
    write_split_ranges,
)
from freguesia.sources.deliveries import METADATA_SUFFIX
from freguesia.sources.hadoop import HadoopPath

logger = logging.getLogger(__name__)

BATCH, STREAM = "batch", "stream"


def _copy_file(
    source: str, target: str, listed_bytes: int, piece_bytes: int
) -> Iterator[tuple[str, int]]:
    """Copy a file of any size in bounded memory and yield the checksum and size of the written data.

    Split boundaries for large files are found in the same pass, so no task has to reread the whole file.
    """
    digest, block_sizes = hashlib.sha256(), []
    boundary_finder = SplitBoundaryFinder() if listed_bytes > piece_bytes else None

    def read_and_track_blocks() -> Iterator[bytes]:
        for block in read_blocks(source, get_block_size(piece_bytes)):
            digest.update(block)
            block_sizes.append(len(block))
            if boundary_finder:
                boundary_finder.feed(block)
            yield block

    write_file(target, read_and_track_blocks())
    if boundary_finder:
        write_split_ranges(target, piece_bytes, boundary_finder.ranges())
    yield digest.hexdigest(), sum(block_sizes)


def _write_record(
    bronze_path: str, record: str | None, problem: str | None
) -> Iterator[tuple[bool]]:
    """Write the metadata sidecar and yield whether the file is readable.

    No sidecar is created for an unreadable file, but an existing one is overwritten with ``problem``.
    """
    metadata_path = bronze_path + METADATA_SUFFIX
    if record or file_exists(metadata_path):
        write_file(
            metadata_path,
            [(record or json.dumps({"problem": problem})).encode(), b"\n"],
        )
    yield (record is not None,)


def _build_record(now: datetime, route: str) -> Column:
    """Build the JSON record for a profiled file. Duplicate column names use the first column's null rate."""
    names = F.col("columns.raw_name")
    unique_columns = F.filter(
        "columns", lambda c: F.array_position(names, c["raw_name"]) == c["column_no"]
    )
    profile = F.struct(
        "n_rows",
        F.array_size("columns").alias("n_cols"),
        names.alias("columns"),
        F.map_from_arrays(
            unique_columns["raw_name"], unique_columns["null_share"]
        ).alias("nulls_pct_by_col"),
    )
    timestamp = F.lit(f"{now.astimezone(UTC):%Y-%m-%dT%H:%M:%S.%fZ}")
    return F.to_json(
        F.struct(
            "dataset",
            "source_file",
            "bronze_path",
            timestamp.alias("ingest_ts"),
            F.lit(route).alias("route"),
            "encoding",
            "sha256",
            profile.alias("profile"),
        )
    )


def land(
    deliveries: DataFrame,
    landing_dir: str,
    now: datetime,
    expected_datasets: Collection[str] = (),
    route: str = BATCH,
    piece_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Copy the listed files into directories by ingest date and dataset, and return one manifest row per file.

    Every file is copied, readable or not, and a rerun overwrites the copy. Readable files get their JSON
    ``record`` as a sidecar; unreadable files have ``problem`` set. Profiling runs on the landed copy, so
    the profile and checksum describe the same bytes.
    """
    landing_uri = HadoopPath(deliveries.sparkSession, landing_dir).uri
    file_set = FileSet.of(deliveries)
    target = F.concat(
        F.lit(f"{landing_uri}/ingest_date="), "ingest_date", F.lit("/"), "relative_path"
    )
    files_to_copy = file_set.files.withColumnRenamed("path", "source_file").withColumn(
        "path", target
    )
    files_to_copy = file_set.spread(
        files_to_copy.withColumnRenamed("n_bytes", "listed_bytes")
    )
    copy_fn = partial(_copy_file, piece_bytes=piece_bytes)
    input_cols = ["source_file", "path", "listed_bytes"]
    copies = checkpoint(
        expand_rows(files_to_copy, copy_fn, input_cols, "sha256 string, n_bytes bigint")
    )

    profiled_files = (
        copies.join(
            profile_files(read_splits(replace(file_set, files=copies), piece_bytes)),
            "file_id",
        )
        .withColumnRenamed("path", "bronze_path")
        .withColumns(
            {
                "record": F.when(F.col("problem").isNull(), _build_record(now, route)),
                "n_cols": F.array_size("columns"),
                "header_names": F.array_join("columns.raw_name", "|"),
            }
        )
        .drop("columns", "relative_path", "listed_bytes")
    )
    manifest_rows = expand_rows(
        file_set.spread(profiled_files),
        _write_record,
        ["bronze_path", "record", "problem"],
        "readable boolean",
    )
    manifest, metrics = checkpoint_with_metrics(
        manifest_rows,
        n_unreadable=F.count("problem"),
        **{
            f"files of {dataset}": F.count_if(F.col("dataset") == dataset)
            for dataset in expected_datasets
        },
    )
    logger.info("Landed %d files in %s.", file_set.n_files, landing_uri)
    if metrics["n_unreadable"]:
        logger.warning(
            "%d landed files are unreadable; the manifest says why.",
            metrics["n_unreadable"],
        )
    for dataset in expected_datasets:
        if not metrics[f"files of {dataset}"]:
            logger.warning("Dataset '%s' was not delivered and is skipped.", dataset)
    return manifest


def append_to_log(manifest: DataFrame, log_dir: str) -> None:
    """Append the manifest's records to the JSON Lines ingest log. Reruns are not deduplicated."""
    manifest.filter("readable").select("record").write.mode("append").text(log_dir)
