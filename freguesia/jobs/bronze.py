"""Jobs that ingest, validate and audit source files and monitor the ingest log."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.config import FlowConfig
from freguesia.flow import Flow
from freguesia.jobs.inputs import (
    ARCHIVE,
    CITY_DICTIONARY,
    INGEST_LOG,
    LANDED_FILES,
    LANDING_LOG,
    Inputs,
    Outputs,
)
from freguesia.operators.lookup import filter_by_batch_keys
from freguesia.plans import file_audits, ingest_log, integrity, segments
from freguesia.plans.change_feed import ChangeFeed
from freguesia.plans.customers import get_latest_snapshot_date, newest_snapshot
from freguesia.plans.publishing import report_set_aside
from freguesia.plans.validation import CUSTOMERS, TRANSACTIONS, Dataset
from freguesia.runtime import run_concurrently, new_scratch_path, checkpoint_as_parquet
from freguesia.sources.deliveries import unpack_archive
from freguesia.streaming.files import get_replay_batch_size


def _build_pipeline(inputs: Inputs, out_dir: str | None) -> Flow:
    root_dir = Outputs(inputs.spark, out_dir).folder
    return Flow(
        inputs.spark,
        FlowConfig.under(root_dir, city_dictionary=inputs.path(CITY_DICTIONARY)),
    )


def _validate_latest(
    inputs: Inputs, dataset: Dataset, out_dir: str | None
) -> DataFrame:
    pipeline = _build_pipeline(inputs, out_dir)
    archive_df = inputs.read(ARCHIVE).filter(F.col("dataset") == dataset.name)
    unpack_archive(newest_snapshot(archive_df), pipeline.config.bronze_landing)
    return pipeline.validate_dataset(dataset).rows()


def _parse_ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_as_parquet(
        ingest_log.parse_lines(Inputs(spark, data_dir).read(INGEST_LOG)).drop(
            "names_a_copy"
        )
    )


def bronze_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy every source file unchanged to the landing zone and log its checksum, encoding and profile.

    The archive is unpacked to a raw directory and ingested from there. Returns one row per file. Unreadable
    files are also landed, but have no encoding, counts or header and are not logged.
    """
    inputs = Inputs(spark, data_dir)
    pipeline = _build_pipeline(inputs, out_dir)
    unpack_archive(inputs.read(ARCHIVE), pipeline.config.raw_dir)
    return pipeline.ingest().select(
        "file_id",
        "ingest_date",
        "dataset",
        "file_name",
        "sha256",
        "readable",
        "encoding",
        "n_rows",
        "n_cols",
        "header_names",
        "bronze_path",
    )


def bronze_validate_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and cast the latest landed customer files, rejecting those that fail validation.

    Returns one row per record in the accepted files; duplicate IDs are kept. The rows, including any extra
    columns, and the rejected files are also written as CSV under the ingest date.
    """
    return _validate_latest(Inputs(spark, data_dir), CUSTOMERS, out_dir)


def bronze_validate_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and cast the latest landed transaction files, rejecting those that fail validation.

    Returns one row per record in the accepted files, preserving times of day and leading zeros in store codes.
    The rows, including any extra columns, and the rejected files are also written as CSV under the ingest date.
    """
    return _validate_latest(Inputs(spark, data_dir), TRANSACTIONS, out_dir)


def raw_to_gold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline on the source files and return the stored, validated cube.

    The cube uses only the latest delivery of each dataset. See :class:`freguesia.flow.Pipeline`.
    """
    inputs = Inputs(spark, data_dir)
    pipeline = _build_pipeline(inputs, out_dir)
    unpack_archive(inputs.read(ARCHIVE), pipeline.config.raw_dir)
    pipeline.run()
    return pipeline.cube.read()


def snapshot_backfill(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill a point-in-time cube for every ingest date and summarise its segments.

    Returns one row per date and overall segment. Existing cubes are not rebuilt.
    """
    inputs = Inputs(spark, data_dir)
    pipeline = _build_pipeline(inputs, out_dir)
    unpack_archive(inputs.read(ARCHIVE), pipeline.config.bronze_landing)
    return segments.build_daily_summary(pipeline.backfill())


def header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's normalised column names and any collisions between them.

    Returns one row per header field of each readable file. Files with a collision are rejected at validation.
    """
    return file_audits.audit_headers(Inputs(spark, data_dir).read(ARCHIVE))


def file_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in every column of every file, before any cleaning.

    Returns one row per column of each readable file. A field counts as missing if it is absent, empty or a
    missing-value marker.
    """
    return file_audits.profile_nulls(Inputs(spark, data_dir).read(ARCHIVE))


def file_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect files that were re-sent unchanged and duplicates delivered under different names.

    Returns one row per file, marked as new, changed or unchanged relative to the previous file with the same
    name. ``copy_of`` identifies a byte-identical file from the same day.
    """
    return file_audits.detect_content_changes(Inputs(spark, data_dir).read(ARCHIVE))


def ingest_log_read(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the ingest log into a typed table, flagging malformed lines and superseded runs.

    Returns one row per non-blank line; ``is_current`` marks each file's last run per UTC day. Malformed lines
    are quarantined with their raw text.
    """
    parsed_df = _parse_ingest_log(spark, data_dir)
    Outputs(spark, out_dir).table("broken_log_lines").replace(
        ingest_log.get_malformed_lines(parsed_df)
    )
    return ingest_log.mark_current(parsed_df).select(
        "line_id",
        "is_valid",
        "dataset",
        "source_file",
        "ingest_ts",
        "encoding",
        "sha256",
        "n_rows",
        "n_cols",
        "is_current",
    )


def ingest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate alerts for drift in a file's volume, schema, encoding or nulls, and for unchanged content.

    Returns one row per current log line and alert, comparing each run with the same file's previous run.
    """
    return ingest_log.drift_alerts(_parse_ingest_log(spark, data_dir))


def ingest_gaps(
    spark: SparkSession, data_dir: str, every_days: int = ingest_log.RUN_INTERVAL_DAYS
) -> DataFrame:
    """Detect missed scheduled deliveries and files that are no longer being delivered.

    Returns one row per file and gap, with the runs before and after it and the number of missed runs.
    """
    return ingest_log.missed_runs(_parse_ingest_log(spark, data_dir), every_days)


def ingest_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest earlier dates in batch and the latest by streaming, then build a catalog from their shared log.

    Returns one row per readable file, with its ingestion route and the changes since the source's previous
    delivery. Files are deduplicated by ingest date, dataset and name, keeping the highest ``file_id``.
    """
    inputs = Inputs(spark, data_dir)
    pipeline = _build_pipeline(inputs, out_dir)
    archive_df = inputs.read(ARCHIVE)
    latest_ids_df = archive_df.groupBy("ingest_date", "dataset", "file_name").agg(
        F.max("file_id").alias("file_id")
    )
    deduplicated_df = filter_by_batch_keys(archive_df, latest_ids_df, "file_id")
    is_latest = F.col("ingest_date") == F.lit(get_latest_snapshot_date(archive_df))
    drop_dir = f"{pipeline.config.catalog_dir}/drop"

    unpack_archive(deduplicated_df.filter(~is_latest), pipeline.config.raw_dir)
    pipeline.ingest()
    n_stream_files = unpack_archive(deduplicated_df.filter(is_latest), drop_dir)
    pipeline.watch(
        files_per_batch=get_replay_batch_size(n_stream_files), drop_dir=drop_dir
    ).wait()
    return ingest_log.catalog(pipeline.logged_records(), pipeline.config.bronze_landing)


def landing_integrity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recompute the checksums of landed files and report those modified or lost since they were logged.

    Returns one row per path with a log entry or a file, including where an intact copy can be restored from.
    The archived files are unpacked to a landing directory and read from there. Findings and malformed log
    lines are saved.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    landed_df, log_df = run_concurrently(
        spark,
        lambda: integrity.restore_copies(
            inputs.read(LANDED_FILES), new_scratch_path(spark, "landing")
        ),
        lambda: checkpoint_as_parquet(ingest_log.parse_lines(inputs.read(LANDING_LOG))),
    )
    report_set_aside(
        outputs.table("broken_log_lines"),
        ingest_log.get_malformed_lines(log_df),
        "Broken log lines",
    )
    return outputs.table("landing_findings").replace(
        integrity.verify_copies(landed_df, log_df)
    )


def transaction_change_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    redo_from: date = date.max,
) -> DataFrame:
    """Diff each branch's successive full transaction exports into a change feed of inserts and deletes.

    Returns one row per accepted file and transaction whose occurrence count differs from the branch's previous
    file, with the difference in ``n_change``. A stored date is reprocessed only if its file names or sizes
    changed, or if it is on or after ``redo_from``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    config = FlowConfig.under(outputs.folder)
    unpack_archive(
        inputs.read(ARCHIVE).filter(F.col("dataset") == TRANSACTIONS.name),
        config.bronze_landing,
    )
    feed = ChangeFeed(spark, outputs.path("transaction_changes"), TRANSACTIONS)
    feed.catch_up(config.bronze_landing, redo_from)
    return feed.read()
