"""Jobs that replay the stored deliveries through the streaming jobs and return the resulting table.

For a live feed, call the functions in :mod:`freguesia.streaming` with your own streaming DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from freguesia.functions.rfv import DEFAULT_RULES, RfvRules
from freguesia.jobs.inputs import ARCHIVE, LEDGER, REGISTER, Inputs, Outputs
from freguesia.runtime import checkpoint_as_parquet
from freguesia.sources.deliveries import unpack_archive
from freguesia.streaming import files, ledger, register
from freguesia.streaming.runner import replay


def _replay_ledger(
    spark: SparkSession, data_dir: str, folder: str, batch_rows: int | None
) -> DataFrame:
    return replay(
        spark,
        Inputs(spark, data_dir).path(LEDGER),
        ledger.SCHEMA,
        f"{folder}/replay",
        batch_rows,
    )


def _read_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return checkpoint_as_parquet(
        Inputs(spark, data_dir).customers().select("id_pessoa")
    )


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_files: int = files.FILES_PER_BATCH,
) -> DataFrame:
    """Ingest and log files as they arrive in a drop folder, with running totals per delivery.

    Returns one row per ingest date and dataset. Unreadable files are counted and do not fail the stream.
    """
    folder = Outputs(spark, out_dir).path("file_ingest")
    archive_df = Inputs(spark, data_dir).read(ARCHIVE)
    files_per_batch = files.get_replay_batch_size(
        unpack_archive(archive_df, f"{folder}/drop"), batch_files
    )
    return files.ingest_files(
        spark, f"{folder}/drop", f"{folder}/landing", folder, files_per_batch
    ).wait()


def stream_silver_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Append transactions to a silver table as they arrive, flagging those without a matching customer.

    The output matches the batch load, with an additional ``is_orphan`` column.
    """
    folder = Outputs(spark, out_dir).path("live_transactions")
    raw_df = _replay_ledger(spark, data_dir, folder, batch_rows)
    return ledger.silver_transactions(
        raw_df, _read_customer_ids(spark, data_dir), folder
    ).wait()


def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Upsert the latest record for each customer from snapshot rows that may arrive out of order.

    An id whose latest rows conflict is flagged ``in_conflict`` and has null values. Null ids are quarantined.
    """
    inputs = Inputs(spark, data_dir)
    folder = Outputs(spark, out_dir).path("live_customers")
    raw_df = replay(
        spark, inputs.path(REGISTER), register.SCHEMA, f"{folder}/replay", batch_rows
    )
    return register.stream_current_customers(
        raw_df, inputs.city_dictionary, folder
    ).wait()


def stream_rfv_segments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RfvRules = DEFAULT_RULES,
    batch_rows: int | None = None,
) -> DataFrame:
    """Update each buyer's RFV scores and segment as transactions arrive.

    Returns one row per id with a purchase, registered or not. Late-arriving rows are never dropped.
    """
    folder = Outputs(spark, out_dir).path("live_segments")
    return ledger.rfv_segments(
        _replay_ledger(spark, data_dir, folder, batch_rows), folder, rules
    ).wait()


def stream_daily_product_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Aggregate daily sales per product, recording rows more than a week late as corrections.

    Returns one row per transaction date and product group, with separate totals for on-time and late rows.
    """
    folder = Outputs(spark, out_dir).path("live_daily_sales")
    return ledger.daily_product_sales(
        _replay_ledger(spark, data_dir, folder, batch_rows), folder
    ).wait()


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Deduplicate transactions within and across deliveries.

    Rows are compared as cleaned strings, so two separate sales with identical values also count as duplicates.
    """
    folder = Outputs(spark, out_dir).path("live_unique_transactions")
    return ledger.deduplicate_transactions(
        _replay_ledger(spark, data_dir, folder, batch_rows), folder
    ).wait()


def stream_activity_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Sessionize each buyer's purchases to track churn and reactivation as they happen.

    Returns one row per buyer and session. A gap of over 60 days ends a session; a late purchase may merge two.
    """
    folder = Outputs(spark, out_dir).path("live_spells")
    return ledger.stream_activity_sessions(
        _replay_ledger(spark, data_dir, folder, batch_rows), folder
    ).wait()


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batch_rows: int | None = None,
) -> DataFrame:
    """Maintain counts of nulls, refunds, future dates and orphan records per ingest date.

    The counts may overlap. Empty rows are counted separately and excluded from all other counts.
    """
    folder = Outputs(spark, out_dir).path("live_quality")
    raw_df = _replay_ledger(spark, data_dir, folder, batch_rows)
    return ledger.quality_monitor(
        raw_df, _read_customer_ids(spark, data_dir), folder
    ).wait()
