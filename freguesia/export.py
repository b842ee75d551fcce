"""Export a pipeline's landed files as input tables for the standalone jobs."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from freguesia.config import FlowConfig
from freguesia.jobs.inputs import CITY_DICTIONARY, INGEST_LOG, LEDGER, REGISTER, Inputs
from freguesia.plans import ingest_log
from freguesia.plans.validation import CUSTOMERS, TRANSACTIONS, Dataset, ValidatedDay
from freguesia.runtime import run_concurrently, new_scratch_path
from freguesia.sources import deliveries
from freguesia.sources.dictionaries import read_dictionary_lines
from freguesia.sources.hadoop import HadoopPath


def _with_raw_types(dataset: Dataset) -> Dataset:
    """Coerce only the id. Dates and numbers remain strings so that invalid values can be audited."""
    fields = [
        f if f.name == "id_pessoa" else f._replace(coercion=None)
        for f in dataset.fields
    ]
    return replace(dataset, fields=fields)


def export_tables(spark: SparkSession, config: FlowConfig, out_dir: str) -> None:
    """Write the customer register, transaction ledger, ingest log and city dictionary to a new directory.

    Every delivery is a full snapshot, so the register gets one partition per ingest date, while
    the ledger contains only the latest transactions snapshot.
    """
    if HadoopPath(spark, out_dir).exists():
        raise FileExistsError(f"{out_dir} exists already; export into a new folder.")
    landing_dir = config.bronze_landing
    tables = Inputs(spark, out_dir)

    def write_partition(dataset: Dataset, table_name: str, ingest_date: date) -> None:
        partition = ValidatedDay(
            spark,
            new_scratch_path(spark, "export"),
            _with_raw_types(dataset),
            ingest_date,
        )
        partition.parse_landed(landing_dir)
        partition.rows().select(dataset.columns).write.parquet(
            f"{tables.path(table_name)}/ingest_date={ingest_date}"
        )

    snapshot_dates = deliveries.list_date_partitions(spark, landing_dir, CUSTOMERS.name)
    run_concurrently(
        spark,
        partial(
            write_partition,
            TRANSACTIONS,
            LEDGER,
            deliveries.get_latest_partition_date(spark, landing_dir, TRANSACTIONS.name),
        ),
        *(
            partial(write_partition, CUSTOMERS, REGISTER, ingest_date)
            for ingest_date in snapshot_dates
        ),
    )
    if HadoopPath(spark, config.log_dir).exists():
        ingest_log.read_lines(spark, config.log_dir).write.parquet(
            tables.path(INGEST_LOG)
        )
    if config.city_dictionary:
        read_dictionary_lines(spark, config.city_dictionary).write.parquet(
            tables.path(CITY_DICTIONARY)
        )
