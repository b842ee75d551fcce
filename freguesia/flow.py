"""End-to-end pipeline from raw CSV files to the validated segment cube, run as one application.

Each step reads the previous step's output and overwrites its own atomically. The pipeline is
therefore idempotent: it can be interrupted at any point and rerun from the start or from any step.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from freguesia.config import FlowConfig
from freguesia.operators.lookup import Lookup, count_by
from freguesia.operators.matching import Dictionary
from freguesia.plans import (
    checks,
    cities,
    customers,
    gold,
    ingest_log,
    integrity,
    landing,
    publishing,
    transactions,
    validation,
)
from freguesia.plans.validation import CUSTOMERS, TRANSACTIONS, Dataset, ValidatedDay
from freguesia.runtime import checkpoint, run_concurrently, create_small_df
from freguesia.sources import deliveries
from freguesia.sources.dictionaries import read_dictionary_lines
from freguesia.sources.hadoop import HadoopPath
from freguesia.sources.tables import PartitionedTable, Table
from freguesia.streaming.files import FILES_PER_BATCH, ingest_files
from freguesia.streaming.runner import StreamingTable

logger = logging.getLogger(__name__)

STEPS = ("ingest", "validate", "load", "score", "check")


def _cast_timestamps_to_dates(df: DataFrame) -> DataFrame:
    timestamp_cols = [name for name, dtype in df.dtypes if dtype == "timestamp_ntz"]
    return df.withColumns({name: F.col(name).cast("date") for name in timestamp_cols})


class Flow:
    """Builds the landing, validated, silver and gold layers for one configuration."""

    def __init__(self, spark: SparkSession, config: FlowConfig):
        self.spark, self.config = spark, config
        self.manifest = Table(spark, f"{config.catalog_dir}/manifest")
        self.customers = Table(
            spark, f"{config.silver_dir}/{publishing.SILVER_CUSTOMERS}"
        )
        self.transactions = Table(
            spark, f"{config.silver_dir}/{publishing.SILVER_TRANSACTIONS}"
        )
        self.cube = Table(spark, f"{config.gold_dir}/{checks.RFV_CUBE}")
        self.pivot = Table(spark, f"{config.gold_dir}/{checks.VOLUME_PIVOT}")
        self.daily_cubes = PartitionedTable(
            spark, f"{config.gold_dir}/daily_cubes", "ingest_date", DateType()
        )

    def run(
        self,
        steps: Sequence[str] = STEPS,
        run_id: str | None = None,
        since: date = date.min,
    ) -> None:
        """Run the steps in order. Rerunning with the same ``run_id`` skips completed steps."""
        if unknown_steps := set(steps) - set(STEPS):
            raise ValueError(
                f"Unknown steps {sorted(unknown_steps)}; the steps are {STEPS}."
            )
        marker_dir = (
            HadoopPath(self.spark, f"{self.config.catalog_dir}/runs/{run_id}")
            if run_id
            else None
        )
        for step in sorted(steps, key=STEPS.index):
            if marker_dir and marker_dir.exists(step):
                logger.info("Step '%s' of run %s has finished before.", step, run_id)
                continue
            if step == "ingest":
                self.ingest(since=since)
            else:
                getattr(self, step)()
            if marker_dir:
                marker_dir.create_text(step, datetime.now(UTC).isoformat())

    def ingest(self, now: datetime | None = None, since: date = date.min) -> DataFrame:
        """Copy raw files to the landing zone, log them and return the manifest, including unreadable files.

        Raw directories dated before ``since`` are skipped, so that a nightly run need not reingest the history.
        """
        now = now or datetime.now(UTC)
        patterns = self.config.files
        files_df = deliveries.list_deliveries(
            self.spark, self.config.raw_dir, now.date(), patterns, since
        )
        expected_datasets = patterns or (CUSTOMERS.name, TRANSACTIONS.name)
        manifest_df = landing.land(
            files_df, self.config.bronze_landing, now, expected_datasets
        )
        landing.append_to_log(manifest_df, self.config.log_dir)
        return self.manifest.replace(manifest_df.drop("record"))

    def watch(
        self,
        trigger_interval: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
        drop_dir: str | None = None,
    ) -> StreamingTable:
        """Ingest files as they arrive in ``drop_dir`` (default: the raw directory), logging them as batch runs do."""
        paths = (
            drop_dir or self.config.raw_dir,
            self.config.bronze_landing,
            f"{self.config.catalog_dir}/watch",
        )
        return ingest_files(
            self.spark, *paths, files_per_batch, trigger_interval, self.config.log_dir
        )

    def logged_records(self) -> DataFrame:
        """Return the parsed ingest log records."""
        return checkpoint(
            ingest_log.parse_lines(
                ingest_log.read_lines(self.spark, self.config.log_dir)
            )
        )

    def validate(self) -> None:
        """Clean the latest landing partition of both datasets and cast their columns."""
        run_concurrently(
            self.spark,
            *(partial(self.validate_dataset, d) for d in (CUSTOMERS, TRANSACTIONS)),
        )

    def validate_dataset(self, dataset: Dataset) -> ValidatedDay:
        """Validate a dataset's latest landing partition, report rejected files and write the rows as CSV."""
        partition = self._newest_layer(dataset)
        partition.parse_landed(self.config.bronze_landing)
        run_concurrently(
            self.spark,
            lambda: partition.csv("validated").replace(partition.rows_with_extras()),
            lambda: publishing.report_set_aside(
                partition.csv("rejected_files"),
                validation.rejected_files(partition.parsed.read()),
                f"Rejected {dataset.name} files",
            ),
        )
        return partition

    def load(self) -> None:
        """Standardise cities and products, write the final files and overwrite both silver tables."""
        run_concurrently(self.spark, self._load_customers, self._load_transactions)

    def score(self) -> None:
        """Rebuild the RFV cube and the volume pivot from the silver tables."""
        product_breakdown = gold.Breakdown.of(
            gold.aggregate_product_measures(
                transactions.purchases(self.transactions.read())
            )
        )
        config = self.config
        publishing.build_gold(
            config.gold_dir,
            self.customers.read(),
            product_breakdown,
            config.rules,
            config.products,
        )

    def check(self) -> DataFrame:
        """Run the data quality checks on the stored tables and save the results."""
        gold_tables = {
            checks.RFV_CUBE: self.cube.read(),
            checks.VOLUME_PIVOT: self.pivot.read(),
        }
        transaction_counts = count_by(self.transactions.read(), "id_pessoa")
        silver_inputs = checks.GoldInputs(
            self.customers.read(), transaction_counts, self.config.products
        )
        return publishing.check_gold(self.config.gold_dir, gold_tables, silver_inputs)

    def audit(self) -> list[DataFrame]:
        """Report drift between logged runs, missed runs, and landed files that are modified or missing."""
        log_df = self.logged_records()
        landed_df = deliveries.list_deliveries(
            self.spark, self.config.bronze_landing, today=None
        )
        integrity_df = integrity.verify_copies(
            landed_df.withColumn("bronze_path", F.col("path")), log_df
        )
        findings = {
            "drift_alerts": ingest_log.drift_alerts(log_df),
            "missed_runs": ingest_log.missed_runs(
                log_df, self.config.delivery_every_days
            ),
            "damaged_copies": integrity_df.filter(
                F.col("status").isin(*integrity.DAMAGED_STATUSES)
            ),
        }
        return [
            publishing.report(
                Table(self.spark, f"{self.config.catalog_dir}/{name}"), df, name
            )
            for name, df in findings.items()
        ]

    def create_views(self) -> None:
        """Register the current version of each silver and gold table as a temp view of the same name."""
        for table in (self.customers, self.transactions, self.cube, self.pivot):
            if table.exists():
                table.read().createOrReplaceTempView(table.path.rpartition("/")[2])

    def backfill(self, days: Sequence[date] | None = None) -> DataFrame:
        """Build one cube per ingest date, using only that date's files and scoring as of that date.

        By default only missing partitions are built, so an interrupted backfill resumes. If ``days`` is
        given, only those partitions are rebuilt. Returns the cubes for all dates.
        """
        if days is None:
            landed_dates = deliveries.list_date_partitions(
                self.spark, self.config.bronze_landing
            )
            days = [
                day for day in landed_dates if not self.daily_cubes.part(day).exists()
            ]
        city_dictionary = self._city_dictionary()
        run_concurrently(
            self.spark,
            *(partial(self._build_day, day, city_dictionary) for day in days),
        )
        if not self.daily_cubes.started_parts():
            return create_small_df(
                self.spark, [], f"{gold.CUBE_SCHEMA}, ingest_date date"
            )
        return self.daily_cubes.read()

    def _build_day(self, ingest_date: date, city_dictionary: Dictionary | None) -> None:
        def parse_dataset(dataset: Dataset) -> DataFrame:
            partition = self._layer(dataset, ingest_date)
            partition.parse_landed(self.config.bronze_landing)
            return _cast_timestamps_to_dates(partition.rows())

        def build_silver_customers() -> DataFrame:
            customers_df = parse_dataset(CUSTOMERS)
            return customers.silver(
                customers_df,
                cities.city_mapping(
                    customers_df, city_dictionary, self.config.threshold
                ),
            )

        def build_breakdown() -> gold.Breakdown:
            purchases_df = transactions.purchases(parse_dataset(TRANSACTIONS))
            return gold.build_product_breakdown(
                purchases_df, self._product_mapping(purchases_df)
            )

        rules = replace(self.config.rules, as_of=ingest_date)
        cube_df = gold.rfv_cube(
            *run_concurrently(self.spark, build_silver_customers, build_breakdown),
            rules,
        )
        self.daily_cubes.part(ingest_date).replace(cube_df)

    def _layer(self, dataset: Dataset, ingest_date: date) -> ValidatedDay:
        return ValidatedDay(
            self.spark, self.config.bronze_validated, dataset, ingest_date
        )

    def _newest_layer(self, dataset: Dataset) -> ValidatedDay:
        latest_date = deliveries.get_latest_partition_date(
            self.spark, self.config.bronze_landing, dataset.name
        )
        return self._layer(dataset, latest_date)

    def _city_dictionary(self) -> Dictionary | None:
        path = self.config.city_dictionary
        return (
            Dictionary.from_lines(read_dictionary_lines(self.spark, path))
            if path
            else None
        )

    def _product_mapping(self, transactions_df: DataFrame) -> Lookup:
        return transactions.build_product_mapping(
            transactions_df, self.config.products, self.config.threshold
        )

    def _load_customers(self) -> None:
        partition = self._newest_layer(CUSTOMERS)
        threshold = self.config.threshold
        customers_df = _cast_timestamps_to_dates(partition.rows())
        mapping = cities.city_mapping(customers_df, self._city_dictionary(), threshold)
        run_concurrently(
            self.spark,
            lambda: publishing.export_final_customers(
                partition.csv, partition.rows_with_extras(), mapping, threshold
            ),
            lambda: publishing.load_silver_customers(
                self.config.silver_dir, customers_df, mapping
            ),
        )

    def _load_transactions(self) -> None:
        partition = self._newest_layer(TRANSACTIONS)
        transactions_df = _cast_timestamps_to_dates(partition.rows())
        mapping = self._product_mapping(transactions_df)
        silver_df = transactions.with_product(transactions_df, mapping).select(
            *transactions.SILVER_COLUMNS
        )
        run_concurrently(
            self.spark,
            lambda: publishing.export_final_transactions(
                partition.csv, partition.rows_with_extras(), mapping
            ),
            lambda: self.transactions.replace(silver_df),
        )
