"""Change data feed of inserted and deleted rows, derived from successive full exports with no primary key.

The file name identifies the source. Each accepted file is diffed, as a multiset of typed rows, against the source's
previous accepted file. A rejected or missing file therefore deletes no rows, while an empty file deletes all of them.
"""

import itertools
from collections.abc import Iterable
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from freguesia.operators.lookup import Lookup, count_by
from freguesia.plans.publishing import report_set_aside
from freguesia.plans.validation import Dataset, parse, rejected_files
from freguesia.runtime import checkpoint, run_concurrently
from freguesia.sources.csv_files import FileSet, read_splits
from freguesia.sources.deliveries import list_deliveries
from freguesia.sources.tables import PartitionedTable

_FILE_COLUMNS = ("file_id", "previous_file_id", "file_name")


class ChangeFeed:
    """Stores a dataset's changes, parsed files and rejected files, each partitioned by ingest date."""

    def __init__(self, spark: SparkSession, path: str, dataset: Dataset):
        self.spark, self.dataset = spark, dataset
        self.parsed, self.rejected, self.changes = (
            PartitionedTable(spark, f"{path}/{name}", "ingest_date", DateType())
            for name in ("parsed", "rejected_files", "changes")
        )

    def catch_up(self, landing_dir: str, reprocess_from: date = date.max) -> None:
        """Write the changes for ingest dates that are new or whose file names or sizes changed since the last run.

        Each partition depends on earlier ones, so all later partitions are rewritten too. Pass ``reprocess_from``
        if a file was replaced by one of the same size.
        """
        files = checkpoint(
            list_deliveries(self.spark, landing_dir, None, {self.dataset.name: "*"})
        )
        listings = (
            files.dropna()
            .groupBy("ingest_date")
            .agg(F.bit_xor(F.xxhash64("file_id", "n_bytes")))
        )
        # An empty feed is written as a single empty partition so that it still has a schema.
        metadata = {
            day: {"listing": digest}
            for day, digest in sorted(listings.collect()) or [(date(1970, 1, 1), 0)]
        }

        def is_up_to_date(day: date) -> bool:
            return (
                day < reprocess_from and self.changes.part(day).notes() == metadata[day]
            )

        # Chain the hashes so that a change invalidates later partitions, even if the run is interrupted.
        for previous, current in itertools.pairwise(metadata.values()):
            current["listing"] ^= previous["listing"]
        stale_days = list(itertools.dropwhile(is_up_to_date, metadata))
        run_concurrently(
            self.spark, *(partial(self._parse, files, day) for day in stale_days)
        )
        if stale_days:
            chain = self._chain(files)
            run_concurrently(
                self.spark,
                *(
                    partial(self._compare, chain, day, metadata[day])
                    for day in stale_days
                ),
            )

    def read(self) -> DataFrame:
        return self.changes.read().select(
            *_FILE_COLUMNS, "ingest_date", *self.dataset.columns, "n_change"
        )

    def _parse(self, files: DataFrame, day: date) -> None:
        splits = read_splits(
            FileSet.of(files.filter(F.col("ingest_date") == F.lit(day)))
        )
        parsed = self.parsed.part(day).replace(
            parse(splits, self.dataset).drop("extras")
        )
        report_set_aside(
            self.rejected.part(day), rejected_files(parsed), f"Rejected files of {day}"
        )

    def _chain(self, files: DataFrame) -> DataFrame:
        """Return the accepted files, each with the id, ingest date and size of its predecessor."""
        source_window = Window.partitionBy("file_name").orderBy(
            "ingest_date", "file_id"
        )
        accepted = files.join(self.rejected.read(), "file_id", "left_anti")
        lagged = {
            f"previous_{name}": F.lag(name).over(source_window)
            for name in ("file_id", "ingest_date", "n_bytes")
        }
        return checkpoint(accepted.withColumns(lagged))

    def _counts(self, days: Iterable[date]) -> DataFrame:
        records = self.parsed.read(list(days)).filter(F.col("extra_names").isNull())
        return count_by(
            records, F.col("file_id").alias("in_file"), *self.dataset.columns
        )

    def _compare(self, chain: DataFrame, day: date, metadata: dict) -> None:
        pairs = chain.filter(F.col("ingest_date") == F.lit(day))
        previous_days = {
            row[0]
            for row in pairs.select("previous_ingest_date")
            .dropna()
            .distinct()
            .collect()
        }

        def signed_counts(days: Iterable[date], prefix: str, sign: int) -> DataFrame:
            # File size is a proxy for the row count, which Lookup uses to tell large files from small ones.
            key_and_size = F.col(f"{prefix}file_id").alias("in_file"), F.col(
                f"{prefix}n_bytes"
            ).alias("n_rows")
            lookup = Lookup(
                pairs.select(*key_and_size, *_FILE_COLUMNS).dropna(subset="in_file"),
                "in_file",
            )
            rows = lookup.attach(self._counts(days), *_FILE_COLUMNS).filter(
                F.col("file_id").isNotNull()
            )
            return rows.withColumn("n_change", sign * F.col("n_rows"))

        sides = [
            signed_counts([day], "", 1),
            *([signed_counts(previous_days, "previous_", -1)] if previous_days else []),
        ]
        changes = (
            reduce(DataFrame.unionByName, sides)
            .groupBy(*_FILE_COLUMNS, *self.dataset.columns)
            .agg(F.sum("n_change").alias("n_change"))
            .filter(F.col("n_change") != 0)
        )
        self.changes.part(day).replace(changes, notes=metadata)
