"""Incrementally load new deliveries into stored tables without reprocessing history."""

import json
from bisect import bisect_right
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from freguesia.functions.measures import month_start, sum_money
from freguesia.functions.rfv import DEFAULT_RULES, RfvRules
from freguesia.operators.lookup import count_by
from freguesia.plans import gold, transactions
from freguesia.plans.gold import PER_PRODUCT
from freguesia.plans.transactions import LATE_AFTER_DAYS, delivery_delay_days
from freguesia.sources.tables import PartitionedTable, Table


class DeliveryChangedError(ValueError):
    """An already processed delivery day has changed in a way that cannot be applied to the stored table."""


def _count_rows_by_delivery(ledger: DataFrame) -> dict[str, int]:
    """Count rows per delivery day, reading only ``ingest_date``. One row per day is small enough to collect."""
    return dict(sorted(count_by(ledger, F.col("ingest_date").cast("string")).collect()))


def _filter_delivery_days(ledger: DataFrame, days: Iterable[str]) -> DataFrame:
    return ledger.filter(
        F.col("ingest_date").isin([F.lit(day).cast("date") for day in days])
    )


def _find_changed_days(
    processed_counts: Mapping[str, int], ledger_counts: Mapping[str, int]
) -> list[str]:
    """Return the processed days whose row count has changed, ignoring days absent from the ledger."""
    return [
        day
        for day, n_rows in processed_counts.items()
        if ledger_counts.get(day, n_rows) != n_rows
    ]


class MonthlyLedger:
    """Silver transactions stored in parts, each covering a set of delivery days and partitioned by transaction month.

    New days are appended as a new part, so late-arriving rows are added to past months without rewriting
    existing data. Reading one month scans that month's partition in each part.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._parts = PartitionedTable(spark, path, "part_no", IntegerType())

    def _store(
        self,
        part_no: int,
        ledger: DataFrame,
        load_no: int,
        row_counts: Mapping[str, int],
    ) -> None:
        silver_rows = transactions.silver(
            _filter_delivery_days(ledger, row_counts)
        ).withColumns(
            {
                "load_no": F.lit(load_no),
                "transaction_month": month_start("data_transacao"),
            }
        )
        # Rebalance to get reasonably sized files for each month and to split skewed months.
        rebalanced = silver_rows.hint("rebalance", "transaction_month")
        metadata = {"load_no": load_no, "deliveries": row_counts}
        self._parts.part(part_no).replace(
            rebalanced, partition_by=["transaction_month"], notes=metadata
        )

    def catch_up(self, ledger: DataFrame, load_starts: Sequence[date]) -> None:
        """Append the unprocessed delivery days, writing one new part per load.

        ``load_starts`` holds the first delivery day of every load after the first. If a stored day has
        gained rows, its part is rewritten, so no row is missed or duplicated. A change that would lose
        stored rows raises :class:`DeliveryChangedError`.
        """
        ledger_counts = _count_rows_by_delivery(ledger)
        part_no = 0
        pending_counts = dict(ledger_counts)
        while metadata := self._parts.part(part_no).notes():
            stored_counts = metadata["deliveries"]
            if changed_days := _find_changed_days(stored_counts, ledger_counts):
                if any(
                    ledger_counts.get(day, 0) < n_rows
                    for day, n_rows in stored_counts.items()
                ):
                    raise DeliveryChangedError(
                        f"{changed_days} changed, but the ledger lacks rows of their stored part."
                    )
                self._store(
                    part_no,
                    ledger,
                    metadata["load_no"],
                    {day: ledger_counts[day] for day in stored_counts},
                )
            pending_counts = {
                day: n_rows
                for day, n_rows in pending_counts.items()
                if day not in stored_counts
            }
            part_no += 1

        start_days = sorted(map(str, load_starts))
        for load_index, days in groupby(
            pending_counts, lambda day: bisect_right(start_days, day)
        ):
            self._store(
                part_no,
                ledger,
                load_index + 1,
                {day: pending_counts[day] for day in days},
            )
            part_no += 1
        if not part_no:
            self._store(part_no, ledger, 1, {})

    def read(self) -> DataFrame:
        return self._parts.read().drop("part_no")

    def lateness(self) -> DataFrame:
        """Return the row count, net amount, late row count and maximum delay per load and month."""
        return (
            self.read()
            .groupBy("load_no", "transaction_month")
            .agg(
                F.count("*").alias("n_rows"),
                sum_money("valor_transacao").alias("net_amount"),
                F.count_if(delivery_delay_days() > LATE_AFTER_DAYS).alias("n_late"),
                F.max(delivery_delay_days()).alias("max_delay_days"),
            )
        )


def _extract_measures(stored_scores: DataFrame) -> DataFrame:
    column_mapping = {
        PER_PRODUCT.frequency: "n_purchases",
        PER_PRODUCT.value: "purchase_value",
    }
    return stored_scores.withColumnsRenamed(column_mapping)


def _merged(stored_scores: DataFrame, new_measures: DataFrame) -> DataFrame:
    old_measures = _extract_measures(stored_scores).select(
        *new_measures.columns, F.lit(False).alias("is_new")
    )
    action = F.when(F.bool_and("is_new"), "inserted").when(
        F.bool_or("is_new"), "updated"
    )
    return (
        old_measures.unionByName(new_measures.withColumn("is_new", F.lit(True)))
        .groupBy("id_pessoa", "produto")
        .agg(
            *(agg_fn(name).alias(name) for name, agg_fn in gold.MEASURES.items()),
            action.otherwise("unchanged").alias("merge_action"),
        )
    )


def _score_measures(measures: DataFrame, rules: RfvRules) -> DataFrame:
    return gold.score(measures, PER_PRODUCT, rules).select(
        "id_pessoa",
        "produto",
        "last_date",
        PER_PRODUCT.frequency,
        PER_PRODUCT.value,
        PER_PRODUCT.rfv_score,
        PER_PRODUCT.segment,
        "merge_action",
    )


def merge_deliveries(
    table: Table, ledger: DataFrame, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Upsert the ledger's new delivery days into the customer-product score table and return its rows.

    Merged days and their row counts are committed with the scores, so the merge is idempotent and days may
    arrive out of order. Ledger rows have no key, so rows added to an already merged day cannot be identified;
    this raises :class:`DeliveryChangedError`. Changing ``rules`` rescores the stored measures.
    ``merge_action`` records how the last merge of new days affected each row.
    """
    ledger_counts = _count_rows_by_delivery(ledger)
    metadata = table.notes()
    merged_counts = metadata["deliveries"] if metadata else {}
    if changed_days := _find_changed_days(merged_counts, ledger_counts):
        raise DeliveryChangedError(
            f"The deliveries of {changed_days} changed after they were merged into {table.path}. "
            "Deliver the added rows under a new day, or build the scores in a new folder."
        )
    new_metadata = {
        "deliveries": merged_counts | ledger_counts,
        "rules": json.dumps(asdict(rules), default=str),
    }
    if metadata == new_metadata:
        return table.read()

    new_days = ledger_counts.keys() - merged_counts.keys()
    if metadata and not new_days:
        measures = _extract_measures(table.read())
    else:
        measures = gold.aggregate_product_measures(
            transactions.extract_purchases(
                _filter_delivery_days(ledger, new_days), with_products=True
            )
        )
        measures = (
            _merged(table.read(), measures)
            if metadata
            else measures.withColumn("merge_action", F.lit("unchanged"))
        )
    return table.replace(_score_measures(measures, rules), notes=new_metadata)
