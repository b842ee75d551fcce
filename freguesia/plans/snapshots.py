"""Loading and change tracking for dated customer snapshots."""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freguesia.operators.keys import count_key_violations
from freguesia.plans import customers
from freguesia.plans.customers import ATTRIBUTES
from freguesia.runtime import run_concurrently, create_small_df
from freguesia.sources.tables import Table

logger = logging.getLogger(__name__)

_VALIDATION_REPORT_SCHEMA = """
    ingest_date date, n_rows bigint, n_null_ids bigint, n_repeated_ids bigint, accepted boolean,
    live_ingest_date date, live_rows bigint
"""


def validate_and_load_snapshots(table: Table, raw_customers: DataFrame) -> DataFrame:
    """Load snapshots oldest first, enforcing the primary key, and return one report row per snapshot.

    A snapshot with null or duplicate ids, even in identical rows, is rejected and leaves the table unchanged.
    A rerun never overwrites the table with an older snapshot.
    """
    violations_df = count_key_violations(
        customers.clean_customers(raw_customers), "id_pessoa", ["ingest_date"]
    )
    snapshot_dates, violation_rows = run_concurrently(
        table.spark,
        lambda: customers.list_snapshot_dates(raw_customers),
        violations_df.collect,
    )
    counts_by_day = {day: counts for day, *counts in violation_rows}
    loaded_counts = table.notes().get("rows_by_day", {})
    report = []
    for day in snapshot_dates:
        n_rows, n_null, n_duplicates = counts_by_day.get(day, (0, 0, 0))
        accepted = n_null == n_duplicates == 0
        if not accepted:
            logger.warning(
                "Snapshot %s refused: %d null and %d repeated ids.",
                day,
                n_null,
                n_duplicates,
            )
        elif str(day) > max(loaded_counts, default=""):
            loaded_counts[str(day)] = n_rows
            typed_df = customers.cast_customers(
                customers.get_snapshot(raw_customers, day)
            )
            table.replace(typed_df, notes={"rows_by_day": loaded_counts})
        live_date = max(
            (d for d in map(date.fromisoformat, loaded_counts) if d <= day),
            default=None,
        )
        report.append(
            (
                day,
                n_rows,
                n_null,
                n_duplicates,
                accepted,
                live_date,
                loaded_counts.get(str(live_date), 0),
            )
        )
    return create_small_df(table.spark, report, _VALIDATION_REPORT_SCHEMA)


def merge_snapshot(
    table: Table, valid_df: DataFrame, snapshot_date: date | None
) -> DataFrame:
    """Upsert one snapshot's valid rows into ``table``, retaining customers absent from the snapshot.

    Each id keeps the values from its latest snapshot, so merges are idempotent and order-independent.
    """
    df = valid_df.select(
        "id_pessoa",
        *ATTRIBUTES,
        F.col("ingest_date").alias("first_seen"),
        F.col("ingest_date").alias("last_seen"),
    )
    if table.exists():
        df = (
            df.unionByName(table.read().drop("in_latest"))
            .groupBy("id_pessoa")
            .agg(
                F.min("first_seen").alias("first_seen"),
                F.max(F.struct("last_seen", *ATTRIBUTES)).alias("newest"),
            )
            .select("id_pessoa", "first_seen", "newest.*")
            .select(df.columns)
        )
    merged_dates = sorted(
        {
            *table.notes().get("snapshots", []),
            *([str(snapshot_date)] if snapshot_date else []),
        }
    )
    in_latest = F.col("last_seen") == F.lit(max(merged_dates, default=None)).cast(
        "date"
    )
    return table.replace(
        df.withColumn("in_latest", in_latest), notes={"snapshots": merged_dates}
    )


def merge_new_snapshots(
    table: Table, quarantine: Table, raw_customers: DataFrame
) -> DataFrame:
    """Incrementally merge new snapshots into ``table`` and append their invalid rows to ``quarantine``.

    Both tables track processed snapshots in their metadata, so a later or restarted run skips them.
    """
    snapshot_dates = customers.list_snapshot_dates(raw_customers) or [None]

    def get_pending_dates(target: Table) -> list[date | None]:
        processed_dates = target.notes().get("snapshots", [])
        return [day for day in snapshot_dates if str(day) not in processed_dates]

    def merge_pending() -> None:
        for day in get_pending_dates(table):
            typed_df = customers.cast_customers(
                customers.get_snapshot(raw_customers, day)
            )
            merge_snapshot(table, customers.deduplicate_snapshot(typed_df), day)

    def update_quarantine() -> None:
        if pending_dates := get_pending_dates(quarantine):
            typed_df = customers.cast_customers(
                raw_customers.filter(F.col("ingest_date").isin(pending_dates))
            )
            quarantined_df = customers.quarantined(typed_df)
            if quarantine.exists():
                quarantined_df = quarantined_df.unionByName(quarantine.read())
            processed_dates = [
                *quarantine.notes().get("snapshots", []),
                *map(str, pending_dates),
            ]
            quarantine.replace(quarantined_df, notes={"snapshots": processed_dates})

    run_concurrently(table.spark, merge_pending, update_quarantine)
    return table.read()


def build_version_history(
    valid_df: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per id and run of consecutive snapshots with unchanged attributes.

    ``snapshot_dates`` must list every snapshot in order. A version ends if its id is missing or quarantined in one.
    The calendar has one row per snapshot, and each id's window partition has at most that many.
    """
    calendar = create_small_df(
        valid_df.sparkSession,
        zip(snapshot_dates, [*snapshot_dates[1:], None]),
        "ingest_date date, next_date date",
    )
    customer_window = Window.partitionBy("id_pessoa").orderBy("ingest_date")
    attributes = F.struct(*ATTRIBUTES)
    is_consecutive = (
        F.lag("next_date").over(customer_window).eqNullSafe(F.col("ingest_date"))
    )
    is_unchanged = F.lag(attributes).over(customer_window).eqNullSafe(attributes)
    return (
        valid_df.join(F.broadcast(calendar), "ingest_date")
        .withColumn("starts_version", ~(is_consecutive & is_unchanged))
        .withColumn(
            "version_no", F.count_if("starts_version").over(customer_window).cast("int")
        )
        .groupBy("id_pessoa", "version_no", *ATTRIBUTES)
        .agg(
            F.min("ingest_date").alias("valid_from"),
            F.max_by("next_date", "ingest_date").alias("valid_to"),
        )
    )


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return customers who were added, were removed, or changed city or tier between two silver snapshots.

    Cities are compared after standardisation, so spelling variations do not count as changes.
    """

    def pack_attributes(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "id_pessoa", F.struct("cidade_padronizada", "nivel_cliente").alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        pack_attributes(old_df, "old")
        .join(pack_attributes(new_df, "new"), "id_pessoa", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "id_pessoa",
            change_type.alias("change_type"),
            old["cidade_padronizada"].alias("old_cidade"),
            new["cidade_padronizada"].alias("new_cidade"),
            old["nivel_cliente"].alias("old_nivel"),
            new["nivel_cliente"].alias("new_nivel"),
        )
    )
