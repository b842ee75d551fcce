"""Jobs that load and maintain the typed customer and transaction tables."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.jobs.inputs import ERASURE_REQUESTS, Inputs, Outputs
from freguesia.plans import (
    cities,
    customers,
    erasure,
    incremental,
    publishing,
    segment_history,
    snapshots,
    transactions,
)
from freguesia.runtime import run_concurrently, checkpoint_as_parquet, create_small_df

# Ingest dates on which the second and third incremental loads start.
LOAD_STARTS = (date(2024, 1, 1), date(2024, 2, 1))


def _build_customer_history(inputs: Inputs) -> DataFrame:
    return snapshots.build_version_history(
        inputs.loadable_snapshots(), customers.list_snapshot_dates(inputs.register)
    )


def silver_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the latest snapshot as one typed row per customer, quarantining null and conflicting ids.

    City names are standardized. The table is published only after its primary key has been validated.
    """
    inputs = Inputs(spark, data_dir)
    return publishing.load_silver_customers(
        Outputs(spark, out_dir).folder,
        customers.cast_customers(inputs.newest_snapshot),
        inputs.city_mapping,
    )


def silver_transactions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the full ledger, cleaning values, casting types and standardizing product names.

    Duplicates, unknown ids and refunds are kept. An invalid date or amount becomes null; the row is not dropped.
    """
    silver_df = transactions.silver(Inputs(spark, data_dir).ledger)
    return (
        Outputs(spark, out_dir).table(publishing.SILVER_TRANSACTIONS).replace(silver_df)
    )


def customer_key_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load snapshots under a strict primary key constraint and report which were rejected.

    Returns one row per snapshot, with its key violations and the active snapshot after the load attempt.
    """
    table = Outputs(spark, out_dir).table("keyed_customers")
    return snapshots.validate_and_load_snapshots(
        table, Inputs(spark, data_dir).register
    )


def customer_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert unprocessed snapshots, one at a time, into a table that retains former customers.

    Returns one row per id with its latest values, first-seen and last-seen dates, and whether it is current.
    """
    outputs = Outputs(spark, out_dir)
    return snapshots.merge_new_snapshots(
        outputs.table("all_customers"),
        outputs.table("quarantine_history"),
        Inputs(spark, data_dir).register,
    )


def customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 customer history from the snapshots.

    A version ends when a value changes or the id is absent or quarantined. ``valid_to`` is exclusive, and
    null for the current version.
    """
    return (
        Outputs(spark, out_dir)
        .table(erasure.HISTORY.table)
        .replace(_build_customer_history(Inputs(spark, data_dir)))
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the two latest snapshots, ignoring differences in city spelling.

    Returns one row per customer who was added or removed, or whose standardized city or tier changed.
    """
    inputs = Inputs(spark, data_dir)
    dates = [None, None, *customers.list_snapshot_dates(inputs.register)][-2:]
    snapshots_df = inputs.register.filter(F.col("ingest_date").isin(dates))
    mapping = cities.city_mapping(
        customers.clean_customers(snapshots_df), inputs.city_dictionary
    )
    return snapshots.diff_snapshots(
        *(
            customers.silver(
                customers.cast_customers(customers.get_snapshot(snapshots_df, day)),
                mapping,
            )
            for day in dates
        )
    )


def transactions_incremental_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    load_starts: Sequence[date] = LOAD_STARTS,
) -> DataFrame:
    """Incrementally load the ledger, partitioned by transaction month, and report arrival delays.

    Returns one row per load and month. Subsequent runs add new ingest dates without rewriting other data.
    """
    table = incremental.MonthlyLedger(
        spark, Outputs(spark, out_dir).path("transactions_by_month")
    )
    table.catch_up(Inputs(spark, data_dir).ledger, load_starts)
    return table.lateness()


def customer_erasure(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Erase customers from the stored snapshots, history, ledger and scores, preserving revenue totals.

    ``requests`` lists each ``id_pessoa`` to erase and defaults to the ``erasure_requests`` table. Missing output
    tables are first written in full. Returns one row per table and month, summarizing erased and remaining data.
    Table versions from earlier runs still contain the ids; they are listed in ``versions_to_remove``.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    requests = inputs.read(ERASURE_REQUESTS) if requests is None else requests
    requested_ids_df = checkpoint_as_parquet(
        requests.select("id_pessoa").dropna().distinct()
    )
    builders = {
        erasure.SNAPSHOTS: lambda: inputs.register,
        erasure.HISTORY: lambda: _build_customer_history(inputs),
        erasure.LEDGER: lambda: transactions.silver(inputs.ledger),
        erasure.SCORES: lambda: segment_history.build_monthly_history(
            inputs.traceable_purchases()
        ),
    }
    tables = {target: outputs.table(target.table) for target in builders}

    def apply_erasure(target: erasure.ErasureTarget) -> DataFrame:
        if not tables[target].exists():
            tables[target].replace(builders[target]())
        erasure.erase_customers(tables[target], target, requested_ids_df)
        return erasure.summarize_erasure(tables[target], target)

    summary_dfs = run_concurrently(
        spark, *(partial(apply_erasure, target) for target in tables)
    )
    superseded_df = create_small_df(
        spark,
        [(path,) for table in tables.values() for path in table.superseded()],
        "path string",
    )
    publishing.report_set_aside(
        outputs.table("versions_to_remove"),
        superseded_df,
        "Older versions with erased ids",
    )
    return outputs.table("erasure_record").replace(
        reduce(DataFrame.unionByName, summary_dfs)
    )
