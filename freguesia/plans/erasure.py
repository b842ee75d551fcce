"""Erase customers from stored tables, keeping an audit record that contains no customer ids."""

from collections import Counter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.functions.measures import (
    MONEY_TOTAL_TYPE,
    month_start,
    sum_counts,
    sum_money,
)
from freguesia.operators.lookup import Lookup, count_by
from freguesia.plans.publishing import SILVER_TRANSACTIONS
from freguesia.runtime import checkpoint, create_small_df
from freguesia.sources.tables import Table


class ErasureTarget(NamedTuple):
    """A table with customer ids. If ``amount`` is set, erasure nulls the id instead of deleting the row."""

    name: str
    table: str
    date_column: str
    amount: str | None = None


SNAPSHOTS = ErasureTarget("snapshots", "customer_snapshots", "ingest_date")
HISTORY = ErasureTarget("history", "customer_history", "valid_from")
LEDGER = ErasureTarget(
    "ledger", SILVER_TRANSACTIONS, "data_transacao", amount="valor_transacao"
)
SCORES = ErasureTarget("scores", "rfv_monthly_history", "ref_date")


def erase_customers(
    table: Table, target: ErasureTarget, requested_ids: DataFrame
) -> None:
    """Rewrite the table without ``requested_ids``, which must be distinct. Skip the rewrite if none are present.

    Erased row counts are committed with the data, so an interruption or retry neither loses nor doubles them.
    Superseded versions written through ``table`` in this run are deleted. Older ones are left for the
    directory's owner to clean up; :meth:`Table.superseded` lists them.
    """
    df = table.read()
    is_requested = F.col("is_requested")
    month = month_start(target.date_column).cast("string").alias("row_month")
    flags = requested_ids.select("id_pessoa", F.lit(True).alias("is_requested"))
    counts = checkpoint(
        count_by(df, "id_pessoa", month).join(flags, "id_pessoa", "left").fillna(False)
    )
    erased_counts = Counter(
        dict(counts.filter(is_requested).groupBy("row_month").sum("n_rows").collect())
    )
    if erased_counts:
        accounts = counts.groupBy("id_pessoa", is_requested).agg(
            F.sum("n_rows").alias("n_rows")
        )
        flagged = Lookup(accounts, "id_pessoa").attach(df, "is_requested")
        if target.amount:
            retained = flagged.withColumn(
                "id_pessoa", F.when(~is_requested, F.col("id_pessoa"))
            )
        else:
            retained = flagged.filter(~is_requested)
        metadata = table.notes()
        erased_counts.update(dict(metadata.get("erased", [])))
        table.replace(
            retained.select(df.columns),
            notes=metadata | {"erased": list(erased_counts.items())},
        )
    table.discard_own_superseded()


def summarize_erasure(table: Table, target: ErasureTarget) -> DataFrame:
    """Report, per month, the rows erased so far and the rows, ids and net amount remaining in the table."""
    month = month_start(target.date_column).alias("row_month")
    amount = F.sum(target.amount) if target.amount else F.lit(None)
    retained = (
        table.read()
        .groupBy(month, "id_pessoa")
        .agg(F.count("*").alias("n_rows"), amount.alias("amount"))
    )
    erased = create_small_df(
        table.spark,
        table.notes().get("erased", []),
        "row_month string, n_erased bigint",
    )
    return (
        retained.unionByName(
            erased.withColumn("row_month", F.col("row_month").cast("date")),
            allowMissingColumns=True,
        )
        .groupBy(F.lit(target.name).alias("stored_table"), "row_month")
        .agg(
            sum_counts("n_erased").alias("n_erased"),
            sum_counts("n_rows").alias("n_rows"),
            F.count("id_pessoa").alias("n_ids"),
            (
                sum_money("amount")
                if target.amount
                else F.lit(None).cast(MONEY_TOTAL_TYPE)
            ).alias("net_amount"),
        )
    )
