"""Data quality checks for missing, duplicated or dropped data in the ledger, register and gold tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from decimal import Decimal
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freguesia.functions.coercion import to_money
from freguesia.functions.measures import MONEY_TOTAL_TYPE, sum_counts, sum_money
from freguesia.functions.rfv import AS_OF
from freguesia.operators import quality
from freguesia.operators.cleaning import clean_columns, compute_once
from freguesia.operators.keys import repeated_keys
from freguesia.operators.lookup import count_by, find_hot_keys, join_null_safe
from freguesia.plans import customers as register
from freguesia.plans import transactions as ledger

# Inclusive bounds for range checks. The upper bound for dates is the check's as-of date.
FIRST_SALE = date(2022, 1, 1)
FIRST_TIER_CHANGE = date(2018, 1, 1)
AMOUNT_BOUNDS = (Decimal("0.01"), Decimal("10000.00"))
TIER_BOUNDS = (1, 5)

RFV_CUBE = "rfv_cube"
VOLUME_PIVOT = "customer_volume_pivot"
GOLD_KEYS = {RFV_CUBE: ("id_pessoa", "produto"), VOLUME_PIVOT: ("id_pessoa",)}

# Transactions are counted per hash bucket to detect those with too many duplicates for one task to sort.
N_BUCKETS, MAX_BUCKET_ROWS = 20_000, 100_000


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the raw values of every column except ``ingest_date`` in each named table."""
    combined, *profiles = (
        quality.profile_columns(
            table, [c for c in table.columns if c != "ingest_date"]
        ).select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )
    for profile in profiles:
        combined = combined.unionByName(profile)
    return combined


def summarize_coercion_failures(
    raw_ledger: DataFrame, raw_register: DataFrame
) -> DataFrame:
    """Return the strings that are cast to null, with their row counts and first and last ingest dates."""
    ledger_failures = quality.find_coercion_failures(
        clean_columns(raw_ledger), ledger.COERCIONS, "ingest_date"
    )
    register_failures = quality.find_coercion_failures(
        clean_columns(raw_register), register.COERCIONS, "ingest_date"
    )
    return (
        ledger_failures.unionByName(register_failures)
        .groupBy("column_name", "lost_text")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("ingest_date").alias("first_ingest_date"),
            F.max("ingest_date").alias("last_ingest_date"),
        )
    )


def check_value_ranges(
    transactions: DataFrame, customers: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Count the dates, amounts and tiers that are null, too low, too high or in range."""
    ledger_bounds = {
        "data_transacao": (FIRST_SALE, as_of),
        "valor_transacao": AMOUNT_BOUNDS,
    }
    register_bounds = {
        "data_alteracao_nivel": (FIRST_TIER_CHANGE, as_of),
        "nivel_cliente": TIER_BOUNDS,
    }
    return quality.check_ranges(transactions, ledger_bounds).unionByName(
        quality.check_ranges(customers, register_bounds)
    )


def find_duplicate_customer_ids(typed_snapshots: DataFrame) -> DataFrame:
    """Find ids duplicated within a snapshot. One version means exact duplicates; more mean a conflict."""
    return (
        count_by(typed_snapshots, "ingest_date", *register.SOURCE_COLUMNS)
        .groupBy("ingest_date", "id_pessoa")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_versions"))
        .filter(F.col("n_rows") > 1)
    )


def _preaggregate_hot_buckets(rows: DataFrame) -> DataFrame:
    """Count duplicates per ingest date in skewed buckets; pass other transactions through with ``n_rows`` = 1."""
    columns = (*ledger.SOURCE_COLUMNS, "ingest_date")
    bucketed = compute_once(
        rows, {"bucket": F.pmod(F.xxhash64(*ledger.SOURCE_COLUMNS), F.lit(N_BUCKETS))}
    )
    is_hot = F.col("bucket").isin(find_hot_keys(bucketed, "bucket", MAX_BUCKET_ROWS))
    non_skewed = bucketed.filter(~is_hot).select(*columns, F.lit(1).alias("n_rows"))
    return non_skewed.unionByName(count_by(bucketed.filter(is_hot), *columns))


def find_duplicate_transactions(cleaned_ledger: DataFrame) -> DataFrame:
    """Find duplicate transactions and the excess value they add to the scores.

    Grouping the duplicates takes one shuffle and one sort; a distinct count would shuffle every row twice.
    """
    amount = F.greatest(to_money("valor_transacao"), F.lit(0))
    ingest_window = Window.partitionBy(*ledger.SOURCE_COLUMNS).orderBy("ingest_date")
    full_window = ingest_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        _preaggregate_hot_buckets(cleaned_ledger)
        .withColumn("n_rows", F.sum("n_rows").over(full_window))
        .filter(F.col("n_rows") > 1)
        .withColumns(
            {
                "n_deliveries": F.size(
                    F.collect_set("ingest_date").over(full_window)
                ).cast("bigint"),
                "first_ingest_date": F.min("ingest_date").over(full_window),
                "copy_no": F.row_number().over(ingest_window),
            }
        )
        .filter(F.col("copy_no") == 1)
        .drop("ingest_date", "copy_no")
        .withColumn(
            "excess_value", ((F.col("n_rows") - 1) * amount).cast(MONEY_TOTAL_TYPE)
        )
    )


def orphan_accounts(transactions: DataFrame, raw_register: DataFrame) -> DataFrame:
    """Find ledger ids with no current customer, with the reason and the purchase value missing from the cube."""
    latest_date = register.get_latest_snapshot_date(raw_register)
    current = register.deduplicate_snapshot(
        register.cast_customers(register.get_snapshot(raw_register, latest_date))
    )
    last_seen = raw_register.groupBy("id_pessoa").agg(
        F.max("ingest_date").alias("last_seen")
    )
    reason = (
        F.when(F.col("id_pessoa").isNull(), "no_id")
        .when(F.col("last_seen") == F.lit(latest_date), "quarantined")
        .when(F.col("last_seen").isNotNull(), "removed")
        .otherwise("unknown")
    )
    return (
        transactions.groupBy("id_pessoa")
        .agg(
            F.count("*").alias("n_rows"),
            sum_money("valor_transacao", ledger.is_purchase()).alias("purchase_value"),
            F.max("data_transacao").alias("last_date"),
        )
        .transform(quality.flag_orphans, current, "id_pessoa")
        .filter("is_orphan")
        .join(last_seen, "id_pessoa", "left")
        .select(
            "id_pessoa", reason.alias("reason"), "n_rows", "purchase_value", "last_date"
        )
    )


def reconcile_layers(raw_ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Total raw rows and amounts by ingest month and outcome: included in the cube, or the reason for exclusion."""
    drop_reason = (
        F.when(F.col("is_empty"), "empty")
        .when(F.col("valor_transacao").isNull(), "no_amount")
        .when(~ledger.is_purchase(), "not_positive")
    )
    per_id = (
        ledger.cast_keeping_empty_rows(raw_ledger)
        .groupBy(
            F.trunc("ingest_date", "month").alias("delivery_month"),
            drop_reason.alias("dropped_for"),
            "id_pessoa",
        )
        .agg(F.count("*").alias("n_rows"), F.sum("valor_transacao").alias("amount"))
    )
    outcome = F.coalesce(
        "dropped_for", F.when(F.col("is_orphan"), "orphan").otherwise("in_cube")
    )
    return (
        quality.flag_orphans(per_id, customers, "id_pessoa")
        .groupBy("delivery_month", outcome.alias("fate"))
        .agg(F.sum("n_rows").alias("n_rows"), sum_money("amount").alias("amount"))
    )


class GoldInputs(NamedTuple):
    """Reference data for the gold checks: the silver customers and the ledger's ``n_rows`` per id."""

    customers: DataFrame
    accounts: DataFrame
    products: Sequence[str] = ledger.PRODUCTS


def _get_volume_columns(table: str, products: Sequence[str]) -> list[Column]:
    """Return a gold table's total, voucher and digital volume columns."""
    if table == VOLUME_PIVOT:
        return [
            F.col(name)
            for name in ("volume_total", "volume_pre_pago", "volume_recarga")
        ]
    names = ledger.resolve_product_names(products)
    return [
        F.col("valor_total_geral"),
        *(F.when(F.col("produto") == n, F.col("valor_total_prod")) for n in names),
    ]


def run_gold_sanity_checks(
    tables: Mapping[str, DataFrame], repeated: DataFrame, silver: GoldInputs
) -> DataFrame:
    """Count rows, duplicate keys, nulls, negative volumes and orphans, returning one row per gold table.

    ``repeated`` is the output of :func:`find_duplicate_gold_keys` for the same tables.
    """

    def compute_metrics(name: str) -> DataFrame:
        total, voucher, digital = _get_volume_columns(name, silver.products)
        counts = {
            "cubo_rows": F.count("*"),
            "n_id_pessoa_null": quality.count_nulls("id_pessoa"),
            "n_cidade_null": quality.count_nulls("cidade"),
            "n_nivel_null": quality.count_nulls("nivel_cliente"),
            "neg_total": quality.count_negatives(total),
            "neg_recarga": quality.count_negatives(digital),
            "neg_pre_pago": quality.count_negatives(voucher),
        }
        n_duplicate_keys = repeated.agg(
            F.count_if(F.col("gold_table") == name)
        ).scalar()
        metrics = tables[name].agg(
            *(count.alias(label) for label, count in counts.items())
        )
        return metrics.withColumns(
            {"gold_table": F.lit(name), "n_repeated_keys": n_duplicate_keys}
        )

    accounts = quality.flag_orphans(silver.accounts, silver.customers, "id_pessoa")
    return reduce(DataFrame.unionByName, map(compute_metrics, tables)).select(
        "gold_table",
        "cubo_rows",
        silver.customers.agg(F.count("*")).scalar().alias("clientes_rows"),
        "n_repeated_keys",
        "n_id_pessoa_null",
        "n_cidade_null",
        "n_nivel_null",
        "neg_total",
        "neg_recarga",
        "neg_pre_pago",
        accounts.agg(sum_counts("n_rows", F.col("is_orphan")))
        .scalar()
        .alias("transacoes_orfas"),
    )


def find_duplicate_gold_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the duplicate keys of each gold table with their row counts."""
    per_table = (
        repeated_keys(df, *GOLD_KEYS[n]).select(F.lit(n).alias("gold_table"), "*")
        for n, df in tables.items()
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), per_table)


def diff_cubes(stored: DataFrame, reference: DataFrame) -> DataFrame:
    """Return one row per key and finding: 'missing', 'unexpected', 'repeated', or 'stale' with mismatched columns."""
    key = GOLD_KEYS[RFV_CUBE]
    value_columns = [name for name in reference.columns if name not in key]
    expected = reference.select(*key, F.struct(*value_columns).alias("expected"))
    joined = join_null_safe(count_by(stored, *reference.columns), expected, key, "left")
    is_expected = F.col("expected").isNotNull()
    per_key = joined.groupBy(*key).agg(
        F.sum("n_rows").alias("n_stored"),
        F.bool_or(is_expected).alias("is_expected"),
        *(
            F.bool_or(is_expected & ~F.col(n).eqNullSafe(F.col("expected")[n])).alias(n)
            for n in value_columns
        ),
    )
    wrong_columns = F.concat_ws(
        ",", *(F.when(F.col(name), name) for name in value_columns)
    )
    conditions = {
        "unexpected": ~F.col("is_expected"),
        "repeated": F.col("n_stored") > 1,
        "stale": wrong_columns != "",
    }
    finding = F.explode(
        F.array_compact(
            F.array(
                *(F.when(condition, name) for name, condition in conditions.items())
            )
        )
    )
    mismatches = per_key.withColumn("finding", finding).select(
        *key,
        "finding",
        "n_stored",
        F.when(F.col("finding") == "stale", wrong_columns).alias("wrong_columns"),
    )
    missing = join_null_safe(
        reference.select(*key), stored.select(*key).distinct(), key, "left_anti"
    )
    return mismatches.union(
        missing.select(*key, F.lit("missing"), F.lit(0), F.lit(None))
    )
