"""Jobs that measure data quality in every layer."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freguesia.functions.rfv import AS_OF, DEFAULT_RULES, RfvRules
from freguesia.jobs.inputs import LEDGER, RECEIPTS, REGISTER, Inputs, Outputs
from freguesia.operators.cleaning import clean_columns
from freguesia.operators.lookup import count_by
from freguesia.plans import (
    checks,
    corrections,
    customers,
    estimates,
    gold,
    publishing,
    receipts,
    transactions,
)
from freguesia.runtime import run_concurrently, checkpoint_as_parquet
from freguesia.sources.tables import Table


def gold_sanity_checks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RfvRules = DEFAULT_RULES,
) -> DataFrame:
    """Check row counts, keys, nulls, volumes and orphan records in both stored gold tables.

    Returns one row per table. Duplicate key and negative volume counts must be 0; orphan counts should ideally
    be 0. Existing tables in the output directory are not modified. Missing tables are built first.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    if missing_tables := [
        name for name in checks.GOLD_KEYS if not outputs.table(name).exists()
    ]:
        customers_df, (accounts_df, products_df) = run_concurrently(
            spark,
            lambda: checkpoint_as_parquet(inputs.customers(with_cities=True)),
            inputs.ledger_summary,
        )
        publishing.build_gold(
            outputs.folder, customers_df, products_df, rules, only=missing_tables
        )
    else:
        customers_df = inputs.customers()
        accounts_df = count_by(inputs.transactions("id_pessoa"), "id_pessoa")
    gold_dfs = {name: outputs.table(name).read() for name in checks.GOLD_KEYS}
    return publishing.check_gold(
        outputs.folder, gold_dfs, checks.GoldInputs(customers_df, accounts_df)
    )


def gold_cube_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RfvRules = DEFAULT_RULES,
    cube_dir: str = "",
) -> DataFrame:
    """Audit a stored cube against the source data for missing, unexpected, duplicate or mismatched rows.

    Returns one row per customer, product and finding, or no rows for a valid cube. The cube in ``cube_dir`` (by
    default, the one in the output directory) is not modified. Findings and sanity checks are written separately.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    cube_df = Table(spark, cube_dir or outputs.path(checks.RFV_CUBE)).read()
    customers_df, (accounts_df, products_df) = run_concurrently(
        spark,
        lambda: checkpoint_as_parquet(inputs.customers(with_cities=True)),
        inputs.ledger_summary,
    )
    diff_df = checks.diff_cubes(
        cube_df, checkpoint_as_parquet(gold.rfv_cube(customers_df, products_df, rules))
    )
    gold_inputs = checks.GoldInputs(customers_df, accounts_df)
    findings_df, _ = run_concurrently(
        spark,
        lambda: publishing.report(
            outputs.table("cube_audit/findings"), diff_df, "Cube findings"
        ),
        lambda: publishing.check_gold(
            outputs.path("cube_audit"), {checks.RFV_CUBE: cube_df}, gold_inputs
        ),
    )
    return findings_df


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw ledger and register: missing, distinct and longest values.

    Returns one row per column. Values are not trimmed, and distinct counts are exact.
    """
    inputs = Inputs(spark, data_dir)
    return checks.profile_tables({LEDGER: inputs.ledger, REGISTER: inputs.register})


def coercion_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the date and numeric values that lenient casting coerces to null.

    Returns one row per column and unparseable value. Blanks and null markers do not count as failures.
    """
    inputs = Inputs(spark, data_dir)
    return checks.summarize_coercion_failures(inputs.ledger, inputs.register)


def recoverable_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per store, the amounts that fail to parse only due to decimal commas or currency symbols.

    Returns one row per store code with an unparseable amount, showing which stores' exports are worth fixing.
    """
    return corrections.summarize_recoverable_amounts(
        clean_columns(Inputs(spark, data_dir).ledger)
    )


def check_ranges(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Count the dates, amounts and tiers that are missing or out of range.

    Returns one row per checked column; its four counts sum to the table's row count.
    """
    inputs = Inputs(spark, data_dir)
    transactions_df = inputs.transactions("data_transacao", "valor_transacao")
    return checks.check_value_ranges(transactions_df, inputs.customers(), as_of)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids within each snapshot, distinguishing exact duplicates from conflicting records.

    Returns one row per snapshot and duplicate id. An id with more than one version is quarantined.
    """
    return checks.find_duplicate_customer_ids(
        customers.cast_customers(Inputs(spark, data_dir).register)
    )


def quarantined_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the quarantined customer rows from all snapshots so they can be corrected upstream.

    Returns one row per distinct typed row, with its quarantine reason and occurrence count.
    """
    return customers.quarantined(
        customers.cast_customers(Inputs(spark, data_dir).register)
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions and the amount by which they inflate totals.

    Returns one row per duplicated cleaned row. Scores include duplicates; ``excess_value`` is the amount they add.
    """
    return checks.find_duplicate_transactions(
        transactions.clean_transactions(Inputs(spark, data_dir).ledger)
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match refunds to purchases by buyer and amount, and flag unmatched refunds.

    Returns one row per buyer, amount, refund date and purchase date. A purchase matches at most one refund.
    Unmatched refunds are kept with a reason, so the counts sum to the number of negative ledger rows.
    """
    inputs = Inputs(spark, data_dir)
    transactions_df = inputs.transactions(
        "id_pessoa", "data_transacao", "valor_transacao"
    )
    return corrections.match_refunds(transactions_df, inputs.n_ledger_rows())


def receipt_refund_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each refund receipt against the sale it references, and flag invalid or excessive refunds.

    Returns the last delivered version of each refund receipt, with the sale, its total refunded and a status.
    """
    return receipts.audit_refunds(
        checkpoint_as_parquet(
            receipts.current_receipts(Inputs(spark, data_dir).read(RECEIPTS))
        )
    )


def orphan_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ids that have transactions but no matching customer.

    Returns one row per id, including null, with a reason: missing, quarantined, removed from the register or unknown.
    """
    inputs = Inputs(spark, data_dir)
    transactions_df = inputs.transactions(
        "id_pessoa", "data_transacao", "valor_transacao"
    )
    return checks.orphan_accounts(transactions_df, inputs.register)


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts and amounts between the raw ledger and the cube.

    Returns one row per ingest month and outcome: empty, missing amount, non-positive, orphan, or in the cube.
    """
    inputs = Inputs(spark, data_dir)
    return checks.reconcile_layers(inputs.ledger, inputs.customers())


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent accounts, stores and product spellings in the ledger.

    Lists every value in at least 1% of rows. Such an account is a POS terminal, not a customer, and skews scores.
    """
    transactions_df = transactions.clean_transactions(Inputs(spark, data_dir).ledger)
    return estimates.find_heavy_hitters(
        transactions_df, ["id_pessoa", "num_loja", "produto"]
    )
