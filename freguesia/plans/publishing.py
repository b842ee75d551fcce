"""Writers for each layer's tables and reports. Every table is replaced atomically."""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from freguesia.functions.rfv import DEFAULT_RULES, RfvRules
from freguesia.operators.keys import require_primary_key
from freguesia.operators.lookup import Lookup
from freguesia.operators.matching import MATCH_THRESHOLD
from freguesia.plans import checks, cities, customers, gold, transactions
from freguesia.plans.checks import RFV_CUBE, VOLUME_PIVOT
from freguesia.runtime import run_concurrently
from freguesia.sources.tables import Table

logger = logging.getLogger(__name__)

SILVER_CUSTOMERS = "silver_customers"
SILVER_TRANSACTIONS = "silver_transactions"
QUARANTINE = "quarantined_customers"
SANITY_CHECKS = "sanity_checks"
REPEATED_KEYS = "repeated_keys"

_LOGGED_ROWS = 20


def report(table: Table, df: DataFrame, title: str) -> DataFrame:
    """Write the full report and log its first rows."""
    written_df = table.replace(df)
    if logger.isEnabledFor(logging.INFO):
        preview = "".join(
            f"\n  {row.asDict()}" for row in written_df.take(_LOGGED_ROWS)
        )
        logger.info("%s (stored in %s):%s", title, table.path, preview or " none")
    return written_df


def report_set_aside(table: Table, rejected_df: DataFrame, title: str) -> DataFrame:
    """Write rejected rows with their rejection reasons, and log a warning if there are any."""
    observation = Observation()
    written_df = table.replace(
        rejected_df.observe(observation, F.count("*").alias("n_rows"))
    )
    if n_rows := observation.get["n_rows"]:
        logger.warning(
            "%s: %d, listed with the reasons in %s.", title, n_rows, table.path
        )
    return written_df


def export_final_customers(
    csv_table: Callable[[str], Table],
    df: DataFrame,
    mapping: Lookup,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Export customers with standardised cities, the mapping audit and the coverage report as CSV."""
    final_df = cities.with_city(df, mapping)
    run_concurrently(
        df.sparkSession,
        lambda: csv_table("final").replace(final_df),
        lambda: csv_table("city_mapping_audit").replace(cities.audit_mapping(mapping)),
        lambda: report(
            csv_table("city_coverage"),
            cities.compute_coverage(mapping.table, [threshold]),
            "City matches",
        ),
    )
    return final_df


def export_final_transactions(
    csv_table: Callable[[str], Table], df: DataFrame, mapping: Lookup
) -> DataFrame:
    """Export transactions with standardised products and the sorted product list as CSV."""
    final_df = transactions.with_product(df, mapping)
    run_concurrently(
        df.sparkSession,
        lambda: csv_table("final").replace(final_df),
        lambda: report(
            csv_table("products"),
            transactions.get_distinct_products(mapping),
            "Standardised products",
        ),
    )
    return final_df


def load_silver_customers(
    silver_dir: str, typed_snapshot: DataFrame, city_mapping: Lookup
) -> DataFrame:
    """Write the quarantine table, and replace the customer table after validating its primary key."""
    spark = typed_snapshot.sparkSession
    _, silver_df = run_concurrently(
        spark,
        lambda: report_set_aside(
            Table(spark, f"{silver_dir}/{QUARANTINE}"),
            customers.quarantined(typed_snapshot),
            "Quarantined customer rows",
        ),
        lambda: Table(spark, f"{silver_dir}/{SILVER_CUSTOMERS}").replace(
            customers.silver(typed_snapshot, city_mapping),
            verify=lambda written_df: require_primary_key(written_df, "id_pessoa"),
        ),
    )
    return silver_df


def build_gold(
    gold_dir: str,
    customers_df: DataFrame,
    product_breakdown: gold.Breakdown,
    rules: RfvRules = DEFAULT_RULES,
    product_names: Sequence[str] = transactions.PRODUCTS,
    only: Collection[str] = tuple(checks.GOLD_KEYS),
) -> None:
    """Replace the RFV cube and volume pivot, or the subset named in ``only``. Each table reads both inputs."""
    spark = customers_df.sparkSession
    tables = {
        RFV_CUBE: gold.rfv_cube(customers_df, product_breakdown, rules),
        VOLUME_PIVOT: gold.build_volume_pivot(
            customers_df, product_breakdown, product_names
        ),
    }
    run_concurrently(
        spark,
        *(
            partial(Table(spark, f"{gold_dir}/{name}").replace, tables[name])
            for name in only
        ),
    )


def check_gold(
    report_dir: str, tables: Mapping[str, DataFrame], silver: checks.GoldInputs
) -> DataFrame:
    """Run sanity checks on the named gold tables, write the results and any duplicate keys, and return the results."""

    def write_report(name: str, df: DataFrame, title: str) -> DataFrame:
        return report(Table(df.sparkSession, f"{report_dir}/{name}"), df, title)

    duplicate_keys = write_report(
        REPEATED_KEYS, checks.find_duplicate_gold_keys(tables), "Repeated keys"
    )
    return write_report(
        SANITY_CHECKS,
        checks.run_gold_sanity_checks(tables, duplicate_keys, silver),
        "Sanity checks",
    )
