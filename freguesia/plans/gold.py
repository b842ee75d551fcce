"""Gold tables: customer recency, frequency and value (RFV) scores, and purchase volumes.

Purchases are aggregated before the join with customers to limit skew: even an account holding a third
of the ledger contributes only one row per product and task to each shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from freguesia.functions.coercion import MONEY_TYPE, TIER_TYPE
from freguesia.functions.rfv import DEFAULT_RULES, RfvRules
from freguesia.operators.lookup import Lookup, find_hot_keys
from freguesia.plans.transactions import (
    PRODUCTS,
    is_purchase,
    resolve_product_names,
    with_product,
)
from freguesia.runtime import checkpoint_as_parquet


class ScoreColumns(NamedTuple):
    """Names of the eight output columns for one scoring level (per product or overall)."""

    recency: str
    frequency: str
    value: str
    r_score: str
    f_score: str
    v_score: str
    rfv_score: str
    segment: str


PER_PRODUCT = ScoreColumns(
    "recencia_dias_prod",
    "frequencia_prod",
    "valor_total_prod",
    "r_score_prod",
    "f_score_prod",
    "v_score_prod",
    "rfv_score_prod",
    "cluster_rfv_prod",
)
OVERALL = ScoreColumns(
    "recencia_dias_total",
    "frequencia_total",
    "valor_total_geral",
    "r_score_total",
    "f_score_total",
    "v_score_total",
    "rfv_score_total",
    "cluster_rfv_total",
)
_SCORE_TYPES = ScoreColumns(
    "int", "bigint", MONEY_TYPE, "int", "int", "int", "int", "string"
)
CUBE_SCHEMA = (
    f"id_pessoa bigint, cidade string, nivel_cliente {TIER_TYPE}, produto string, "
    + ", ".join(
        f"{name} {dtype}"
        for names in (PER_PRODUCT, OVERALL)
        for name, dtype in zip(names, _SCORE_TYPES)
    )
)

# The three measures used for scoring, mapped to the functions that merge their partial aggregates.
MEASURES = {"last_date": F.max, "n_purchases": F.sum, "purchase_value": F.sum}

# Accounts with more measure rows than this are treated as hot keys and excluded from shuffles by id.
MAX_ACCOUNT_ROWS = 200_000


def aggregate_measures(purchases: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate ``last_date``, ``n_purchases`` and ``purchase_value`` by ``keys``."""
    return purchases.groupBy(*keys).agg(
        F.max("data_transacao").alias("last_date"),
        F.count("*").alias("n_purchases"),
        F.sum("valor_transacao").alias("purchase_value"),
    )


def aggregate_product_measures(purchases: DataFrame) -> DataFrame:
    """Aggregate measures by buyer and standardised product (``produto``), keeping null products as a group."""
    purchases_with_id = purchases.filter(F.col("id_pessoa").isNotNull())
    return aggregate_measures(
        purchases_with_id, "id_pessoa", F.col("produto_padronizado").alias("produto")
    )


def combine_measures_over(measures: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace each measure column with its aggregate over ``window``."""
    return measures.withColumns(
        {name: agg_fn(name).over(window) for name, agg_fn in MEASURES.items()}
    )


@dataclass(frozen=True)
class Breakdown:
    """Measures with multiple rows per account, plus the hot keys (``wide_accounts``) too large for one task.

    Each unmatched spelling counts as a separate product, so a walk-in account's row count is unbounded.
    """

    measures: DataFrame
    wide_accounts: Sequence[int] = ()

    @classmethod
    def of(
        cls, measures: DataFrame, most_per_account: int | None = None
    ) -> "Breakdown":
        """Build a breakdown, detecting hot keys unless a known bound (e.g. the product count) rules them out."""
        if most_per_account is not None and most_per_account <= MAX_ACCOUNT_ROWS:
            return cls(measures)
        checkpointed = checkpoint_as_parquet(measures)
        return cls(
            checkpointed,
            find_hot_keys(checkpointed, "id_pessoa", more_rows_than=MAX_ACCOUNT_ROWS),
        )

    def joined_to(
        self, customers: DataFrame, how: Literal["left", "right"] = "left"
    ) -> DataFrame:
        """Join ``customers`` to their measures and add the account-level aggregates as a ``totals`` struct.

        Totals are computed with a window that reuses the join's partitioning. The few hot accounts are
        aggregated separately and broadcast instead, which avoids shuffling their rows.
        """
        is_hot_key = F.col("id_pessoa").isin(*self.wide_accounts)
        account_window = Window.partitionBy("id_pessoa")
        totals = F.struct(
            *(
                agg_fn(name).over(account_window).alias(name)
                for name, agg_fn in MEASURES.items()
            )
        )
        regular_rows = customers.filter(~is_hot_key).join(
            self.measures.filter(~is_hot_key), "id_pessoa", how
        )
        regular_rows = regular_rows.withColumn("totals", totals)
        if not self.wide_accounts:
            return regular_rows
        hot_measures = self.measures.filter(is_hot_key)
        hot_customers = (
            hot_measures.groupBy("id_pessoa")
            .agg(
                F.struct(
                    *(agg_fn(name).alias(name) for name, agg_fn in MEASURES.items())
                ).alias("totals")
            )
            .join(
                customers.filter(is_hot_key),
                "id_pessoa",
                "inner" if how == "left" else "left",
            )
        )
        return regular_rows.unionByName(
            hot_measures.join(F.broadcast(hot_customers), "id_pessoa")
        )


def build_product_breakdown(purchases: DataFrame, product_mapping: Lookup) -> Breakdown:
    """Standardise product names and aggregate ``purchases`` by buyer and product."""
    measures = aggregate_product_measures(with_product(purchases, product_mapping))
    return Breakdown.of(measures, most_per_account=product_mapping.n_keys)


def summarize_transactions(transactions: DataFrame, product_col: str) -> DataFrame:
    """Aggregate by id and product and checkpoint. ``n_rows`` counts all rows; measures cover only purchases."""
    return checkpoint_as_parquet(
        transactions.groupBy("id_pessoa", product_col).agg(
            F.count("*").alias("n_rows"),
            F.max(F.when(is_purchase(), F.col("data_transacao"))).alias("last_date"),
            F.count_if(is_purchase()).alias("n_purchases"),
            F.sum(F.when(is_purchase(), F.col("valor_transacao"))).alias(
                "purchase_value"
            ),
        )
    )


def split_summary(
    summary: DataFrame, n_products: int | None = None
) -> tuple[DataFrame, Breakdown]:
    """Split a summary into row counts per id and measures per buyer and product.

    ``summary`` is the output of :func:`summarize_transactions`, with standardised products.
    """
    measures = (
        summary.filter(F.col("id_pessoa").isNotNull() & (F.col("n_purchases") > 0))
        .groupBy("id_pessoa", F.col("produto_padronizado").alias("produto"))
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in MEASURES.items()))
    )
    account_row_counts = summary.groupBy("id_pessoa").agg(
        F.sum("n_rows").alias("n_rows")
    )
    return account_row_counts, Breakdown.of(measures, most_per_account=n_products)


def score(
    measures: DataFrame, names: ScoreColumns, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Add the RFV columns for one scoring level. Null counts and values become 0; null recency stays null."""
    return (
        measures.withColumns(
            {
                names.recency: rules.recency_days(F.col("last_date")),
                names.frequency: F.coalesce("n_purchases", F.lit(0)),
                names.value: F.coalesce("purchase_value", F.lit(0)).cast(MONEY_TYPE),
            }
        )
        .withColumns(
            {
                names.r_score: rules.recency_score(F.col(names.recency)),
                names.f_score: rules.frequency_score(F.col(names.frequency)),
                names.v_score: rules.value_score(F.col(names.value)),
            }
        )
        .withColumn(
            names.rfv_score,
            F.col(names.r_score) + F.col(names.f_score) + F.col(names.v_score),
        )
        .withColumn(names.segment, rules.segment(F.col(names.rfv_score)))
    )


def score_totals(rows: DataFrame, rules: RfvRules = DEFAULT_RULES) -> DataFrame:
    """Add the overall scores to the output of :meth:`Breakdown.joined_to`."""
    return score(rows.drop(*MEASURES).select("*", "totals.*"), OVERALL, rules)


def _select_customer_attributes(customers: DataFrame) -> DataFrame:
    return customers.select(
        "id_pessoa", F.col("cidade_padronizada").alias("cidade"), "nivel_cliente"
    )


def score_products(
    customers: DataFrame, products: Breakdown, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per customer and purchased product, with per-product and overall scores.

    Customers without purchases get one row with a null product; purchases with unmatched ids are dropped.
    Overall measures are rolled up from the per-product ones, so the ledger is aggregated only once.
    """
    product_scores = score(products.joined_to(customers), PER_PRODUCT, rules)
    return score_totals(product_scores, rules).select(
        *customers.columns, "produto", *PER_PRODUCT, *OVERALL
    )


def rfv_cube(
    customers: DataFrame, products: Breakdown, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Build the gold RFV cube by applying :func:`score_products` to silver customers, keeping city and tier."""
    return score_products(_select_customer_attributes(customers), products, rules)


def score_customers(
    customers: DataFrame, purchases: DataFrame, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Add the overall scores to ``customers``, without a product breakdown."""
    customer_measures = customers.join(
        aggregate_measures(purchases, "id_pessoa"), "id_pessoa", "left"
    )
    return score(customer_measures, OVERALL, rules).drop(*MEASURES)


def build_volume_pivot(
    customers: DataFrame, products: Breakdown, names: Sequence[str] = PRODUCTS
) -> DataFrame:
    """Return one row per customer with the total volume and one volume column per product."""
    value = F.col("purchase_value")
    voucher, digital = (
        F.when(F.col("produto") == name, value) for name in resolve_product_names(names)
    )
    volumes = {
        "volume_total": value,
        "volume_recarga": digital,
        "volume_pre_pago": voucher,
    }
    buyer_volumes = products.measures.groupBy("id_pessoa").agg(
        *(F.sum(volume).alias(name) for name, volume in volumes.items())
    )
    return (
        _select_customer_attributes(customers)
        .join(buyer_volumes, "id_pessoa", "left")
        .withColumns(
            {name: F.coalesce(name, F.lit(0)).cast(MONEY_TYPE) for name in volumes}
        )
    )
