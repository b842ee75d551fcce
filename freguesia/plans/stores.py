"""Store-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freguesia.functions.measures import ratio, sum_money
from freguesia.functions.rfv import AT_RISK, DEFAULT_RULES, VIP, RfvRules
from freguesia.operators.lookup import join_null_safe
from freguesia.operators.ranking import exact_median, add_value_positions
from freguesia.plans import gold
from freguesia.plans.gold import OVERALL
from freguesia.plans.transactions import DIGITAL, is_product, is_purchase
from freguesia.runtime import checkpoint_with_metrics


def _aggregate_sales(purchases: DataFrame) -> DataFrame:
    amount_counts = purchases.groupBy("num_loja", "valor_transacao").agg(
        F.count("*").alias("n_rows"), F.count_if(is_product(DIGITAL)).alias("n_digital")
    )
    total_value = sum_money(F.col("valor_transacao") * F.col("n_rows"))
    digital_value = sum_money(F.col("valor_transacao") * F.col("n_digital"))
    return (
        add_value_positions(amount_counts, ["num_loja"], "valor_transacao")
        .groupBy("num_loja")
        .agg(
            F.sum("n_rows").alias("n_purchases"),
            total_value.alias("purchase_value"),
            ratio(digital_value, total_value).alias("recarga_share"),
            exact_median("valor_transacao").alias("median_amount"),
        )
    )


def _count_buyers_by_segment(
    purchases: DataFrame, customers: DataFrame, n_stores: int, rules: RfvRules
) -> DataFrame:
    store_measures = gold.aggregate_measures(
        purchases.filter(F.col("id_pessoa").isNotNull()), "id_pessoa", "num_loja"
    )
    customer_ids = customers.select("id_pessoa", F.lit(True).alias("is_customer"))
    buyers = gold.Breakdown.of(store_measures, most_per_account=n_stores).joined_to(
        customer_ids, how="right"
    )
    segment = F.when(F.col("is_customer"), F.col(OVERALL.segment))
    return (
        gold.score_totals(buyers, rules)
        .groupBy("num_loja")
        .agg(
            F.count("*").alias("n_buyers"),
            F.count_if(segment == VIP.name).alias("n_vip"),
            F.count_if(segment == AT_RISK.name).alias("n_at_risk"),
        )
    )


def build_scorecard(
    purchases: DataFrame, customers: DataFrame, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Return each store's sales, digital share, exact median amount and buyer counts by segment."""
    sales, metrics = checkpoint_with_metrics(
        _aggregate_sales(purchases), n_stores=F.count("*")
    )
    buyer_counts = _count_buyers_by_segment(
        purchases, customers, metrics["n_stores"], rules
    )
    return join_null_safe(sales, buyer_counts, ["num_loja"], "left").fillna(
        0, buyer_counts.columns[1:]
    )


def audit_store_codes(transactions: DataFrame) -> DataFrame:
    """Map each store code to its most likely canonical code, with its row count and purchase value.

    Spreadsheets turn '007' into '7' or '7.0', so codes that are equal as integers or differ only in case
    are treated as one store. Its ``standard_code`` is the all-digit variant with the most leading zeros,
    regardless of frequency. If no variant is all digits, the most frequent one is used.
    """
    normalised_code = F.upper(
        F.regexp_replace("num_loja", r"^0*(\d+)(?:\.0*)?\z", "$1")
    )
    n_digits = F.length(F.regexp_extract("num_loja", r"^\d+\z", 0))
    priority_window = Window.partitionBy(normalised_code).orderBy(
        F.desc(n_digits), F.desc("n_rows"), "num_loja"
    )
    return (
        transactions.groupBy("num_loja")
        .agg(
            F.count("*").alias("n_rows"),
            sum_money("valor_transacao", is_purchase()).alias("purchase_value"),
        )
        .select(
            "num_loja",
            F.first("num_loja").over(priority_window).alias("standard_code"),
            "n_rows",
            "purchase_value",
        )
    )
