"""Point-of-sale transactions with receipt ids, which distinguish a redelivered record from a separate sale."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.functions.coercion import to_date, to_local_money, to_money
from freguesia.functions.measures import sum_money
from freguesia.operators.cleaning import clean_columns
from freguesia.operators.lookup import Lookup


def current_receipts(raw_df: DataFrame) -> DataFrame:
    """Deduplicate receipts to the last ingested record and cast its columns, accepting locale-formatted amounts."""
    receipt = F.struct(
        "id_recibo_origem",
        "id_pessoa",
        to_date("data_transacao").alias("data_transacao"),
        F.coalesce(
            to_money("valor_transacao"), to_local_money("valor_transacao")
        ).alias("valor_transacao"),
    )
    latest_record = F.max_by(receipt, F.struct("ingest_date", "line_id")).alias(
        "receipt"
    )
    return (
        clean_columns(raw_df)
        .groupBy("id_recibo")
        .agg(latest_record)
        .select("id_recibo", "receipt.*")
    )


def audit_refunds(receipts: DataFrame) -> DataFrame:
    """Join each refund to the sale it references and the total refunded to its buyer for that sale.

    ``status`` is the first match among: 'names_nothing', 'unknown_receipt', 'not_a_sale', 'other_buyer',
    'before_sale', 'exceeds_sale', 'partial' or 'full'.
    """
    amount = F.col("valor_transacao")
    join_keys = ("id_recibo_origem", "id_pessoa")
    refunds = receipts.filter(amount < 0)
    sales = receipts.select(
        "id_recibo", F.lit(True), "id_pessoa", "data_transacao", amount
    )
    sales = sales.toDF(
        "id_recibo_origem", "is_known", "buyer", "sale_date", "sale_value"
    )
    totals = refunds.groupBy(*join_keys).agg(
        F.count("*").alias("n_rows"), sum_money(-amount).alias("refunded_value")
    )
    sale_lookup = Lookup(
        totals.dropna(subset=join_keys[0]).join(sales, join_keys[0], "left"), *join_keys
    )

    sale_value = F.col("sale_value")
    refunded_value = F.col("refunded_value")
    status = (
        F.when(F.col("id_recibo_origem").isNull(), "names_nothing")
        .when(F.col("is_known").isNull(), "unknown_receipt")
        .when(F.coalesce(sale_value, F.lit(0)) <= 0, "not_a_sale")
        .when(F.col("buyer") != F.col("id_pessoa"), "other_buyer")
        .when(F.col("data_transacao") < F.col("sale_date"), "before_sale")
        .when(refunded_value > sale_value, "exceeds_sale")
        .when(refunded_value < sale_value, "partial")
        .otherwise("full")
    )
    enriched_df = sale_lookup.attach(
        refunds.dropna(subset=join_keys[0]), *sales.columns[1:], "refunded_value"
    )
    return enriched_df.unionByName(
        refunds.filter(F.col(join_keys[0]).isNull()), allowMissingColumns=True
    ).select(
        *receipts.columns,
        "sale_date",
        sale_value,
        refunded_value,
        status.alias("status")
    )
