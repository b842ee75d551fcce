"""Transformations from the raw transaction ledger to the typed silver table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freguesia.functions.coercion import to_date, to_money
from freguesia.functions.measures import sum_money
from freguesia.operators.cleaning import (
    clean_columns,
    coerce_columns,
    drop_empty_rows,
    is_empty_row,
)
from freguesia.operators.lookup import Lookup
from freguesia.operators.matching import (
    MATCH_THRESHOLD,
    Dictionary,
    add_best_match,
    build_standard_name_lookup,
)

# The two product names, in order of preference: the older voucher and the digital top-up.
VOUCHER = "Vale Pre Pago"
DIGITAL = "Recarga Digital"
PRODUCTS = (VOUCHER, DIGITAL)

# A row is late-arriving if it is ingested more than this many days after its transaction date.
LATE_AFTER_DAYS = 7

SOURCE_COLUMNS = (
    "id_pessoa",
    "data_transacao",
    "produto",
    "valor_transacao",
    "num_loja",
)
COERCIONS = {"data_transacao": to_date, "valor_transacao": to_money}
SILVER_COLUMNS = (
    "id_pessoa",
    "data_transacao",
    "produto",
    "produto_padronizado",
    "valor_transacao",
    "num_loja",
    "ingest_date",
)


def resolve_product_names(products: Sequence[str]) -> tuple[str | None, str | None]:
    """Return the voucher and digital product names from the configured ``products``.

    Each uses its default name if present, otherwise the next custom name, or None if there is none left.
    """
    custom_names = (name for name in products if name not in PRODUCTS)
    return tuple(
        default if default in products else next(custom_names, None)
        for default in PRODUCTS
    )


def filter_by_ingest_date(
    ledger: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Keep rows with ``start <= ingest_date < end``; None leaves that side unbounded."""
    ingest_date = F.col("ingest_date")
    filtered = ledger if start is None else ledger.filter(ingest_date >= F.lit(start))
    return filtered if end is None else filtered.filter(ingest_date < F.lit(end))


def clean_transactions(raw: DataFrame) -> DataFrame:
    """Clean the text columns and drop rows that are empty except for ``ingest_date``."""
    return drop_empty_rows(clean_columns(raw), ignore=["ingest_date"])


def cast_transactions(raw: DataFrame) -> DataFrame:
    """Clean the ledger and cast dates and amounts, keeping duplicates and amounts of any sign."""
    return coerce_columns(clean_transactions(raw), COERCIONS)


def cast_keeping_empty_rows(raw: DataFrame) -> DataFrame:
    """Like :func:`cast_transactions`, but flag empty rows with ``is_empty`` instead of dropping them.

    Detecting an empty row reads every column. Jobs that keep only purchases never use the flag, so
    starting from here preserves column pruning.
    """
    cleaned = clean_columns(raw)
    flagged = cleaned.withColumn(
        "is_empty", is_empty_row(cleaned, ignore=["ingest_date"])
    )
    return coerce_columns(flagged, COERCIONS)


def build_product_mapping(
    df: DataFrame,
    products: Sequence[str] = PRODUCTS,
    threshold: float = MATCH_THRESHOLD,
) -> Lookup:
    """Map each spelling of ``produto`` to its standard name; unmatched spellings map to themselves."""
    return build_standard_name_lookup(
        df, "produto", Dictionary.of(products), "produto_padronizado", threshold
    )


def with_product(df: DataFrame, mapping: Lookup) -> DataFrame:
    """Add ``produto_padronizado`` using a lookup from :func:`build_product_mapping`."""
    return mapping.attach(df, "produto_padronizado")


def get_distinct_products(mapping: Lookup) -> DataFrame:
    """Return row and spelling counts per standardised product, sorted by name with nulls last."""
    return (
        mapping.table.groupBy("produto_padronizado")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("produto").alias("n_spellings"))
        .orderBy(F.asc_nulls_last("produto_padronizado"))
    )


def silver(raw: DataFrame) -> DataFrame:
    """Build the silver transaction table from the raw ledger."""
    return with_product(
        cast_transactions(raw), build_product_mapping(clean_columns(raw))
    ).select(*SILVER_COLUMNS)


def is_purchase() -> Column:
    """Check for a positive amount, which excludes refunds, zero amounts and nulls."""
    return F.col("valor_transacao") > 0


def purchases(transactions: DataFrame) -> DataFrame:
    return transactions.filter(is_purchase())


def extract_purchases(raw: DataFrame, with_products: bool = False) -> DataFrame:
    """Extract purchases from a raw ledger. Product matching is opt-in because it needs an extra scan."""
    df = purchases(cast_keeping_empty_rows(raw)).drop("is_empty")
    return (
        with_product(df, build_product_mapping(clean_columns(raw)))
        if with_products
        else df
    )


def drop_missing_id_or_date(transactions: DataFrame) -> DataFrame:
    """Drop rows with a null customer id or transaction date."""
    return transactions.filter(
        F.col("id_pessoa").isNotNull() & F.col("data_transacao").isNotNull()
    )


def is_product(name: str) -> Column:
    """Check whether the standardised product equals ``name``; false, not null, for a null product."""
    return F.col("produto_padronizado").eqNullSafe(name)


def product_group() -> Column:
    """Return the standardised product name, or 'other' if it is unmatched or null."""
    product = F.col("produto_padronizado")
    return F.when(product.isin(*PRODUCTS), product).otherwise("other")


def delivery_delay_days() -> Column:
    return F.datediff("ingest_date", "data_transacao")


def audit_products(
    transactions: DataFrame,
    products: Sequence[str] = PRODUCTS,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Report the best match, row count and purchase value for each product spelling."""
    spellings = transactions.groupBy("produto").agg(
        F.count("*").alias("n_rows"),
        sum_money("valor_transacao", is_purchase()).alias("purchase_value"),
    )
    return add_best_match(
        spellings, "produto", Dictionary.of(products), threshold
    ).select(
        "produto",
        F.col("standard_name").alias("produto_padronizado"),
        F.col("score").alias("match_score"),
        "matched",
        "n_rows",
        "purchase_value",
    )
