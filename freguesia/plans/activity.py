"""Buyer activity metrics: product mix, retention, revenue bridge, purchase cadence and activity spells.

Unless noted otherwise, ``purchases`` must have a non-null buyer ID and date. Purchases are aggregated
to one row per buyer and day (or month) before any window function. The size of both per-buyer and
global windows is therefore bounded by the date range, regardless of how many rows an account has.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freguesia.functions.measures import (
    MONEY_TOTAL_TYPE,
    month_number,
    month_start,
    ratio,
    sum_money,
)
from freguesia.functions.rfv import AS_OF
from freguesia.plans.transactions import (
    DIGITAL,
    PRODUCTS,
    VOUCHER,
    is_product,
    product_group,
)

ACTIVE_DAYS = 30
SPELL_GAP_DAYS = 60
_SPELL_SCHEMA = f"struct<first_date: date, last_date: date, n_purchases: bigint, purchase_value: {MONEY_TOTAL_TYPE}>"


def filter_known_products(purchases: DataFrame) -> DataFrame:
    return purchases.filter(F.col("produto_padronizado").isin(*PRODUCTS))


def aggregate_buyer_days(purchases: DataFrame) -> DataFrame:
    """Aggregate purchase count, total value and per-product value (null if none) by buyer and ``day``."""
    amount = F.col("valor_transacao")
    return purchases.groupBy("id_pessoa", F.col("data_transacao").alias("day")).agg(
        F.count("*").alias("n_purchases"),
        F.sum(amount).alias("purchase_value"),
        F.sum(F.when(is_product(VOUCHER), amount)).alias("vale"),
        F.sum(F.when(is_product(DIGITAL), amount)).alias("recarga"),
        F.bool_or(is_product(VOUCHER)).alias("has_vale"),
        F.bool_or(is_product(DIGITAL)).alias("has_recarga"),
    )


def monthly_product_mix(purchases: DataFrame) -> DataFrame:
    """Compute monthly revenue, buyer count, share and growth per product group. IDs and dates may be null."""
    value = F.col("purchase_value")
    product_window = Window.partitionBy("product_group").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(product_window) == F.add_months(
        "month_start", -1
    )
    return (
        purchases.groupBy(
            month_start("data_transacao").alias("month_start"),
            product_group().alias("product_group"),
        )
        .agg(
            F.count("*").alias("n_purchases"),
            sum_money("valor_transacao").alias("purchase_value"),
            F.count_distinct("id_pessoa").alias("n_buyers"),
        )
        .withColumn(
            "value_share",
            ratio(value, F.sum(value).over(Window.partitionBy("month_start"))),
        )
        .withColumn(
            "growth_ratio",
            F.when(is_consecutive, ratio(value, F.lag(value).over(product_window))),
        )
    )


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by product and month of first purchase."""
    first_month = F.min("month").over(Window.partitionBy("id_pessoa", "produto"))
    cohort_size = F.max("n_active").over(Window.partitionBy("produto", "cohort_month"))
    months_since = (month_number("month") - month_number("cohort_month")).alias(
        "months_since"
    )
    return (
        filter_known_products(purchases)
        .groupBy(
            "id_pessoa",
            F.col("produto_padronizado").alias("produto"),
            month_start("data_transacao").alias("month"),
        )
        .agg(F.sum("valor_transacao").alias("value"))
        .withColumn("cohort_month", first_month)
        .groupBy("produto", "cohort_month", months_since)
        .agg(F.count("*").alias("n_active"), sum_money("value").alias("purchase_value"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "produto",
            "cohort_month",
            "months_since",
            "cohort_size",
            "n_active",
            ratio(F.col("n_active"), F.col("cohort_size")).alias("retention"),
            "purchase_value",
        )
    )


def revenue_bridge(purchases: DataFrame) -> DataFrame:
    """Break down each month's revenue change into new, reactivation, expansion, contraction and churn."""
    buyer_window = Window.partitionBy("id_pessoa").orderBy("month")
    month = F.col("month")
    value = F.col("value")
    zero = F.lit(0)
    next_month = F.add_months(month, 1)
    previous_active_month = F.lag(month).over(buyer_window)
    is_retained = previous_active_month == F.add_months(month, -1)

    def build_entry(
        entry_month: Column, kind: Column, previous: Column, current: Column
    ) -> Column:
        return F.struct(
            entry_month.alias("month_start"),
            kind.alias("kind"),
            previous.alias("previous"),
            current.alias("current"),
        )

    active_entry = build_entry(
        month,
        F.when(previous_active_month.isNull(), "new")
        .when(is_retained, "kept")
        .otherwise("returned"),
        F.when(is_retained, F.lag(value).over(buyer_window)).otherwise(zero),
        value,
    )
    churns_next_month = ~F.lead(month).over(buyer_window).eqNullSafe(next_month)
    churn_entry = build_entry(
        next_month, F.when(churns_next_month, "lost"), value, zero
    )

    kind = F.col("kind")
    change = F.col("current") - F.col("previous")
    return (
        purchases.groupBy("id_pessoa", month_start("data_transacao").alias("month"))
        .agg(F.sum("valor_transacao").alias("value"))
        .select(F.array(active_entry, churn_entry).alias("entries"))
        .select(F.inline("entries"))
        .filter(kind.isNotNull())
        .groupBy("month_start")
        .agg(
            sum_money("previous").alias("previous_value"),
            sum_money("current", kind == "new").alias("new_value"),
            sum_money("current", kind == "returned").alias("returned_value"),
            sum_money(change, (kind == "kept") & (change > 0)).alias("growth_value"),
            sum_money(-change, (kind == "kept") & (change < 0)).alias("shrink_value"),
            sum_money("previous", kind == "lost").alias("lost_value"),
            sum_money("current").alias("current_value"),
            *(
                F.count_if(kind == k).alias(f"n_{k}")
                for k in ("new", "returned", "kept", "lost")
            ),
        )
    )


def purchase_cadence(purchases: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute each repeat buyer's median gap between purchase days; flag as overdue after twice that gap."""
    previous_date = F.lag("data_transacao").over(
        Window.partitionBy("id_pessoa").orderBy("data_transacao")
    )
    return (
        purchases.select("id_pessoa", "data_transacao")
        .distinct()
        .withColumn("gap", F.datediff("data_transacao", previous_date))
        .filter(F.col("gap").isNotNull())
        .groupBy("id_pessoa")
        .agg(
            (F.count("*") + 1).alias("n_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            F.datediff(F.lit(as_of), F.max("data_transacao")).alias("recency_days"),
        )
        .withColumn("is_overdue", F.col("recency_days") > 2 * F.col("median_gap_days"))
    )


def rolling_active_buyers(
    purchases: DataFrame, window_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Compute the exact number of buyers active in the trailing ``window_days``, per day and product.

    Avoids exploding each purchase to every day it covers. Each purchase day opens an interval that
    ends at the buyer's next purchase day or on expiry, whichever is first. Interval starts and ends
    become +1 and -1 deltas, and the counts are their running sums.
    """
    day = F.col("day")
    buyer_window = Window.partitionBy("id_pessoa").orderBy(day)

    def get_expiry_date(flag_column: str) -> Column:
        last_purchase_date = F.max(F.when(F.col(flag_column), day)).over(buyer_window)
        return F.greatest(F.date_add(last_purchase_date, window_days), day)

    expiries = {
        "n_active": F.date_add(day, window_days),
        "n_vale": get_expiry_date("has_vale"),
        "n_recarga": get_expiry_date("has_recarga"),
        "n_both": F.least(get_expiry_date("has_vale"), get_expiry_date("has_recarga")),
    }
    intervals = aggregate_buyer_days(purchases).select(
        day,
        *(
            F.least(end, F.lead(day).over(buyer_window)).alias(name)
            for name, end in expiries.items()
        ),
    )
    delta_day = F.col("on")
    deltas = (
        intervals.withColumn("on", F.explode(F.array_distinct(F.array(day, *expiries))))
        .groupBy(delta_day)
        .agg(
            *(
                (
                    F.count_if(delta_day == day) - F.count_if(delta_day == F.col(n))
                ).alias(n)
                for n in expiries
            )
        )
    )
    global_window = Window.orderBy(delta_day)
    return (
        deltas.select(
            delta_day,
            F.date_sub(F.lead(delta_day).over(global_window), 1).alias("until"),
            *(F.sum(name).over(global_window).alias(name) for name in expiries),
        )
        .filter(F.col("n_active") > 0)
        .select(
            F.explode(F.sequence(delta_day, "until")).alias("window_end"), *expiries
        )
    )


def build_spell_fragments(
    purchases: DataFrame, gap_days: int = SPELL_GAP_DAYS
) -> DataFrame:
    """Return one row per buyer with ``fragments``, an array of partial aggregates over fixed date buckets.

    A bucket is too short to contain a gap longer than ``gap_days``, so it never spans two spells.
    """
    date_bucket = F.floor(F.unix_date("data_transacao") / (gap_days + 1))
    fragment = F.struct(
        F.min("data_transacao").alias("first_date"),
        F.max("data_transacao").alias("last_date"),
        F.count("*").alias("n_purchases"),
        sum_money("valor_transacao").alias("purchase_value"),
    )
    fragments = purchases.groupBy("id_pessoa", date_bucket).agg(
        fragment.alias("fragment")
    )
    # Repartition first: a map-side collect_list would add a sort without reducing the shuffled data.
    return (
        fragments.repartition("id_pessoa")
        .groupBy("id_pessoa")
        .agg(F.collect_list("fragment").alias("fragments"))
    )


def merge_spells(fragments: Column, gap_days: int = SPELL_GAP_DAYS) -> Column:
    """Merge a buyer's fragments or spells that overlap or are at most ``gap_days`` apart."""

    def merge_fragment(spells: Column, fragment: Column) -> Column:
        latest = F.try_element_at(spells, F.lit(-1))
        merged = F.struct(
            latest.first_date.alias("first_date"),
            F.greatest(latest.last_date, fragment.last_date).alias("last_date"),
            (latest.n_purchases + fragment.n_purchases).alias("n_purchases"),
            (latest.purchase_value + fragment.purchase_value)
            .cast(MONEY_TOTAL_TYPE)
            .alias("purchase_value"),
        )
        return F.when(
            F.datediff(fragment.first_date, latest.last_date) <= gap_days,
            F.concat(F.slice(spells, 1, F.size(spells) - 1), F.array(merged)),
        ).otherwise(F.concat(spells, F.array(fragment)))

    return F.aggregate(
        F.sort_array(fragments),
        F.array().cast(f"array<{_SPELL_SCHEMA}>"),
        merge_fragment,
    )
