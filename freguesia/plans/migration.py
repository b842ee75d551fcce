"""Customer migration from the voucher to the digital product: adoption, timing and revenue impact.

``purchases`` must have non-null ids and dates. Window functions run over one row per buyer and day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freguesia.functions.measures import MONEY_TOTAL_TYPE, month_start, ratio, sum_money
from freguesia.functions.rfv import AS_OF
from freguesia.plans.activity import aggregate_buyer_days, filter_known_products
from freguesia.plans.transactions import DIGITAL, VOUCHER, is_product

IMPACT_DAYS = 90
VOUCHER_FIRST_STATUSES = ("vale_only", "migrated", "uses_both")
# Voucher buyers inactive for longer than this need reactivation before they can be converted.
PROSPECT_DAYS = 120


def migration_status(purchases: DataFrame) -> DataFrame:
    """Return each buyer's migration status, with first and last purchase dates and spend per product."""
    product_filters = {"vale": is_product(VOUCHER), "recarga": is_product(DIGITAL)}
    date_aggs = [
        agg_fn(F.when(condition, F.col("data_transacao"))).alias(f"{prefix}_{name}")
        for name, condition in product_filters.items()
        for prefix, agg_fn in (("first", F.min), ("last", F.max))
    ]
    value_aggs = [
        sum_money("valor_transacao", condition).alias(f"{n}_value")
        for n, condition in product_filters.items()
    ]
    first_digital = F.col("first_recarga")
    status = (
        F.when(first_digital.isNull(), "vale_only")
        .when(F.col("first_vale").isNull(), "recarga_only")
        .when(first_digital <= F.col("first_vale"), "recarga_first")
        .when(F.col("last_vale") <= first_digital, "migrated")
        .otherwise("uses_both")
    )
    buyer_summary = (
        filter_known_products(purchases)
        .groupBy("id_pessoa")
        .agg(*date_aggs, *value_aggs)
    )
    return buyer_summary.withColumn("status", status)


def progress_by_city(
    purchases: DataFrame, customers: DataFrame, as_of: date = AS_OF
) -> DataFrame:
    """Summarise digital adoption and remaining prospects among voucher buyers by city and tier.

    Purchases after ``as_of`` are excluded. Prospects are voucher-only buyers active within ``PROSPECT_DAYS``.
    """
    buyer_status = migration_status(
        purchases.filter(F.col("data_transacao") <= F.lit(as_of))
    )
    has_adopted = F.col("status") != "vale_only"
    is_prospect = ~has_adopted & (
        F.datediff(F.lit(as_of), "last_vale") <= PROSPECT_DAYS
    )
    return (
        buyer_status.filter(F.col("status").isin(*VOUCHER_FIRST_STATUSES))
        .join(customers, "id_pessoa")
        .groupBy(F.col("cidade_padronizada").alias("cidade"), "nivel_cliente")
        .agg(
            F.count("*").alias("n_voucher_buyers"),
            F.count_if(has_adopted).alias("n_adopters"),
            F.count_if(F.col("status") == "migrated").alias("n_migrated"),
            ratio(F.count_if(has_adopted), F.count("*")).alias("adoption_rate"),
            F.count_if(is_prospect).alias("n_prospects"),
            sum_money("vale_value", is_prospect).alias("prospect_value"),
        )
    )


def revenue_impact(
    purchases: DataFrame, window_days: int = IMPACT_DAYS, as_of: date = AS_OF
) -> DataFrame:
    """Compare each adopter's spend in the ``window_days`` before and starting on their first digital purchase."""
    buyer_window = Window.partitionBy("id_pessoa")
    day_offset = F.datediff("day", "adoption_date")
    in_pre_period = day_offset.between(-window_days, -1)
    in_post_period = day_offset.between(0, window_days - 1)
    value_change = F.col("vale_after") + F.col("recarga_after") - F.col("vale_before")
    return (
        aggregate_buyer_days(filter_known_products(purchases))
        .withColumns(
            {
                "first_vale": F.min(F.when(F.col("has_vale"), F.col("day"))).over(
                    buyer_window
                ),
                "adoption_date": F.min(F.when(F.col("has_recarga"), F.col("day"))).over(
                    buyer_window
                ),
            }
        )
        .filter(F.col("first_vale") < F.col("adoption_date"))
        .groupBy("id_pessoa", "adoption_date")
        .agg(
            sum_money("vale", in_pre_period).alias("vale_before"),
            sum_money("vale", in_post_period).alias("vale_after"),
            sum_money("recarga", in_post_period).alias("recarga_after"),
        )
        .withColumns(
            {
                "value_change": value_change.cast(MONEY_TOTAL_TYPE),
                "is_complete": F.date_add("adoption_date", window_days - 1)
                <= F.lit(as_of),
            }
        )
    )


def time_to_adoption(purchases: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute the Kaplan-Meier curve of days from first voucher purchase to first digital purchase.

    Buyers who have not adopted by ``as_of`` are censored. The curve has one row per distinct
    duration, so the date range bounds the size of the unpartitioned windows.
    """
    has_adopted = F.col("first_recarga").isNotNull()
    duration = F.datediff(F.coalesce("first_recarga", F.lit(as_of)), "first_vale")
    duration_window = Window.orderBy("duration_days")
    n_removed = F.col("n_adopted") + F.col("n_censored")
    return (
        migration_status(purchases.filter(F.col("data_transacao") <= F.lit(as_of)))
        .filter(F.col("status").isin(*VOUCHER_FIRST_STATUSES))
        .groupBy(duration.alias("duration_days"))
        .agg(
            F.count_if(has_adopted).alias("n_adopted"),
            F.count_if(~has_adopted).alias("n_censored"),
        )
        .select(
            "duration_days",
            F.sum(n_removed)
            .over(Window.orderBy(F.desc("duration_days")))
            .alias("n_at_risk"),
            "n_adopted",
            "n_censored",
        )
        .withColumn(
            "survival",
            F.product(1 - F.col("n_adopted") / F.col("n_at_risk")).over(
                duration_window
            ),
        )
    )


def switch_matrix(purchases: DataFrame) -> DataFrame:
    """Build the monthly matrix of basket transitions between each buyer's consecutive purchase days."""
    buyer_window = Window.partitionBy("id_pessoa").orderBy("day")
    basket = (
        F.when(~F.col("has_recarga"), "vale")
        .when(~F.col("has_vale"), "recarga")
        .otherwise("both")
    )
    transition_keys = ["month_start", "from_basket", "to_basket"]
    return (
        aggregate_buyer_days(filter_known_products(purchases))
        .select(
            "id_pessoa",
            month_start("day").alias("month_start"),
            F.lag(basket).over(buyer_window).alias("from_basket"),
            basket.alias("to_basket"),
            F.datediff("day", F.lag("day").over(buyer_window)).alias("gap"),
        )
        .filter(F.col("from_basket").isNotNull())
        .groupBy("id_pessoa", *transition_keys)
        .agg(F.count("*").alias("n_steps"), F.sum("gap").alias("gap"))
        .groupBy(*transition_keys)
        .agg(
            F.sum("n_steps").alias("n_steps"),
            F.count("*").alias("n_buyers"),
            ratio(F.sum("gap"), F.sum("n_steps")).alias("mean_gap_days"),
        )
    )
