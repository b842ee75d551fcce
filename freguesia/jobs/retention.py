"""Jobs that analyze retention and migration from the voucher to the digital product."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freguesia.functions.rfv import AS_OF
from freguesia.jobs.inputs import CONTACTS, Inputs, Outputs
from freguesia.plans import activity, campaigns, estimates, migration, tiers
from freguesia.runtime import run_concurrently


def _read_product_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).traceable_purchases(with_products=True)


def product_migration_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each buyer by their stage of migration to the digital product.

    Returns one row per buyer of either product: single product, digital first, fully migrated, or using both.
    """
    return migration.migration_status(_read_product_purchases(spark, data_dir))


def migration_by_city(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Report digital migration progress and the remaining opportunity by city and tier.

    Returns one row per city and tier, covering current customers who started with the voucher.
    """
    purchases_df, customers_df = run_concurrently(
        spark,
        lambda: _read_product_purchases(spark, data_dir),
        lambda: Inputs(spark, data_dir).customers(with_cities=True),
    )
    return migration.progress_by_city(purchases_df, customers_df, as_of)


def migration_revenue_impact(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    window_days: int = migration.IMPACT_DAYS,
) -> DataFrame:
    """Compare each adopter's spend in the 90 days before and after adoption.

    Returns one row per buyer who started with the voucher. ``is_complete`` is true once the second window has ended.
    """
    return migration.revenue_impact(
        _read_product_purchases(spark, data_dir), window_days, as_of
    )


def migration_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate time to adoption for voucher buyers, treating non-adopters as right-censored.

    Returns one row per duration in days. ``survival`` is the share that has not yet adopted by then.
    """
    return migration.time_to_adoption(_read_product_purchases(spark, data_dir), as_of)


def product_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, how often buyers stay with a product or switch.

    A transition links a buyer's consecutive purchase dates. Returns one row per month and pair of baskets.
    """
    return migration.switch_matrix(_read_product_purchases(spark, data_dir))


def monthly_product_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each product's monthly revenue, buyers, share and growth.

    Returns one row per month and product. Unmatched products count as 'other'; undated purchases have a null month.
    """
    return activity.monthly_product_mix(
        Inputs(spark, data_dir).purchases(with_products=True)
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare retention across products, with cohorts defined by month of first purchase.

    Returns one row per product, cohort and month offset, with the share of the cohort that bought it that month.
    """
    return activity.cohort_retention(_read_product_purchases(spark, data_dir))


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the month-over-month revenue change by buyer activity.

    Returns one row per month: current = previous + new + returned + growth - shrink - lost.
    """
    return activity.revenue_bridge(Inputs(spark, data_dir).traceable_purchases())


def purchase_cadence(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each buyer's typical purchase interval and flag overdue buyers.

    Returns one row per buyer with at least two purchase dates. Overdue means inactive for over twice the median gap.
    """
    return activity.purchase_cadence(
        Inputs(spark, data_dir).traceable_purchases(), as_of
    )


def rolling_active_buyers(
    spark: SparkSession, data_dir: str, window_days: int = activity.ACTIVE_DAYS
) -> DataFrame:
    """Count, per day, the active buyers of each product and of both over a rolling 30-day window.

    Counts are exact and extend 29 days past the last purchase.
    """
    return activity.rolling_active_buyers(
        _read_product_purchases(spark, data_dir), window_days
    )


def approx_active_buyers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers per store and month, with subtotals from stored sketches.

    ``grain`` is the aggregation level. Purchase counts are exact; buyer counts have a standard error of about 1%.
    """
    sketches_df = estimates.buyer_sketches(
        Inputs(spark, data_dir).traceable_purchases()
    )
    return estimates.estimate_buyer_subtotals(
        Outputs(spark, out_dir).table("buyer_sketches").replace(sketches_df)
    )


def spend_by_tier_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the customer's tier as of the purchase date.

    Returns one row per month and tier. A purchase before the customer's first known tier has a null tier.
    """
    inputs = Inputs(spark, data_dir)
    return tiers.spend_by_tier(
        inputs.traceable_purchases(),
        tiers.extract_tier_events(inputs.loadable_snapshots()),
    )


def tier_change_effect(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    window_days: int = tiers.EFFECT_DAYS,
) -> DataFrame:
    """Compare purchases in the 60 days before and after each tier change.

    Returns one row per upgrade or downgrade. ``is_complete`` is true once the second window has ended.
    """
    inputs = Inputs(spark, data_dir)
    tier_events_df = tiers.extract_tier_events(inputs.loadable_snapshots())
    return tiers.tier_change_effect(
        inputs.traceable_purchases(), tier_events_df, window_days, as_of
    )


def campaign_effect(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    window_days: int = campaigns.WINDOW_DAYS,
    contacts: DataFrame | None = None,
) -> DataFrame:
    """Estimate each campaign's uplift in returning customers and spend relative to its control group.

    ``contacts`` defaults to the ``campaign_contacts`` table and has ``id_pessoa``, ``campaign``, ``arm`` and
    ``contact_date``. Returns one row per campaign, with both lifts, their standard errors and incremental revenue.
    """
    inputs = Inputs(spark, data_dir)
    contacts = inputs.read(CONTACTS) if contacts is None else contacts
    return campaigns.estimate_uplift(
        contacts, inputs.traceable_purchases(), window_days, as_of
    )
