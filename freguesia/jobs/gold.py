"""Jobs that score customers and report on the segments."""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.functions.rfv import DEFAULT_RULES, RfvRules
from freguesia.jobs.inputs import Inputs, Outputs
from freguesia.plans import (
    checks,
    corrections,
    estimates,
    gold,
    incremental,
    publishing,
    segment_history,
    segments,
    stores,
    transactions,
)
from freguesia.plans.gold import OVERALL
from freguesia.runtime import checkpoint, run_concurrently

# Deliveries on or after this date are loaded incrementally; earlier ones form the initial load.
INCREMENT_START = date(2024, 1, 1)


def rfv_cube(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RfvRules = DEFAULT_RULES,
) -> DataFrame:
    """Score and segment every customer, per product and overall, and overwrite the stored cube.

    Returns one row per customer and purchased product; customers with no purchases get one row with no product.
    Columns ending in ``_prod`` cover that product; the others cover all of the customer's purchases.
    """
    cube_df = gold.rfv_cube(*Inputs(spark, data_dir).gold_inputs(), rules)
    return Outputs(spark, out_dir).table(checks.RFV_CUBE).replace(cube_df)


def rfv_by_customer(
    spark: SparkSession, data_dir: str, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Compute one overall score and segment per customer.

    The values equal the cube's overall columns, but require no city or product matching.
    """
    return Inputs(spark, data_dir).scored_customers(rules).select("id_pessoa", *OVERALL)


def customer_volume_pivot(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the pivot table of each customer's total volume and volume per product.

    The total includes other and missing products, so it can exceed the sum of the two product columns.
    """
    pivot_df = gold.build_volume_pivot(*Inputs(spark, data_dir).gold_inputs())
    return Outputs(spark, out_dir).table(checks.VOLUME_PIVOT).replace(pivot_df)


def rfv_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RfvRules = DEFAULT_RULES,
    increment_start: date = INCREMENT_START,
) -> DataFrame:
    """Merge deliveries since the last run into the stored scores without reprocessing history.

    The first run initialises the table from the deliveries before ``increment_start``.
    """
    ledger_df = Inputs(spark, data_dir).ledger
    table = Outputs(spark, out_dir).table("product_scores")
    if not table.exists():
        incremental.merge_deliveries(
            table,
            transactions.filter_by_ingest_date(ledger_df, None, increment_start),
            rules,
        )
    return incremental.merge_deliveries(table, ledger_df, rules)


def product_engagement(
    spark: SparkSession, data_dir: str, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Compare customers' per-product engagement with their overall engagement.

    Returns one row per product and product segment. ``n_higher_overall`` counts customers who appear lapsed
    for this product but rank higher overall because they buy another.
    """
    inputs = Inputs(spark, data_dir)
    cube_df = gold.score_products(
        *run_concurrently(spark, inputs.customers, inputs.product_breakdown), rules
    )
    return segments.product_engagement(cube_df)


def segment_playbook(
    spark: SparkSession, data_dir: str, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Report each segment's size, revenue and recommended action.

    Returns one row per non-empty overall segment.
    """
    return segments.build_playbook(
        Inputs(spark, data_dir).scored_customers(rules), rules
    )


def reactivation_priority(
    spark: SparkSession,
    data_dir: str,
    rules: RfvRules = DEFAULT_RULES,
    size: int = segments.REACTIVATION_SIZE,
) -> DataFrame:
    """Select the top ``size`` lapsing customers for reactivation (1,000 by default).

    Customers in the three lowest segments are ranked by value, then recency, each with a recommended action.
    """
    return segments.build_reactivation_list(
        Inputs(spark, data_dir).scored_customers(rules), size, rules=rules
    )


def segment_outlook(
    spark: SparkSession, data_dir: str, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Project each customer's next segment downgrade and their segment after one more purchase.

    Returns one row per customer, for scheduling reminders. ``downgrade_date`` is null if inactivity alone
    would not change the segment.
    """
    return segments.project_segment_changes(
        Inputs(spark, data_dir).scored_customers(rules), rules
    )


def rfv_restated(
    spark: SparkSession, data_dir: str, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Rescore customers after deduplicating re-sent rows, netting refunds and recovering missing amounts.

    Returns one row per customer with the size of each correction, showing whose segment is affected by data
    quality issues.
    """
    inputs = Inputs(spark, data_dir)
    return corrections.restate_scores(
        inputs.customers(), transactions.clean_transactions(inputs.ledger), rules
    )


def segment_rollup(
    spark: SparkSession, data_dir: str, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate customers by city, tier and segment, including all subtotals.

    The ``by_`` flags identify each row's grouping columns, since a null city or tier is also a valid group.
    """
    return segments.build_segment_rollup(
        Inputs(spark, data_dir).scored_customers(rules, with_cities=True)
    )


def rfv_band_calibration(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RfvRules = DEFAULT_RULES,
) -> DataFrame:
    """Rescore buyers using exact quintiles of the customer base to show whose segment would change.

    Returns one row per customer with a purchase. The twelve quintile edges are saved for use as new bands.
    """
    buyers_df = checkpoint(segments.buyers(rfv_by_customer(spark, data_dir, rules)))
    table = Outputs(spark, out_dir).table("quintile_edges")
    edges_by_measure = defaultdict(list)
    for row in publishing.report(
        table, segments.quintile_edges(buyers_df), "Quintile edges"
    ).collect():
        edges_by_measure[row.measure_name].append(row.edge)
    return segments.rescore(buyers_df, edges_by_measure, rules)


def approx_rfv_percentiles(
    spark: SparkSession, data_dir: str, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Compute approximate percentiles of recency, frequency, value and amount to help calibrate the bands.

    Returns one row per measure and percentile. Each estimate is an observed value with at most 0.05% rank error.
    """
    inputs = Inputs(spark, data_dir)
    amounts_df = inputs.purchases().select(
        F.lit("amount").alias("measure_name"), F.col("valor_transacao").alias("value")
    )
    rfv_percentiles_df = estimates.estimate_percentiles(
        segments.unpivot_measures(inputs.scored_customers(rules))
    )
    return rfv_percentiles_df.unionByName(estimates.estimate_percentiles(amounts_df))


def rfv_monthly_history(
    spark: SparkSession, data_dir: str, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Compute every buyer's point-in-time score at the start of each of thirteen months.

    Returns one row per buyer (registered or not) and month start, using only purchases before that date.
    """
    return segment_history.build_monthly_history(
        Inputs(spark, data_dir).traceable_purchases(), rules
    )


def segment_transitions(
    spark: SparkSession, data_dir: str, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Count buyers' month-to-month segment transitions.

    Returns one row per month and segment pair, including self-transitions. New buyers are counted as moving
    from the lowest segment.
    """
    return segment_history.count_transitions(
        rfv_monthly_history(spark, data_dir, rules), rules
    )


def segment_forecast(
    spark: SparkSession, data_dir: str, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Forecast each tier's segment distribution for a year from historical transition rates.

    Returns one row per tier, forecast month and segment. No new buyers are added, so tier totals are constant.
    """
    history_df = rfv_monthly_history(spark, data_dir, rules)
    return segment_history.forecast_segments(
        history_df, Inputs(spark, data_dir).customers(), rules
    )


def revenue_concentration(
    spark: SparkSession, data_dir: str, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Rank all buyers by value and compute cumulative revenue shares (ABC analysis).

    Class A accounts for the first 80% of revenue, B for the next 15% and C for the rest.
    """
    return segments.revenue_concentration(
        Inputs(spark, data_dir).scored_customers(rules)
    )


def store_scorecard(
    spark: SparkSession, data_dir: str, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Compare stores on sales, digital adoption and buyer segments.

    Returns one row per store code. Buyers count towards every store they used, with their segment computed
    across all stores.
    """
    inputs = Inputs(spark, data_dir)
    return stores.build_scorecard(
        inputs.purchases(with_products=True), inputs.customers(), rules
    )


def campaign_holdout(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RfvRules = DEFAULT_RULES,
    campaign: str = segments.CAMPAIGN,
    one_in: int = segments.CONTROL_ONE_IN,
) -> DataFrame:
    """Split each segment into a treatment group and a reproducible random control group (10% by default).

    Returns one row per customer and writes CSV lists partitioned by segment and arm. Each ``campaign`` name
    produces a different control group.
    """
    assignments_df = segments.assign_arms(
        Inputs(spark, data_dir).scored_customers(rules), campaign, one_in
    )
    return (
        Outputs(spark, out_dir)
        .csv("campaign_lists")
        .replace(assignments_df, partition_by=[OVERALL.segment, "arm"])
    )
