"""Reports and campaign lists built from scored customers.

Throughout this module, ``scored_df`` is the output of :func:`freguesia.plans.gold.score_customers`.
"""

import operator
from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freguesia.functions.coercion import MONEY_TYPE
from freguesia.functions.measures import MONEY_TOTAL_TYPE, ratio, sum_money
from freguesia.functions.rfv import AT_RISK, DORMANT, INACTIVE, DEFAULT_RULES, RfvRules
from freguesia.operators.cleaning import compute_once
from freguesia.operators.lookup import count_by
from freguesia.operators.ranking import (
    exact_quantile,
    add_running_totals,
    add_value_positions,
)
from freguesia.plans.gold import OVERALL, PER_PRODUCT

MEASURE_COLUMNS = {
    "recency": OVERALL.recency,
    "frequency": OVERALL.frequency,
    "value": OVERALL.value,
}
LAPSING_SEGMENTS = (AT_RISK.name, DORMANT.name, INACTIVE.name)
REACTIVATION_SIZE = 1000
CAMPAIGN, CONTROL_ONE_IN = "campaign", 10

# Cumulative revenue share thresholds for ABC classes A and B. The remaining customers are class C.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def buyers(scored_df: DataFrame) -> DataFrame:
    return scored_df.filter(F.col(OVERALL.frequency) > 0)


def product_engagement(cube: DataFrame) -> DataFrame:
    """Compare buyers' product-level and overall RFV scores, per product and product segment."""
    return (
        cube.filter(F.col(PER_PRODUCT.frequency) > 0)
        .groupBy("produto", PER_PRODUCT.segment)
        .agg(
            F.count("*").alias("n_customers"),
            sum_money(PER_PRODUCT.value).alias("product_value"),
            F.avg(PER_PRODUCT.rfv_score).alias("mean_product_score"),
            F.avg(OVERALL.rfv_score).alias("mean_overall_score"),
            F.count_if(F.col(OVERALL.segment) != F.col(PER_PRODUCT.segment)).alias(
                "n_higher_overall"
            ),
        )
    )


def build_daily_summary(daily_cubes: DataFrame) -> DataFrame:
    """Aggregate customers, cube rows, purchases and value per ``ingest_date`` and overall segment."""
    return daily_cubes.groupBy("ingest_date", OVERALL.segment).agg(
        F.count_distinct("id_pessoa").alias("n_customers"),
        F.count("*").alias("n_cube_rows"),
        F.sum(PER_PRODUCT.frequency).alias("n_purchases"),
        sum_money(PER_PRODUCT.value).alias("purchase_value"),
    )


def build_playbook(scored_df: DataFrame, rules: RfvRules = DEFAULT_RULES) -> DataFrame:
    """Return the customer count, revenue and suggested action for each segment."""
    return (
        scored_df.groupBy(OVERALL.segment)
        .agg(
            F.count("*").alias("n_customers"),
            sum_money(OVERALL.value).alias("purchase_value"),
        )
        .withColumn("suggested_action", rules.action(F.col(OVERALL.segment)))
    )


def build_reactivation_list(
    scored_df: DataFrame,
    size: int = REACTIVATION_SIZE,
    segments: Sequence[str] = LAPSING_SEGMENTS,
    rules: RfvRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top ``size`` lapsing customers to reactivate, ranked by value and then recency."""
    sort_order = (
        F.desc(OVERALL.value),
        F.asc_nulls_last(OVERALL.recency),
        F.asc("id_pessoa"),
    )
    return (
        compute_once(scored_df, {"is_lapsing": F.col(OVERALL.segment).isin(*segments)})
        .filter("is_lapsing")
        .orderBy(*sort_order)
        .limit(size)
        .select(
            F.row_number().over(Window.orderBy(*sort_order)).alias("priority_no"),
            "id_pessoa",
            OVERALL.segment,
            OVERALL.value,
            OVERALL.recency,
            rules.action(F.col(OVERALL.segment)).alias("suggested_action"),
        )
    )


def project_segment_changes(
    scored_df: DataFrame, rules: RfvRules = DEFAULT_RULES
) -> DataFrame:
    """Project each customer's next downgrade without a purchase, and their segment after one average purchase.

    Without purchases only recency changes, so a downgrade happens the day after a recency threshold, or never.
    """
    recency, frequency, value = map(
        F.col, (OVERALL.recency, OVERALL.frequency, OVERALL.value)
    )

    def project_downgrade(threshold: int) -> Column:
        segment = rules.segment(
            rules.recency_score(F.lit(threshold + 1)) + F.col("lasting_score")
        )
        day = F.date_add(F.lit(rules.as_of), threshold + 1 - recency)
        is_downgrade = (recency <= threshold) & (segment != F.col(OVERALL.segment))
        return F.when(
            is_downgrade,
            F.struct(
                day.alias("downgrade_date"), segment.alias("cluster_after_downgrade")
            ),
        )

    mean_cents = F.expr(f"{OVERALL.value} * 100 div greatest({OVERALL.frequency}, 1)")
    score_after_purchase = rules.rfv_score(
        F.least(recency, F.lit(0)), frequency + 1, value + F.col("usual_amount")
    )
    return (
        scored_df.withColumn(
            "lasting_score", F.col(OVERALL.f_score) + F.col(OVERALL.v_score)
        )
        .withColumn("drop", F.coalesce(*map(project_downgrade, rules.max_recency_days)))
        .withColumn("usual_amount", (mean_cents * Decimal("0.01")).cast(MONEY_TYPE))
        .withColumn("next_score", score_after_purchase)
        .select(
            "id_pessoa",
            OVERALL.segment,
            "drop.*",
            "usual_amount",
            rules.segment(F.col("next_score")).alias("cluster_after_purchase"),
        )
    )


def build_segment_rollup(scored_df: DataFrame) -> DataFrame:
    """Aggregate customers by city, tier and segment, then cube the aggregates to get every subtotal."""
    grouping_flags = {
        "cidade": "by_cidade",
        "nivel_cliente": "by_nivel",
        OVERALL.segment: "by_cluster",
    }
    base_aggregates = scored_df.groupBy(
        F.col("cidade_padronizada").alias("cidade"), "nivel_cliente", OVERALL.segment
    ).agg(
        F.count("*").alias("n_customers"),
        F.sum(OVERALL.frequency).alias("n_purchases"),
        F.sum(OVERALL.value).alias("purchase_value"),
        F.sum(OVERALL.recency).alias("recency_sum"),
        F.count(OVERALL.recency).alias("n_dated"),
    )
    totals = {
        "n_customers": F.sum("n_customers"),
        "n_purchases": F.sum("n_purchases"),
        "purchase_value": sum_money("purchase_value"),
        "mean_recency_days": ratio(F.sum("recency_sum"), F.sum("n_dated")),
    }
    return (
        base_aggregates.cube(*grouping_flags)
        .agg(
            *(
                (F.grouping(column) == 0).alias(flag)
                for column, flag in grouping_flags.items()
            ),
            *(total.alias(name) for name, total in totals.items()),
        )
        .select(*grouping_flags.values(), *grouping_flags, *totals)
    )


def unpivot_measures(scored_df: DataFrame) -> DataFrame:
    """Unpivot buyers' recency, frequency and value into ``measure_name`` and ``value``, dropping nulls."""
    measures = (
        F.col(c).cast("decimal(21,2)").alias(name)
        for name, c in MEASURE_COLUMNS.items()
    )
    return (
        buyers(scored_df)
        .select(*measures)
        .unpivot([], list(MEASURE_COLUMNS), "measure_name", "value")
        .filter(F.col("value").isNotNull())
    )


def quintile_edges(scored_df: DataFrame) -> DataFrame:
    """Return the four exact quintile edges of each measure as ``measure_name``, ``edge_no`` and ``edge``."""
    histogram = count_by(unpivot_measures(scored_df), "measure_name", "value")
    return (
        add_value_positions(histogram, ["measure_name"], "value")
        .groupBy("measure_name")
        .agg(
            F.array(*(exact_quantile("value", k, 5) for k in range(1, 5))).alias(
                "edges"
            )
        )
        .select("measure_name", F.posexplode("edges").alias("position", "edge"))
        .select("measure_name", (F.col("position") + 1).alias("edge_no"), "edge")
    )


def rescore(
    scored_df: DataFrame,
    edges: Mapping[str, Sequence[Decimal]],
    rules: RfvRules = DEFAULT_RULES,
) -> DataFrame:
    """Recompute each buyer's scores and segment from the given bin edges, alongside their current segment."""

    def count_edges_below(measure: str) -> Column:
        exceeded = (
            (F.col(MEASURE_COLUMNS[measure]) > e).cast("int")
            for e in edges.get(measure, ())
        )
        return reduce(operator.add, exceeded, F.lit(0))

    r_score = F.when(F.col(OVERALL.recency).isNull(), 1).otherwise(
        5 - count_edges_below("recency")
    )
    rfv_score = F.col("r_score") + F.col("f_score") + F.col("v_score")
    return (
        buyers(scored_df)
        .withColumns(
            {
                "r_score": r_score,
                "f_score": 1 + count_edges_below("frequency"),
                "v_score": 1 + count_edges_below("value"),
            }
        )
        .select(
            "id_pessoa",
            "r_score",
            "f_score",
            "v_score",
            rules.segment(rfv_score).alias("calibrated_cluster"),
            OVERALL.segment,
        )
    )


def revenue_concentration(scored_df: DataFrame) -> DataFrame:
    """Rank all buyers by value and add cumulative revenue and an ABC class."""
    value = F.col(OVERALL.value)
    ranked_df = add_running_totals(
        buyers(scored_df).select("id_pessoa", OVERALL.value, OVERALL.segment),
        group_by=[],
        order_by=[value.desc(), "id_pessoa"],
        amounts={"buyers": F.lit(1), "value": value},
    )
    preceding_total = F.col("running_value") - value
    total = F.col("total_value").cast(MONEY_TOTAL_TYPE)
    value_class = (
        F.when(preceding_total < total * CLASS_A_SHARE, "A")
        .when(preceding_total < total * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked_df.withColumn(
        "running_value", F.col("running_value").cast(MONEY_TOTAL_TYPE)
    ).select(
        "id_pessoa",
        F.col("running_buyers").alias("rank_no"),
        OVERALL.value,
        OVERALL.segment,
        F.col("running_value").alias("cumulative_value"),
        ratio(F.col("running_value"), total).alias("cumulative_share"),
        value_class.alias("value_class"),
    )


def assign_arms(
    scored_df: DataFrame, campaign: str = CAMPAIGN, control_one_in: int = CONTROL_ONE_IN
) -> DataFrame:
    """Assign exactly one in ``control_one_in`` customers per segment, rounded up, to the control group.

    Customers are ordered by a hash of the campaign name and their id, so the split is deterministic,
    independent of customer attributes, and different for each campaign.
    """
    hashed_df = scored_df.select(
        "id_pessoa",
        OVERALL.segment,
        F.xxhash64(F.lit(campaign), "id_pessoa").alias("draw"),
    )
    ranked_df = add_running_totals(
        hashed_df, [OVERALL.segment], ["draw", "id_pessoa"], {"customers": F.lit(1)}
    )
    is_control = (F.col("running_customers") - 1) * control_one_in < F.col(
        "total_customers"
    )
    arm = F.when(is_control, "control").otherwise("campaign")
    return ranked_df.select("id_pessoa", OVERALL.segment, arm.alias("arm"))
