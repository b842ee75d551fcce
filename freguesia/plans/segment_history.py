"""Monthly RFV segment history, segment transitions and segment size forecasts."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freguesia.functions.measures import (
    MONEY_TOTAL_TYPE,
    month_number,
    ratio,
    sum_counts,
)
from freguesia.functions.rfv import DEFAULT_RULES, RfvRules
from freguesia.operators.lookup import count_by
from freguesia.plans import gold

MONTHS_BACK = 12
MONTHS_AHEAD = 12


def _last_ref_date(rules: RfvRules) -> Column:
    return F.lit(rules.as_of.replace(day=1))


def build_monthly_history(
    purchases: DataFrame,
    rules: RfvRules = DEFAULT_RULES,
    months_back: int = MONTHS_BACK,
) -> DataFrame:
    """Score each buyer as of the first of each month, using only purchases before that date.

    Purchases are aggregated once, by the first reference date that includes them. Running totals
    then carry each buyer's measures forward, which avoids duplicating purchases for every month.
    """
    last_ref_date = _last_ref_date(rules)
    month_offset = month_number("data_transacao") + 1 - month_number(last_ref_date)
    monthly_measures = gold.aggregate_measures(
        purchases.filter(F.col("data_transacao") < last_ref_date),
        "id_pessoa",
        F.greatest(month_offset, F.lit(-months_back)).alias("step"),
    )
    buyer_window = Window.partitionBy("id_pessoa").orderBy("step")
    rfv_score = rules.rfv_score(
        F.col("recency_days"), F.col("n_purchases"), F.col("purchase_value")
    )
    return (
        gold.combine_measures_over(monthly_measures, buyer_window)
        .withColumn("next_step", F.lead("step", 1, 1).over(buyer_window))
        .withColumn("offset", F.explode(F.sequence("step", F.col("next_step") - 1)))
        .withColumn("ref_date", F.add_months(last_ref_date, F.col("offset")))
        .select(
            "id_pessoa",
            "ref_date",
            F.datediff("ref_date", "last_date").alias("recency_days"),
            "n_purchases",
            F.col("purchase_value").cast(MONEY_TOTAL_TYPE),
        )
        .withColumn("rfv_score", rfv_score)
        .withColumn("cluster_rfv", rules.segment(F.col("rfv_score")))
    )


def _get_buyer_transitions(history: DataFrame) -> DataFrame:
    previous_segment = F.lag("cluster_rfv").over(
        Window.partitionBy("id_pessoa").orderBy("ref_date")
    )
    return history.select(
        "id_pessoa",
        "ref_date",
        previous_segment.alias("from_cluster"),
        F.col("cluster_rfv").alias("to_cluster"),
    )


def count_transitions(
    history: DataFrame, rules: RfvRules = DEFAULT_RULES, months_back: int = MONTHS_BACK
) -> DataFrame:
    """Count buyers per month and segment transition. New buyers count as coming from the lowest segment."""
    origin = F.coalesce("from_cluster", F.lit(rules.segments[-1].name)).alias(
        "from_cluster"
    )
    origin_window = Window.partitionBy("ref_date", "from_cluster")
    return (
        _get_buyer_transitions(history)
        .filter(F.col("ref_date") > F.add_months(_last_ref_date(rules), -months_back))
        .groupBy("ref_date", origin, "to_cluster")
        .agg(F.count("*").alias("n_buyers"))
        .withColumn(
            "move_share",
            ratio(F.col("n_buyers"), F.sum("n_buyers").over(origin_window)),
        )
    )


def forecast_segments(
    history: DataFrame,
    customers: DataFrame,
    rules: RfvRules = DEFAULT_RULES,
    months_ahead: int = MONTHS_AHEAD,
) -> DataFrame:
    """Forecast buyer counts per tier and segment with a Markov chain fitted to the observed monthly transitions."""
    states = [segment.name for segment in rules.segments[:-1]]
    transition_counts = count_by(
        _get_buyer_transitions(history).join(
            customers.select("id_pessoa", "nivel_cliente"), "id_pessoa"
        ),
        "nivel_cliente",
        "from_cluster",
        "to_cluster",
        (F.col("ref_date") == _last_ref_date(rules)).alias("is_now"),
    )

    def transition_probability(origin: str, target: str) -> Column:
        matches_origin = F.col("from_cluster") == origin
        matches_transition = matches_origin & (F.col("to_cluster") == target)
        observed_rate = ratio(
            sum_counts("n_rows", matches_transition),
            sum_counts("n_rows", matches_origin),
        )
        return F.coalesce(observed_rate, F.lit(float(origin == target)))

    current_counts = [
        sum_counts("n_rows", F.col("is_now") & (F.col("to_cluster") == s))
        for s in states
    ]
    tiers = transition_counts.groupBy("nivel_cliente").agg(
        F.array(*current_counts).cast("array<double>").alias("now"),
        F.array(
            *(
                F.array(*(transition_probability(o, target) for o in states))
                for target in states
            )
        ).alias("into"),
    )

    def apply_transitions(buyer_counts: Column, _: Column) -> Column:
        def expected_count(probabilities: Column) -> Column:
            return reduce(
                operator.add,
                (buyer_counts[i] * probabilities[i] for i in range(len(states))),
            )

        return F.transform("into", expected_count)

    expected_buyers = F.aggregate(
        F.array_repeat(F.lit(0), F.col("months_ahead")), F.col("now"), apply_transitions
    )
    return tiers.withColumn(
        "months_ahead", F.explode(F.sequence(F.lit(0), F.lit(months_ahead)))
    ).select(
        "nivel_cliente",
        "months_ahead",
        F.explode(F.map_from_arrays(F.lit(states), expected_buyers)).alias(
            "cluster_rfv", "expected_buyers"
        ),
    )
