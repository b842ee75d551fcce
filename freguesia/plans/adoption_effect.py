"""Estimate the effect of digital product adoption on customer spending and retention.

Adopters are more active at baseline, and adoption is itself a purchase, so a naive comparison with all
other customers overstates the effect. Here an *observation* is a purchase day of a voucher customer who
has not previously adopted. Observations where the customer adopts are compared with observations where a
similar customer does not: same quarter, tier and recency, and the same buckets of purchase days and
spending in each of the two preceding periods. This is risk-set matching (Li, Propert and Rosenbaum, 2001)
on coarsened covariates (Iacus, King and Porro, 2012). It needs only aggregates, with no pairwise matching
of customers.

Some controls adopt during the follow-up. Excluding them would leave only the less active controls,
so they are kept, and the difference is scaled up to account for the share of the follow-up that controls
spend as adopters (a Wald ratio). This assumes the effect is proportional to the time since adoption.

The estimate is causal only if there is no unmeasured confounding. The placebo outcome is spending in the
period before the two matching periods. It is not matched on and cannot be affected by adoption, so all rows
are marked ``is_validated`` only if the placebo's confidence interval contains 0.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freguesia.functions.measures import ratio
from freguesia.functions.rfv import AS_OF
from freguesia.operators.lookup import Lookup
from freguesia.plans.activity import aggregate_buyer_days, filter_known_products
from freguesia.plans.tiers import with_tier_as_of
from freguesia.runtime import checkpoint

WINDOW_DAYS = 90
PLACEBO = "placebo_earlier_spending"
OUTCOMES = ("spending", "purchase_days", "retained", PLACEBO)
_Z_95 = 1.959964


def build_observations(
    purchases: DataFrame,
    tier_events: DataFrame,
    window_days: int = WINDOW_DAYS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Return one row per observation with a complete follow-up: ``id_pessoa``, ``adopts``, ``stratum``, the
    outcomes and ``exposure`` (the share of the follow-up that the customer spends as an adopter).
    """
    buyer_window = Window.partitionBy("id_pessoa").orderBy("day_no")
    history_window = buyer_window.rangeBetween(Window.unboundedPreceding, -1)

    def count_purchase_days(start: int, end: int) -> Column:
        return F.count("*").over(buyer_window.rangeBetween(start, end))

    def sum_spend(start: int, end: int) -> Column:
        return F.coalesce(
            F.sum("spent").over(buyer_window.rangeBetween(start, end)), F.lit(0)
        )

    def bucketize(value: Column) -> Column:
        return F.floor(F.log2(value + 1))

    stratum = F.concat_ws(
        "/",
        F.trunc("day", "quarter"),
        F.when(F.col("nivel_cliente") >= 3, "high tier").otherwise("low tier"),
        bucketize(count_purchase_days(-window_days, -1)),
        bucketize(sum_spend(-window_days, -1) / 50),
        bucketize(count_purchase_days(-2 * window_days, -window_days - 1)),
        bucketize(sum_spend(-2 * window_days, -window_days - 1) / 50),
        bucketize(F.datediff("day", F.max("day").over(history_window)) / 30),
    )
    adoption_day = F.min(F.when(F.col("has_recarga"), F.col("day_no"))).over(
        Window.partitionBy("id_pessoa")
    )
    days_as_adopter = F.greatest(
        F.col("day_no") + window_days - adoption_day + 1, F.lit(0)
    )
    outcomes = (
        sum_spend(1, window_days),
        count_purchase_days(1, window_days),
        count_purchase_days(1, window_days) > 0,
        sum_spend(-3 * window_days, -2 * window_days - 1),
    )
    return (
        with_tier_as_of(
            aggregate_buyer_days(filter_known_products(purchases)), tier_events
        )
        .withColumns(
            {
                "day_no": F.unix_date("day"),
                "spent": F.col("purchase_value").cast("double"),
            }
        )
        .select(
            "id_pessoa",
            "day",
            F.bool_or("has_recarga").over(history_window).alias("had_adopted"),
            F.col("has_recarga").alias("adopts"),
            stratum.alias("stratum"),
            F.least(days_as_adopter / window_days, F.lit(1.0)).alias("exposure"),
            *(
                value.cast("double").alias(name)
                for name, value in zip(OUTCOMES, outcomes)
            ),
        )
        .filter(
            ~F.col("had_adopted") & (F.date_add("day", window_days) <= F.lit(as_of))
        )
        .drop("day", "had_adopted")
    )


def estimate(observations: DataFrame) -> DataFrame:
    """Estimate the matched effect, its 95% confidence interval and the unmatched difference per outcome.

    A customer can contribute many control observations, so the standard error is clustered by customer.
    """
    observations = checkpoint(observations)
    adopts = F.col("adopts")
    control_id = F.when(~adopts, F.col("id_pessoa"))
    strata = observations.groupBy("stratum").agg(
        F.count("*").alias("n_rows"),
        # Require at least two control customers so that a very large account is not its own only control.
        (F.bool_or(adopts) & (F.min(control_id) < F.max(control_id))).alias(
            "is_matched"
        ),
        ratio(F.count_if(adopts), F.count_if(~adopts)).alias("control_weight"),
        *(
            F.avg(F.when(~adopts, F.col(name))).alias(f"expected_{name}")
            for name in OUTCOMES
        ),
    )
    outcome_structs = F.array(
        *(
            F.struct(
                F.lit(n).alias("outcome"),
                F.col(n).alias("value"),
                F.col(f"expected_{n}").alias("expected"),
            )
            for n in OUTCOMES
        )
    )
    is_matched = F.col("is_matched")
    value = F.col("value")
    weight = F.when(adopts, 1.0).otherwise(-F.col("control_weight"))
    customer_totals = (
        Lookup(strata, "stratum")
        .attach(observations, *strata.columns[2:])
        .select("*", F.inline(outcome_structs))
        .groupBy("outcome", "id_pessoa")
        .agg(
            F.count_if(adopts).alias("n_adopting"),
            F.count_if(~adopts).alias("n_not_adopting"),
            F.sum(F.when(adopts, value)).alias("adopting_sum"),
            F.sum(F.when(~adopts, value)).alias("not_adopting_sum"),
            F.count_if(is_matched & adopts).alias("n_treated"),
            F.bool_or(is_matched & ~adopts).alias("is_control"),
            F.sum(F.when(is_matched & adopts, value)).alias("treated_sum"),
            F.sum(F.when(is_matched, weight * (value - F.col("expected")))).alias(
                "excess"
            ),
            F.sum(F.when(is_matched, weight * F.col("exposure"))).alias(
                "excess_exposure"
            ),
        )
    )

    excess = F.col("excess")
    exposure = F.col("excess_exposure")
    n_treated = F.sum("n_treated")
    effect = ratio(F.sum(excess), F.sum(exposure))
    # Residual sum of squares: the sum over customers of (excess - effect * exposure) ** 2.
    rss = (
        F.sum(excess**2)
        - 2 * effect * F.sum(excess * exposure)
        + effect**2 * F.sum(exposure**2)
    )
    std_error = ratio(F.sqrt(F.greatest(rss, F.lit(0.0))), F.sum(exposure))
    adopter_mean = ratio(F.sum("treated_sum"), n_treated)
    unmatched_difference = ratio(F.sum("adopting_sum"), F.sum("n_adopting")) - ratio(
        F.sum("not_adopting_sum"), F.sum("n_not_adopting")
    )
    estimates = {
        "adopter_mean": adopter_mean,
        "control_mean": adopter_mean - effect,
        "effect": effect,
        "std_error": std_error,
        "ci_low": effect - _Z_95 * std_error,
        "ci_high": effect + _Z_95 * std_error,
        "unmatched_difference": unmatched_difference,
    }
    effects = customer_totals.groupBy("outcome").agg(
        F.sum("n_adopting").alias("n_adopters"),
        n_treated.alias("n_matched_adopters"),
        F.count_if("is_control").alias("n_control_customers"),
        *(F.round(expr, 6).alias(name) for name, expr in estimates.items()),
    )
    placebo_passes = (
        (F.col("outcome") == PLACEBO) & (F.col("ci_low") <= 0) & (F.col("ci_high") >= 0)
    )
    global_window = Window.partitionBy(F.lit(0))
    return effects.withColumn(
        "is_validated", F.count_if(placebo_passes).over(global_window) > 0
    )
