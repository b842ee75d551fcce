"""Campaign uplift measured against a holdout control group."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freguesia.functions.measures import ratio, sum_money
from freguesia.functions.rfv import AS_OF
from freguesia.runtime import checkpoint_as_parquet, spread_keys

WINDOW_DAYS = 30
CONTROL = "control"


def estimate_uplift(
    contacts: DataFrame,
    purchases: DataFrame,
    window_days: int = WINDOW_DAYS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Estimate each campaign's lift in customer return rate and mean spend over the control arm.

    Contacts (``id_pessoa``, ``campaign``, ``arm``, ``contact_date``) are deduplicated and tracked for
    ``window_days`` from the contact date. Every arm other than 'control' counts as treatment. A lift is null
    if either arm is empty, and its standard error is null if either has fewer than two contacts.
    ``is_complete`` is true if every follow-up window ends on or before ``as_of``.
    """
    contact_keys = ["id_pessoa", "campaign", "arm", "contact_date"]
    daily_spend = purchases.groupBy("id_pessoa", "data_transacao").agg(
        F.sum("valor_transacao").alias("spent")
    )
    contacts = checkpoint_as_parquet(contacts.select(contact_keys))
    daily_spend = checkpoint_as_parquet(daily_spend)
    n_rows = contacts.count() + daily_spend.count()
    daily_spend = (
        spread_keys(daily_spend, n_rows, "id_pessoa")
        .withColumnRenamed("id_pessoa", "buyer")
        .hint("merge")
    )
    in_window = F.datediff("data_transacao", "contact_date").between(0, window_days - 1)
    outcomes = (
        spread_keys(contacts.distinct(), n_rows, "id_pessoa")
        .join(daily_spend, (F.col("id_pessoa") == F.col("buyer")) & in_window, "left")
        .groupBy(contact_keys)
        .agg(
            sum_money("spent").alias("spend"),
            (F.count("spent") > 0).cast("int").alias("returned"),
        )
    )
    is_control = F.col("arm").eqNullSafe(CONTROL)
    arms = (~is_control, is_control)

    def compute_lift(outcome: str) -> Column:
        treated, control = (
            ratio(F.sum(F.when(arm, F.col(outcome))), F.count_if(arm)) for arm in arms
        )
        return treated - control

    def compute_standard_error(outcome: str) -> Column:
        treated, control = (
            ratio(F.var_samp(F.when(arm, F.col(outcome))), F.count_if(arm))
            for arm in arms
        )
        return F.sqrt(treated + control)

    return outcomes.groupBy("campaign").agg(
        F.count_if(~is_control).alias("n_treated"),
        F.count_if(is_control).alias("n_control"),
        compute_lift("returned").alias("return_lift"),
        compute_standard_error("returned").alias("return_se"),
        compute_lift("spend").alias("spend_lift"),
        compute_standard_error("spend").alias("spend_se"),
        (compute_lift("spend") * F.count_if(~is_control)).alias("extra_revenue"),
        (F.date_add(F.max("contact_date"), window_days - 1) <= F.lit(as_of)).alias(
            "is_complete"
        ),
    )
