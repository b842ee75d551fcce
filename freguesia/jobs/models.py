"""Jobs that train models on purchase history. Each predictive model is evaluated on a holdout period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.functions.rfv import AS_OF, DEFAULT_RULES, RfvRules
from freguesia.jobs.inputs import Inputs, Outputs
from freguesia.plans import (
    adoption_effect,
    learned_groups,
    predictions,
    revenue_forecast,
    tiers,
)
from freguesia.plans.predictions import DEFAULT_HORIZON, Horizon
from freguesia.plans.publishing import report
from freguesia.runtime import checkpoint


def churn_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: Horizon = DEFAULT_HORIZON,
) -> DataFrame:
    """Predict each buyer's probability of making no purchase in the next 120 days.

    Returns one row per buyer known at the cutoff date, with the probability and the actual outcome. The model
    and its evaluation metrics are saved.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    scored_df = predictions.churn(
        inputs.traceable_purchases(),
        inputs.loadable_snapshots(),
        outputs.table("churn_model"),
        horizon,
    )
    metrics_df = predictions.evaluate_classifier(
        scored_df, "churn_probability", "churned", F.col("recency_days")
    )
    report(outputs.table("churn_quality"), metrics_df, "Churn model")
    return scored_df


def migration_propensity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: Horizon = DEFAULT_HORIZON,
) -> DataFrame:
    """Predict each voucher-only buyer's probability of digital adoption in the next 120 days.

    Returns one row per voucher-only buyer at the cutoff date, with the probability and the actual outcome.
    The model and its evaluation metrics are saved.
    """
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, out_dir)
    purchases_df = inputs.traceable_purchases(with_products=True)
    scored_df = predictions.adoption(
        purchases_df,
        inputs.loadable_snapshots(),
        outputs.table("adoption_model"),
        horizon,
    )
    recency_baseline = -F.col("recency_days")
    metrics_df = predictions.evaluate_classifier(
        scored_df, "adoption_probability", "adopted", recency_baseline
    )
    report(outputs.table("adoption_quality"), metrics_df, "Adoption model")
    return scored_df


def customer_value_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: Horizon = DEFAULT_HORIZON,
    max_weight: float = predictions.MAX_WEIGHT,
) -> DataFrame:
    """Predict each buyer's spending over the next 120 days.

    Returns one row per buyer known at the cutoff date, with prior, actual and predicted spending. The model
    and its evaluation metrics are saved. Training weights are capped at the weight of a buyer whose typical
    spending is ``max_weight``.
    """
    outputs = Outputs(spark, out_dir)
    purchases_df = Inputs(spark, data_dir).traceable_purchases()
    scored_df = predictions.spending(
        purchases_df, outputs.table("spending_model"), horizon, max_weight
    )
    report(
        outputs.table("spending_quality"),
        predictions.spending_quality(scored_df),
        "Spending model",
    )
    return scored_df


def rfv_learned_clusters(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: RfvRules = DEFAULT_RULES,
) -> DataFrame:
    """Fit five customer clusters for comparison with the rule-based segments.

    Returns one row per customer with a dated purchase. Clusters are numbered by ascending value; their
    centroids and the scaling parameters are saved.
    """
    features_df = checkpoint(
        learned_groups.build_feature_points(
            Inputs(spark, data_dir).scored_customers(rules)
        )
    )
    model = learned_groups.Grouping.learn(features_df)
    Outputs(spark, out_dir).table("group_centres").replace(model.as_table(spark))
    return model.assign(features_df)


def product_revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: date = revenue_forecast.FORECAST_MONTH,
    half_life_days: float = revenue_forecast.HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast a month of daily revenue for both products in every store.

    Returns one row per store, product and day, including the actual value and the mean of the prior 28 days.
    The model is trained on the full history, with weights that halve every ``half_life_days``.
    """
    purchases_df = Inputs(spark, data_dir).purchases(with_products=True)
    forecasts_df = checkpoint(
        revenue_forecast.forecast_revenue(purchases_df, month, half_life_days)
    )
    metrics_table = Outputs(spark, out_dir).table("revenue_forecast_quality")
    report(metrics_table, revenue_forecast.quality(forecasts_df), "Revenue forecast")
    return forecasts_df


def migration_causal_effect(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the effect of adoption on spending and retention, relative to comparable non-adopters.

    Returns one row per outcome over the next 90 days, with a 95% confidence interval. Interpret the effects
    as causal only if ``is_validated`` is true; see :mod:`freguesia.plans.adoption_effect`.
    """
    inputs = Inputs(spark, data_dir)
    purchases_df = inputs.traceable_purchases(with_products=True)
    tier_events_df = tiers.extract_tier_events(inputs.loadable_snapshots())
    return adoption_effect.estimate(
        adoption_effect.build_observations(purchases_df, tier_events_df, as_of=as_of)
    )
