"""Buyer-level predictions of churn, digital product adoption and spending.

All three models are trained the same way. Features are computed as of one horizon before the cutoff, and
labels come from the activity between then and the cutoff. The saved model then scores buyers on their
features as of the cutoff. Later purchases only populate the label columns used for evaluation.

Every row of ``purchases`` must have a customer id and a date.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freguesia.functions.measures import ratio, sum_money
from freguesia.operators import regression
from freguesia.operators.regression import (
    BINOMIAL,
    POISSON,
    LinearModel,
    area_under_roc,
)
from freguesia.plans.transactions import DIGITAL, VOUCHER, is_product
from freguesia.runtime import checkpoint
from freguesia.sources.tables import Table

MAX_WEIGHT = 2000.0

# These limits cap feature values; they do not filter out buyers. Counts and ages use a fixed lookback window
# so they are comparable between training and scoring. Beyond about two purchases a week, higher counts add no
# signal, and a point-of-sale (POS) account with thousands would be far outside the training distribution.
_LOOKBACK_DAYS = 365
_SATURATED_LOOKBACK, _SATURATED_RECENT = 100, 33
# An account above this share of total recent spending is a POS terminal or a reseller, not a customer.
_OUTSIZED_SHARE = 0.01


@dataclass(frozen=True)
class Horizon:
    """Prediction window covering the ``days`` after ``cutoff``."""

    cutoff: date = date(2023, 10, 4)
    days: int = 120

    @property
    def training_cutoff(self) -> date:
        return self.cutoff - timedelta(self.days)

    def at_both_cutoffs(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(
            "cutoff", F.explode(F.lit([self.training_cutoff, self.cutoff]))
        )

    def training(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("cutoff") == F.lit(self.training_cutoff))

    def scoring(self, rows: DataFrame) -> DataFrame:
        return rows.filter(F.col("cutoff") == F.lit(self.cutoff))


DEFAULT_HORIZON = Horizon()


def _aggregate_at_cutoffs(
    purchases: DataFrame, horizon: Horizon, **extra_aggs: Column
) -> DataFrame:
    """Aggregate purchases per buyer and cutoff in one pass. ``age`` is negative for purchases after the cutoff."""
    age = F.col("age")
    past_age = F.when(age >= 0, age)
    is_recent = age.between(0, horizon.days - 1)
    in_lookback = age.between(0, _LOOKBACK_DAYS - 1)
    return (
        horizon.at_both_cutoffs(purchases)
        .withColumn("age", F.datediff("cutoff", "data_transacao"))
        .filter(age >= -horizon.days)
        .groupBy("id_pessoa", "cutoff")
        .agg(
            F.min(past_age).alias("days_idle"),
            F.max(past_age).alias("days_known"),
            F.count_if(is_recent).alias("n_recent"),
            F.count_if(in_lookback).alias("n_lookback"),
            sum_money("valor_transacao", is_recent).alias("previous_value"),
            sum_money("valor_transacao", in_lookback)
            .cast("double")
            .alias("lookback_value"),
            sum_money("valor_transacao", age < 0).alias("actual_value"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .filter(F.col("days_idle").isNotNull())
    )


def _with_tier(
    buyer_metrics: DataFrame, customer_snapshots: DataFrame, horizon: Horizon
) -> DataFrame:
    """Add each customer's tier from their latest snapshot as of each cutoff."""
    snapshots = horizon.at_both_cutoffs(
        customer_snapshots.filter(F.col("ingest_date") <= F.lit(horizon.cutoff))
    )
    tiers = (
        snapshots.filter(F.col("ingest_date") <= F.col("cutoff"))
        .groupBy("id_pessoa", "cutoff")
        .agg(F.max_by("nivel_cliente", "ingest_date").alias("tier"))
    )
    return buyer_metrics.join(tiers, ["id_pessoa", "cutoff"], "left")


def _cap_column(name: str, cap: float) -> Column:
    return F.least(F.col(name), F.lit(cap))


def _build_behaviour_features() -> dict[str, Column]:
    recency = _cap_column("days_idle", _LOOKBACK_DAYS)
    tenure = _cap_column("days_known", _LOOKBACK_DAYS)
    n_lookback = _cap_column("n_lookback", _SATURATED_LOOKBACK)
    missed_purchases = recency * n_lookback / (tenure - recency + 60)
    return {
        "years_idle": recency / 365,
        "log_days_idle": F.log1p(recency),
        "log_days_known": F.log1p(tenure),
        "log_purchases": F.log1p(n_lookback),
        "log_recent_purchases": F.log1p(_cap_column("n_recent", _SATURATED_RECENT)),
        "log_missed_purchases": F.log1p(missed_purchases),
        "log_mean_amount": F.log(
            (F.col("lookback_value") + 50) / (F.col("n_lookback") + 1)
        ),
    }


def _build_customer_features() -> dict[str, Column]:
    tier = F.when(F.col("tier").between(1, 5), F.col("tier").cast("double"))
    return _build_behaviour_features() | {
        "tier": F.coalesce(tier, F.lit(0.0)),
        "has_tier": tier.isNotNull().cast("double"),
    }


def _predict_with_saved_model(
    model: LinearModel, model_table: Table, features: Mapping[str, Column]
) -> Column:
    model.save(model_table)
    return LinearModel.load(model_table).predict(features)


def churn(
    purchases: DataFrame,
    customer_snapshots: DataFrame,
    model_table: Table,
    horizon: Horizon = DEFAULT_HORIZON,
) -> DataFrame:
    """Return each buyer's probability of making no purchase within the horizon, with the actual outcome."""
    buyers = _aggregate_at_cutoffs(purchases, horizon).withColumn(
        "churned", F.col("actual_value") == 0
    )
    buyers = checkpoint(_with_tier(buyers, customer_snapshots, horizon))
    features = _build_customer_features()
    model = regression.fit(
        horizon.training(buyers), features, F.col("churned"), BINOMIAL
    )
    return horizon.scoring(buyers).select(
        "id_pessoa",
        F.col("days_idle").alias("recency_days"),
        "churned",
        _predict_with_saved_model(model, model_table, features).alias(
            "churn_probability"
        ),
    )


def adoption(
    purchases: DataFrame,
    customer_snapshots: DataFrame,
    model_table: Table,
    horizon: Horizon = DEFAULT_HORIZON,
) -> DataFrame:
    """Return each voucher-only buyer's probability of buying the digital product within the horizon."""
    is_past = F.col("age") >= 0
    buyers = _aggregate_at_cutoffs(
        purchases,
        horizon,
        recency_days=F.min(F.when(is_past & is_product(VOUCHER), F.col("age"))),
        had_adopted=F.bool_or(is_past & is_product(DIGITAL)),
        adopted=F.bool_or(~is_past & is_product(DIGITAL)),
    ).filter(F.col("recency_days").isNotNull() & ~F.col("had_adopted"))
    buyers = checkpoint(_with_tier(buyers, customer_snapshots, horizon))
    features = _build_customer_features()
    model = regression.fit(
        horizon.training(buyers), features, F.col("adopted"), BINOMIAL
    )
    return horizon.scoring(buyers).select(
        "id_pessoa",
        "recency_days",
        "adopted",
        _predict_with_saved_model(model, model_table, features).alias(
            "adoption_probability"
        ),
    )


def spending(
    purchases: DataFrame,
    model_table: Table,
    horizon: Horizon = DEFAULT_HORIZON,
    max_weight: float = MAX_WEIGHT,
) -> DataFrame:
    """Predict each buyer's spending within the horizon.

    The model learns a multiplier on the buyer's own run rate, so it generalises to accounts of any
    size. The sample weight is the run rate, capped at ``max_weight`` so that a very large account
    cannot dominate the fit.
    """
    buyers = checkpoint(_aggregate_at_cutoffs(purchases, horizon))
    features = _build_behaviour_features()
    observed_days = _cap_column("days_known", _LOOKBACK_DAYS) + 60
    run_rate = (F.col("lookback_value") + 50) * horizon.days / observed_days
    model = regression.fit(
        horizon.training(buyers),
        features,
        label=F.col("actual_value") / run_rate,
        family=POISSON,
        weight=F.least(run_rate, F.lit(max_weight)),
    )
    predicted = run_rate * _predict_with_saved_model(model, model_table, features)
    return horizon.scoring(buyers).select(
        "id_pessoa",
        "previous_value",
        "actual_value",
        predicted.alias("predicted_value"),
    )


def evaluate_classifier(
    predictions: DataFrame, probability_col: str, label_col: str, baseline: Column
) -> DataFrame:
    """Return one row with the ROC AUC and mean squared error, plus a baseline for each."""
    label = F.col(label_col)
    return predictions.agg(
        F.count("*").alias("n_rows"),
        F.avg(F.pow(F.col(probability_col) - label.cast("double"), 2)).alias(
            "squared_error"
        ),
        F.var_pop(label.cast("double")).alias("squared_error_of_constant"),
    ).withColumns(
        {
            "auc": area_under_roc(
                predictions, F.round(probability_col, 5), label
            ).scalar(),
            "auc_of_recency": area_under_roc(predictions, baseline, label).scalar(),
        }
    )


def spending_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean squared error, two baseline errors and the predicted-to-actual ratio."""
    total_previous = predictions.agg(F.sum("previous_value")).scalar()
    actual = F.col("actual_value").cast("double")
    return predictions.filter(
        F.col("previous_value") <= total_previous * _OUTSIZED_SHARE
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg(F.pow(F.col("predicted_value") - actual, 2)).alias("squared_error"),
        F.var_pop(actual).alias("squared_error_of_constant"),
        F.avg(F.pow(F.col("previous_value") - actual, 2)).alias(
            "squared_error_of_previous"
        ),
        ratio(F.sum("predicted_value"), F.sum(actual)).alias("predicted_to_actual"),
    )
