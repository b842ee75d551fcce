"""Verify that models beat their baselines on a holdout period, avoid data leakage and are deterministic."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from freguesia.jobs import models
from freguesia.jobs.inputs import Inputs
from freguesia.plans import (
    adoption_effect,
    learned_groups,
    predictions,
    revenue_forecast,
)
from freguesia.plans.transactions import DIGITAL, VOUCHER
from freguesia.runtime import checkpoint, create_small_df
from freguesia.sources.tables import Table
from tests.support import assert_same_rows, connect, query, collect_rows

CUTOFF = pd.Timestamp("2023-10-04")
END = pd.Timestamp("2024-02-01")
PURCHASE_SCHEMA = "id_pessoa bigint, data_transacao date, produto_padronizado string, valor_transacao decimal(18,2)"


@pytest.fixture(scope="module")
def bought(large) -> pd.DataFrame:
    return query(connect(large), "purchases").df()


def auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def to_pandas_by_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("id_pessoa").sort_index()


def compute_recency_days(purchases: pd.DataFrame) -> dict:
    return (
        CUTOFF - purchases[purchases.day <= CUTOFF].groupby("id_pessoa").day.max()
    ).dt.days.to_dict()


def filter_to_horizon(purchases: pd.DataFrame) -> pd.DataFrame:
    return purchases[(purchases.day > CUTOFF) & (purchases.day <= END)]


def test_churn_model_beats_baseline(spark, large, bought, tmp_path):
    result = to_pandas_by_id(models.churn_model(spark, large, str(tmp_path)))
    assert result.recency_days.to_dict() == compute_recency_days(bought)
    assert (
        result.churned != result.index.isin(filter_to_horizon(bought).id_pessoa)
    ).all()
    brier_score = ((result.churn_probability - result.churned) ** 2).mean()
    model_auc = auc(result.churn_probability, result.churned)
    baseline_auc = auc(result.recency_days, result.churned)
    assert model_auc > baseline_auc and brier_score < 0.5 * result.churned.var()
    metrics = Table(spark, tmp_path / "churn_quality").read().first()
    assert (
        metrics.auc,
        metrics.auc_of_recency,
        metrics.squared_error,
    ) == pytest.approx((model_auc, baseline_auc, brier_score), abs=1e-4)


def test_adoption_model_beats_baseline(spark, large, bought):
    result = to_pandas_by_id(models.migration_propensity(spark, large))
    digital = bought[bought.is_recarga]
    voucher_only = bought[
        bought.is_vale & ~bought.id_pessoa.isin(compute_recency_days(digital))
    ]
    assert result.recency_days.to_dict() == compute_recency_days(voucher_only)
    assert (
        result.adopted == result.index.isin(filter_to_horizon(digital).id_pessoa)
    ).all()
    assert auc(result.adoption_probability, result.adopted) > auc(
        -result.recency_days, result.adopted
    )
    assert (
        (result.adoption_probability - result.adopted) ** 2
    ).mean() < result.adopted.var(ddof=0)


def test_spending_model_beats_baseline(spark, large, bought):
    result = to_pandas_by_id(models.customer_value_forecast(spark, large)).astype(float)
    prior_purchases = bought[(CUTOFF - bought.day).dt.days.between(0, 119)]
    for column, purchases in (
        ("previous_value", prior_purchases),
        ("actual_value", filter_to_horizon(bought)),
    ):
        totals = (
            purchases.groupby("id_pessoa")
            .amount.sum()
            .reindex(result.index, fill_value=0)
        )
        assert np.allclose(result[column], totals)
    top_spender = result.loc[result.previous_value.idxmax()]
    assert 0.5 < top_spender.predicted_value / top_spender.actual_value < 2
    eval_df = result[result.previous_value <= 0.01 * result.previous_value.sum()]
    mse = {
        name: ((eval_df[name] - eval_df.actual_value) ** 2).mean() for name in eval_df
    }
    assert mse["predicted_value"] < min(
        mse["previous_value"], eval_df.actual_value.var()
    )
    assert eval_df.predicted_value.sum() == pytest.approx(
        eval_df.actual_value.sum(), rel=0.1
    )


def test_revenue_forecast_beats_baseline(spark, large, bought):
    result = (
        models.product_revenue_forecast(spark, large)
        .toPandas()
        .astype({"actual_value": float})
    )
    series_keys = ["num_loja", "produto"]
    eligible = bought[bought.is_vale | bought.is_recarga].dropna(subset="num_loja")
    eligible = eligible.merge(
        eligible[eligible.day < "2024-01-01"][series_keys].drop_duplicates()
    )
    assert len(result) == 31 * eligible.groupby(series_keys).ngroups
    assert result.actual_value.sum() == pytest.approx(
        eligible[eligible.month_start == "2024-01-01"].amount.sum()
    )
    baseline_window = eligible[eligible.day.between("2023-12-04", "2023-12-31")]
    assert result.baseline_value.sum() == pytest.approx(
        baseline_window.amount.sum() * 31 / 28
    )
    for df in (
        result,
        result.groupby(["produto", "forecast_date"]).sum(numeric_only=True),
    ):
        squared_errors = [
            ((df[name] - df.actual_value) ** 2).sum()
            for name in ("predicted_value", "baseline_value")
        ]
        assert squared_errors[0] < 0.9 * squared_errors[1]


def test_clusters_are_compact_ordered_and_deterministic(spark, medium, medium_db):
    customers = (
        query(medium_db, "rfv_by_customer")
        .filter("recencia_dias_total IS NOT NULL")
        .df()
    )
    result = models.rfv_learned_clusters(spark, medium).toPandas().merge(customers)
    assert len(result) == len(customers)
    recency = result.recencia_dias_total.clip(0, 730)
    features = np.column_stack(
        [recency, np.log(result.frequencia_total), np.log(result.valor_total_geral)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = result.group_no.to_numpy() - 1
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert list(centroids[:, 2]) == sorted(centroids[:, 2])
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() > 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (features**2).sum()

    repartitioned = checkpoint(
        learned_groups.build_feature_points(
            Inputs(spark, medium).scored_customers()
        ).repartition(7)
    )
    reassigned = (
        learned_groups.Grouping.learn(repartitioned)
        .assign(repartitioned)
        .select("id_pessoa", "group_no")
    )
    assert dict(collect_rows(reassigned)) == dict(
        zip(result.id_pessoa, result.group_no)
    )


@pytest.mark.parametrize("model", ["churn", "adoption", "spending", "revenue"])
def test_predictions_are_independent_of_future_data_and_row_order(
    spark, medium, tmp_path, model
):
    inputs = Inputs(spark, medium)
    table = Table(spark, tmp_path)
    cutoff_date = F.lit(date(2023, 12, 31) if model == "revenue" else CUTOFF.date())

    def predict(purchases, snapshots):
        if model == "revenue":
            return revenue_forecast.forecast_revenue(purchases).drop("actual_value")
        if model == "spending":
            return predictions.spending(purchases, table).drop("actual_value")
        return getattr(predictions, model)(purchases, snapshots, table).drop(
            "churned", "adopted"
        )

    purchases = inputs.traceable_purchases(with_products=True)
    snapshots = inputs.loadable_snapshots()
    point_in_time_predictions = predict(
        purchases.where(F.col("data_transacao") <= cutoff_date).repartition(5),
        snapshots.where(F.col("ingest_date") <= cutoff_date),
    )
    assert sorted(collect_rows(predict(purchases, snapshots))) == sorted(
        collect_rows(point_in_time_predictions)
    )


def test_model_predicts_constant_without_training_data(spark, tmp_path):
    purchases = create_small_df(
        spark, [(1, date(2023, 10, 1), VOUCHER, Decimal(5))], PURCHASE_SCHEMA
    )
    snapshots = create_small_df(
        spark, [], "id_pessoa bigint, nivel_cliente int, ingest_date date"
    )
    assert_same_rows(
        predictions.churn(purchases, snapshots, Table(spark, tmp_path)),
        [(1, 3, True, 0.5)],
    )


@pytest.mark.parametrize("uplift", [0, 5])
def test_matching_recovers_true_effect_despite_confounding(spark, uplift):
    """Simulate frequent buyers adopting at a much higher rate, with adoption adding ``uplift`` per purchase."""
    rng, rows = random.Random(5), []
    for customer_id in range(2400):
        interval_days, adoption_prob = (
            (10, 0.03) if customer_id % 3 == 0 else (45, 0.002)
        )
        adopted = False
        day = date(2022, 6, 1) + timedelta(rng.randrange(interval_days))
        while day <= date(2024, 2, 1):
            adopted = adopted or (day.year > 2022 and rng.random() < adoption_prob)
            amount = rng.randint(15, 25) + uplift * adopted
            rows.append(
                (customer_id, day, DIGITAL if adopted else VOUCHER, Decimal(amount))
            )
            day += timedelta(interval_days)
    events = create_small_df(spark, [], "id_pessoa bigint, day date, nivel_cliente int")
    observations = adoption_effect.build_observations(
        create_small_df(spark, rows, PURCHASE_SCHEMA), events
    )
    result = {
        row.outcome: row for row in adoption_effect.estimate(observations).collect()
    }

    spending = result["spending"]
    true_effect = uplift * result["purchase_days"].adopter_mean
    assert abs(spending.effect - true_effect) < 3 * spending.std_error < 3
    assert spending.unmatched_difference > true_effect + 30
    assert result["purchase_days"].effect == result["retained"].effect == 0
    placebo = result["placebo_earlier_spending"]
    assert abs(placebo.effect) < 3 * placebo.std_error
    assert spending.is_validated == (placebo.ci_low <= 0 <= placebo.ci_high)


def test_all_effects_report_placebo_validation_status(spark, large):
    result = {
        row.outcome: row
        for row in models.migration_causal_effect(spark, large).collect()
    }
    placebo = result[adoption_effect.PLACEBO]
    assert {row.is_validated for row in result.values()} == {
        placebo.ci_low <= 0 <= placebo.ci_high
    }


def test_december_forecast_captures_yearly_seasonality(spark, large):
    result = models.product_revenue_forecast(spark, large, month=date(2023, 12, 1))
    predicted, actual = result.agg(
        F.sum("predicted_value"), F.sum("actual_value")
    ).first()
    assert predicted == pytest.approx(float(actual), rel=0.05)
