"""Top-down forecast of one month of daily revenue per store and product.

Daily revenue at store level is mostly noise, so trend and calendar effects are fitted on each
product's daily total. The forecast is then allocated to stores by their recent revenue share.
"""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freguesia.functions.measures import MONEY_TOTAL_TYPE, ratio, sum_money
from freguesia.operators import regression
from freguesia.plans.activity import filter_known_products
from freguesia.plans.transactions import PRODUCTS
from freguesia.runtime import checkpoint

FORECAST_MONTH = date(2024, 1, 1)
BASELINE_DAYS = 28
HALF_LIFE_DAYS = 120

# Knots of the piecewise linear trend, in days before the forecast. The trend is flat before the oldest knot.
_TREND_KNOTS = (182, 365, 547, 730)
_SHARE_HALF_LIFE_DAYS = 240
_PAY_WEEK_DAYS = 7
_RIDGE_DAYS = 0.05
_SERIES_KEYS = ["num_loja", "produto"]


def _build_features(day: Column, start: date) -> dict[str, Column]:
    age = F.datediff(F.lit(start), day)
    trends = {
        f"trend of {name} over {days} days": F.least(age, F.lit(days))
        / 365
        * (F.col("produto") == name).cast("int")
        for name in PRODUCTS
        for days in _TREND_KNOTS
    }
    flags = {f"weekday {n}": F.weekday(day) == n for n in range(1, 7)}
    flags |= {
        "pay week": F.dayofmonth(day) <= _PAY_WEEK_DAYS,
        "december": F.month(day) == 12,
    }
    flags |= {f"level of {name}": F.col("produto") == name for name in PRODUCTS[1:]}
    return trends | {name: flag.cast("double") for name, flag in flags.items()}


def _explode_date_range(start: Column, end: date) -> Column:
    return F.explode(F.sequence(start, F.lit(end)))


def forecast_revenue(
    purchases: DataFrame,
    month: date = FORECAST_MONTH,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Return actual, baseline and predicted revenue for each day of ``month``, training only on earlier purchases.

    The fit uses every earlier day since a product's first sale. Sample weights halve every ``half_life_days``.
    """
    start = month.replace(day=1)
    end = start.replace(day=calendar.monthrange(start.year, start.month)[1])
    day = F.col("forecast_date")
    value = F.col("actual_value")
    daily_revenue = checkpoint(
        filter_known_products(purchases)
        .filter(F.col("num_loja").isNotNull() & (F.col("data_transacao") <= F.lit(end)))
        .groupBy(
            "num_loja",
            F.col("produto_padronizado").alias("produto"),
            F.col("data_transacao").alias("forecast_date"),
        )
        .agg(sum_money("valor_transacao").alias("actual_value"))
    )
    age = F.datediff(F.lit(start), day)
    history = daily_revenue.filter(age > 0)

    totals = history.groupBy("produto", day).agg(F.sum(value).alias("total"))
    levels = totals.groupBy("produto").agg(
        F.min(day).alias("first_day"),
        ratio(F.sum("total"), F.count("*")).alias("level"),
    )
    weight = F.pow(0.5, age / half_life_days)
    training_df = levels.withColumn(
        "forecast_date", _explode_date_range(F.col("first_day"), start - timedelta(1))
    )
    features = _build_features(day, start)
    model = regression.fit(
        # A mistyped year can date the first sale centuries back, where weights underflow to 0 in single precision.
        training_df.filter(weight.cast("float") > 0).join(
            totals, ["produto", "forecast_date"], "left"
        ),
        features,
        label=F.coalesce("total", F.lit(0)) / F.col("level"),
        family=regression.POISSON,
        weight=weight,
        ridge_rows=_RIDGE_DAYS,
    )

    decayed_value = (value * F.pow(0.5, age / _SHARE_HALF_LIFE_DAYS)).cast(
        MONEY_TOTAL_TYPE
    )
    series = history.groupBy(*_SERIES_KEYS).agg(
        F.sum(decayed_value).alias("weight"),
        (sum_money(value, age <= BASELINE_DAYS).cast("double") / BASELINE_DAYS).alias(
            "baseline_value"
        ),
    )
    product_weights = series.groupBy("produto").agg(F.sum("weight").alias("all_weight"))
    product_stats = F.broadcast(product_weights.join(levels, "produto", "left"))
    store_level = F.coalesce(
        F.col("level") * ratio(F.col("weight"), F.col("all_weight")), F.lit(0.0)
    )
    return (
        series.join(product_stats, "produto")
        .withColumn("forecast_date", _explode_date_range(F.lit(start), end))
        .join(daily_revenue.filter(age <= 0), [*_SERIES_KEYS, "forecast_date"], "left")
        .select(
            *_SERIES_KEYS,
            day,
            F.coalesce(value, F.lit(0)).cast(MONEY_TOTAL_TYPE).alias("actual_value"),
            "baseline_value",
            (store_level * model.predict(features)).alias("predicted_value"),
        )
    )


def quality(forecasts: DataFrame) -> DataFrame:
    """Return the sum of squared daily errors for the forecast and baseline, at store and all-stores grain."""
    columns = ("actual_value", "baseline_value", "predicted_value")
    all_stores = forecasts.groupBy("produto", "forecast_date").agg(
        *(F.sum(c).alias(c) for c in columns)
    )

    def sum_squared_errors(column: str) -> Column:
        return F.sum(F.pow(F.col(column) - F.col("actual_value"), 2))

    def aggregate_errors(df: DataFrame, grain: str) -> DataFrame:
        return df.agg(
            F.lit(grain).alias("grain"),
            sum_squared_errors("predicted_value").alias("squared_error"),
            sum_squared_errors("baseline_value").alias("squared_error_of_baseline"),
        )

    return aggregate_errors(forecasts, "store").unionByName(
        aggregate_errors(all_stores, "all_stores")
    )
