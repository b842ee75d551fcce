"""Generalised linear models: fitted by Spark ML, stored as a table, applied as a column expression."""

import math
import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freguesia.functions.measures import ratio
from freguesia.runtime import checkpoint_with_metrics, create_small_df
from freguesia.sources.tables import Table

BINOMIAL, POISSON = "binomial", "poisson"

_INTERCEPT = "(intercept)"
# Floating-point sums across partitions vary between runs; rounding keeps coefficients reproducible.
_COEFFICIENT_PLACES = 5


@dataclass(frozen=True)
class LinearModel:
    """Coefficients by feature name, used to predict a probability (binomial) or a mean amount (Poisson)."""

    family: str
    coefficients: Mapping[str, float]

    def predict(self, features: Mapping[str, Column]) -> Column:
        terms = {_INTERCEPT: F.lit(1.0), **features}
        linear_predictor = reduce(
            operator.add, (terms[n] * c for n, c in sorted(self.coefficients.items()))
        )
        clipped = F.least(F.greatest(linear_predictor, F.lit(-30.0)), F.lit(30.0))
        return F.exp(clipped) if self.family == POISSON else 1 / (1 + F.exp(-clipped))

    def save(self, table: Table) -> None:
        rows = [(self.family, term, value) for term, value in self.coefficients.items()]
        table.replace(
            create_small_df(
                table.spark, rows, "family string, term string, coefficient double"
            )
        )

    @classmethod
    def load(cls, table: Table) -> "LinearModel":
        terms = table.read().collect()
        return cls(terms[0].family, {row.term: row.coefficient for row in terms})


def fit(
    examples: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    family: str,
    weight: Column | None = None,
    ridge_rows: float = 2.0,
) -> LinearModel:
    """Fit ``label`` on non-null ``features``, with an L2 penalty of ``ridge_rows`` divided by the row count.

    Returns an intercept-only model if there are no examples or all labels are equal.
    """
    training, metrics = checkpoint_with_metrics(
        examples.select(
            array_to_vector(
                F.array(*(f.cast("double") for f in features.values()))
            ).alias("features"),
            label.cast("double").alias("label"),
            (F.lit(1.0) if weight is None else weight.cast("double")).alias("weight"),
        ),
        n=F.count("*"),
        low=F.min("label"),
        high=F.max("label"),
    )
    if metrics["low"] == metrics["high"]:
        mean = ((metrics["low"] or 0.0) * metrics["n"] + 0.5) / (metrics["n"] + 1)
        return LinearModel(
            family,
            {_INTERCEPT: math.log(mean if family == POISSON else mean / (1 - mean))},
        )
    model = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=ridge_rows / metrics["n"], tol=1e-4
    ).fit(training)
    terms = zip((_INTERCEPT, *features), (model.intercept, *model.coefficients))
    return LinearModel(
        family,
        {name: round(float(value), _COEFFICIENT_PLACES) for name, value in terms},
    )


def area_under_roc(predictions: DataFrame, score: Column, label: Column) -> DataFrame:
    """Return one row with the exact ROC ``auc``. ``score`` must have bounded cardinality."""
    score_counts = predictions.groupBy(score.alias("score")).agg(
        F.count_if(label).cast("double").alias("hits"),
        F.count_if(~label).alias("misses"),
    )
    negatives_below = (
        F.sum("misses").over(Window.orderBy("score")) - F.col("misses") / 2
    )
    return score_counts.withColumn("pairs_won", F.col("hits") * negatives_below).agg(
        ratio(F.sum("pairs_won"), F.sum("hits") * F.sum("misses")).alias("auc")
    )
