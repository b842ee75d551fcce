"""K-means clustering of customers by recency, frequency and value, for comparison with the rule-based segments."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freguesia.operators.kmeans import fit_centres, find_nearest_centre
from freguesia.plans.gold import OVERALL
from freguesia.runtime import create_small_df

COORDINATES = ("recency", "log_frequency", "log_value")
MAX_RECENCY_DAYS = 730


def build_feature_points(scored_customers: DataFrame) -> DataFrame:
    """Return the segment and unscaled features of each customer with a dated purchase."""
    recency = F.least(F.greatest(OVERALL.recency, F.lit(0)), F.lit(MAX_RECENCY_DAYS))
    return scored_customers.filter(F.col(OVERALL.recency).isNotNull()).select(
        "id_pessoa",
        OVERALL.segment,
        recency.cast("double").alias("recency"),
        F.log(OVERALL.frequency).alias("log_frequency"),
        F.log(OVERALL.value).alias("log_value"),
    )


def _standardize_coordinates(
    scaling: Mapping[str, tuple[float, float]],
) -> dict[str, Column]:
    return {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in scaling.items()
    }


@dataclass(frozen=True)
class Grouping:
    """A fitted k-means model: each feature's mean and standard deviation, and scaled centroids by ascending value."""

    scaling: Mapping[str, tuple[float, float]]
    centres: Sequence[Sequence[float]]

    @classmethod
    def learn(cls, points: DataFrame, n_clusters: int = 5) -> "Grouping":
        feature_stats = points.agg(
            *(F.struct(F.avg(c), F.stddev_pop(c)) for c in COORDINATES)
        ).first()
        scaling = {
            name: (round(mean or 0.0, 6), round(stddev or 0.0, 6))
            for name, (mean, stddev) in zip(COORDINATES, feature_stats)
        }
        return cls(
            scaling,
            fit_centres(
                points.withColumns(_standardize_coordinates(scaling)),
                COORDINATES,
                n_clusters,
            ),
        )

    def assign(self, points: DataFrame) -> DataFrame:
        """Assign each point to its nearest cluster (``group_no``) and drop the feature columns."""
        cluster = (
            find_nearest_centre(COORDINATES, self.centres)
            if self.centres
            else F.lit(None).cast("int")
        )
        return (
            points.withColumns(_standardize_coordinates(self.scaling))
            .withColumn("group_no", cluster)
            .drop(*COORDINATES)
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            (group_no, name, value, *self.scaling[name])
            for group_no, centre in enumerate(self.centres, start=1)
            for name, value in zip(COORDINATES, centre)
        ]
        schema = "group_no int, coordinate string, centre double, mean double, deviation double"
        return create_small_df(spark, rows, schema)
