"""Purchase metrics by the loyalty tier that the customer held at the time of purchase.

``purchases`` must have a non-null id and date. They are aggregated by buyer and day before the tier join.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freguesia.functions.measures import month_start, sum_counts, sum_money
from freguesia.functions.rfv import AS_OF

EFFECT_DAYS = 60


def extract_tier_events(snapshots: DataFrame) -> DataFrame:
    """Return one tier per customer and change ``day``, taken from the latest snapshot that has it."""
    return (
        snapshots.dropna(subset=["nivel_cliente", "data_alteracao_nivel"])
        .groupBy("id_pessoa", F.col("data_alteracao_nivel").alias("day"))
        .agg(F.max_by("nivel_cliente", "ingest_date").alias("nivel_cliente"))
    )


def _aggregate_daily_purchases(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("id_pessoa", F.col("data_transacao").alias("day")).agg(
        F.count("*").alias("n_purchases"),
        F.sum("valor_transacao").alias("purchase_value"),
    )


def with_tier_as_of(daily_purchases: DataFrame, events: DataFrame) -> DataFrame:
    """Add to each buyer and ``day`` the tier of the latest event on or before it (an as-of join)."""
    as_of_window = Window.partitionBy("id_pessoa").orderBy(
        "day", F.desc_nulls_last("nivel_cliente")
    )
    return (
        daily_purchases.unionByName(events, allowMissingColumns=True)
        .withColumn(
            "held", F.last("nivel_cliente", ignorenulls=True).over(as_of_window)
        )
        .filter(F.col("nivel_cliente").isNull())
        .select(*daily_purchases.columns, F.col("held").alias("nivel_cliente"))
    )


def spend_by_tier(purchases: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate monthly purchases and distinct buyers by the tier held on the purchase date."""
    return (
        with_tier_as_of(_aggregate_daily_purchases(purchases), events)
        .groupBy(month_start("day").alias("month_start"), "nivel_cliente")
        .agg(
            F.sum("n_purchases").alias("n_purchases"),
            sum_money("purchase_value").alias("purchase_value"),
            F.count_distinct("id_pessoa").alias("n_buyers"),
        )
    )


def tier_change_effect(
    purchases: DataFrame,
    events: DataFrame,
    window_days: int = EFFECT_DAYS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Aggregate purchases in the ``window_days`` before and after each tier change.

    The change date itself counts as after.
    """
    changes = events.select(
        "id_pessoa",
        F.col("day").alias("change_date"),
        F.lag("nivel_cliente")
        .over(Window.partitionBy("id_pessoa").orderBy("day"))
        .alias("old_nivel"),
        F.col("nivel_cliente").alias("new_nivel"),
    ).filter(F.col("old_nivel") != F.col("new_nivel"))
    offset = F.datediff("day", "change_date")
    join_condition = (F.col("buyer") == F.col("id_pessoa")) & offset.between(
        -window_days, window_days - 1
    )
    return (
        changes.join(
            _aggregate_daily_purchases(purchases).withColumnRenamed(
                "id_pessoa", "buyer"
            ),
            join_condition,
            "left",
        )
        .groupBy(*changes.columns)
        .agg(
            sum_counts("n_purchases", offset < 0).alias("n_before"),
            sum_money("purchase_value", offset < 0).alias("value_before"),
            sum_counts("n_purchases", offset >= 0).alias("n_after"),
            sum_money("purchase_value", offset >= 0).alias("value_after"),
        )
        .withColumn(
            "is_complete", F.date_add("change_date", window_days - 1) <= F.lit(as_of)
        )
    )
