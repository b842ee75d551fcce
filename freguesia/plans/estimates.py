"""Approximate aggregations using mergeable sketches, whose size does not grow with the data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.functions.measures import month_start

# 2**13 registers give a standard error of about 1.2%.
BUYER_SKETCH_BITS = 13
PERCENTS = (1, 5, 20, 40, 50, 60, 80, 95, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# This many counters keep the count error below 0.05% of the total row count.
FREQUENT_ITEM_COUNTERS = 8_000


def buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Compute the purchase count and a HyperLogLog sketch of buyers per store and month."""
    return purchases.groupBy(
        "num_loja", month_start("data_transacao").alias("month_start")
    ).agg(
        F.count("*").alias("n_purchases"),
        F.hll_sketch_agg("id_pessoa", BUYER_SKETCH_BITS).alias("buyers"),
    )


def estimate_buyer_subtotals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per store and month, with all subtotals, by merging :func:`buyer_sketches`."""
    grain = F.get(
        F.lit(["store_month", "store", "month", "all"]), F.grouping_id().cast("int")
    )
    return (
        sketches.cube("num_loja", "month_start")
        .agg(
            grain.alias("grain"),
            F.sum("n_purchases").alias("n_purchases"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
        )
        .select("grain", "num_loja", "month_start", "n_purchases", "approx_buyers")
    )


def estimate_percentiles(
    df: DataFrame, percents: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate percentiles of ``value`` per ``measure_name``. Estimates are observed values, not interpolated."""
    fractions = [percent / 100 for percent in percents]
    estimates = F.percentile_approx(
        F.col("value").cast("double"), fractions, PERCENTILE_ACCURACY
    )
    return (
        df.groupBy("measure_name")
        .agg(F.count("value").alias("n_values"), estimates.alias("estimates"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percents)), "estimates")).alias(
                "pct", "estimate"
            ),
        )
        .select("measure_name", "pct", "n_values", "estimate")
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find, in one pass, every value with a relative frequency of at least ``support``, and none below half that."""
    report_threshold = 0.75 * support
    n_candidates = math.ceil(2 / support) + 1
    top_k_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.call_function(
                "approx_top_k",
                F.col(name).cast("string"),
                F.lit(n_candidates),
                F.lit(max(FREQUENT_ITEM_COUNTERS, 20 * n_candidates)),
            ).alias("items"),
        )
        for name in columns
    ]
    return (
        df.agg(F.count("*").alias("n_rows"), F.array(*top_k_exprs).alias("leaders"))
        .select("n_rows", F.inline("leaders"))
        .select(
            "n_rows", "column_name", F.inline("items").alias("item_text", "approx_rows")
        )
        .filter(
            F.col("item_text").isNotNull()
            & (F.col("approx_rows") >= report_threshold * F.col("n_rows"))
        )
        .drop("n_rows")
    )
