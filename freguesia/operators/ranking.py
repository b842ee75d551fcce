"""Exact running totals, ranks and order statistics that distribute large groups across tasks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freguesia.operators.lookup import Lookup
from freguesia.runtime import checkpoint_with_metrics


def add_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add ``running_<name>`` (including the current row) and ``total_<name>`` for each amount.

    ``order_by`` must be unique within a group. Rows are split into range partitions of similar size,
    so a large group spans many. Each partition computes a local running total, offset by the sum of
    the preceding partitions. The offsets need only one row per partition and group.
    """
    # Range boundaries are sampled, so checkpoint to ensure both branches see the same partitions.
    partitioned, metrics = checkpoint_with_metrics(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        ),
        n_slices=F.coalesce(F.max("_slice"), F.lit(0)) + 1,
    )
    keys = ["_slice", *group_by]
    group_window = Window.partitionBy(*group_by)
    offset_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            *(F.sum(amount).alias(name) for name, amount in amounts.items()),
        )
        .select(
            *keys,
            "n_rows",
            *(
                F.sum(name).over(offset_window).alias(f"running_{name}")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running = {
        f"running_{name}": F.coalesce(f"running_{name}", F.lit(0))
        + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    joined = Lookup(offsets, *keys).attach(
        partitioned, *running, *(f"total_{name}" for name in amounts)
    )
    # Hash partitioning on the partition ID would give some tasks several ranges and others none.
    return (
        joined.repartitionById(metrics["n_slices"], F.col("_slice"))
        .withColumns(running)
        .drop("_slice")
    )


def add_value_positions(
    histogram: DataFrame, group_by: Sequence[str], column: str
) -> DataFrame:
    """Add ascending sort positions to a histogram (one row per group and value, with ``n_rows``).

    Adds the 1-based ``first_position`` and ``last_position``, and the group's ``n_values``.
    """
    cumulative = add_running_totals(
        histogram, group_by, [column], {"rows": F.col("n_rows")}
    )
    return cumulative.withColumnsRenamed(
        {"running_rows": "last_position", "total_rows": "n_values"}
    ).withColumn("first_position", F.col("last_position") - F.col("n_rows") + 1)


def value_at(column: str, position: Column) -> Column:
    """Return the value at ``position``, as an aggregate over :func:`add_value_positions` output."""
    contains_position = position.between(
        F.col("first_position"), F.col("last_position")
    )
    return F.max(F.when(contains_position, F.col(column)))


def exact_quantile(column: str, numerator: int, denominator: int) -> Column:
    """Return the nearest-rank quantile, as an aggregate over :func:`add_value_positions` output.

    This is the value at position ``ceil(n_values * numerator / denominator)``.
    """
    return value_at(
        column,
        F.expr(f"(n_values * {numerator} + {denominator - 1}) div {denominator}"),
    )


def exact_median(column: str) -> Column:
    """Return the median, as an aggregate over :func:`add_value_positions` output.

    For an even count, this is the mean of the two middle values.
    """
    upper = value_at(column, F.expr("n_values div 2 + 1"))
    return ((exact_quantile(column, 1, 2) + upper) / 2).cast("double")
