"""Data quality metrics for any table. Counts are 0, never null, on an empty table."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freguesia.functions.measures import rounded_share, sum_counts
from freguesia.functions.text import missing_to_null
from freguesia.operators.cleaning import Coercion, named
from freguesia.operators.lookup import count_by


def count_nulls(column: str) -> Column:
    """Return an aggregate expression that counts null values."""
    return F.count_if(F.col(column).isNull())


def count_negatives(value: Column) -> Column:
    """Return an aggregate expression that counts negative values."""
    return F.count_if(value < 0)


def flag_orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Add ``is_orphan``, true if the join key is null or absent from ``parents``, where it must be unique.

    Pre-aggregate ``children`` so that hot keys do not skew the join. This uses an outer join because
    Spark may push an anti-join below that aggregation.
    """
    parent_keys = parents.select(key, F.lit(False).alias("is_orphan"))
    return children.join(parent_keys, key, "left").fillna({"is_orphan": True})


def check_ranges(df: DataFrame, bounds: Mapping[str, tuple[Any, Any]]) -> DataFrame:
    """Count each column's nulls and its values below, above and within inclusive bounds, in one pass."""
    checks = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("n_rows"),
            count_nulls(name).alias("n_null"),
            F.count_if(F.col(name) < F.lit(low)).alias("n_below"),
            F.count_if(F.col(name) > F.lit(high)).alias("n_above"),
            F.count_if(F.col(name).between(F.lit(low), F.lit(high))).alias("n_inside"),
        )
        for name, (low, high) in bounds.items()
    ]
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's missing count, exact distinct count and maximum string length in one pass.

    Values are not trimmed, so missing-value markers count as missing only if they are not padded.
    """
    is_string = {name: dtype == "string" for name, dtype in df.dtypes}
    values = F.array(*(named(name).cast("string") for name in columns))
    unpivoted = df.select(F.posexplode(values).alias("column_no", "value"))
    value_counts = count_by(unpivoted, "column_no", "value").withColumn(
        "value", missing_to_null("value")
    )

    def build_profile(column_no: int, name: str) -> Column:
        in_column = F.col("column_no") == column_no
        n_rows = sum_counts("n_rows", in_column)
        n_null = sum_counts("n_rows", in_column & F.col("value").isNull())
        return F.struct(
            F.lit(name).alias("column_name"),
            n_rows.alias("n_rows"),
            n_null.alias("n_null"),
            rounded_share(n_null, n_rows).alias("null_share"),
            F.count(F.when(in_column, F.col("value"))).alias("n_distinct"),
            F.max(F.when(in_column & F.lit(is_string[name]), F.length("value"))).alias(
                "max_length"
            ),
        )

    profiles = F.array(
        *(build_profile(column_no, name) for column_no, name in enumerate(columns))
    )
    return value_counts.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def find_coercion_failures(
    cleaned: DataFrame, coercions: Mapping[str, Coercion], *id_columns: str
) -> DataFrame:
    """Return one row (``column_name``, ``lost_text``) per value that type coercion would turn into null."""
    failed_values = [
        F.when(coerce(c).isNull(), named(c)).alias(c) for c, coerce in coercions.items()
    ]
    return (
        cleaned.select(*id_columns, *failed_values)
        .unpivot(list(id_columns), list(coercions), "column_name", "lost_text")
        .filter(F.col("lost_text").isNotNull())
    )
