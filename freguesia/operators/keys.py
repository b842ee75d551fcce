"""Primary key validation, deduplication and quarantine, since Parquet tables do not enforce keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.functions.measures import sum_counts
from freguesia.operators.lookup import Lookup, count_by


class PrimaryKeyError(ValueError):
    """Raised when a table about to be published has a null or duplicate key."""


def repeated_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the duplicate keys with their row count ``n_rows``, treating nulls as equal."""
    return count_by(df, *keys).filter(F.col("n_rows") > 1)


def count_key_violations(
    df: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``n_null_ids`` and ``n_repeated_ids`` for the table, or per ``within`` group."""
    is_null = F.col(key).isNull()
    return (
        count_by(df, *within, key)
        .groupBy(*within)
        .agg(
            sum_counts("n_rows").alias("n_rows"),
            sum_counts("n_rows", is_null).alias("n_null_ids"),
            F.count_if(~is_null & (F.col("n_rows") > 1)).alias("n_repeated_ids"),
        )
    )


def require_primary_key(df: DataFrame, key: str) -> None:
    """Raise :class:`PrimaryKeyError` unless ``key`` is non-null and unique."""
    violations = count_key_violations(df, key).first()
    if violations.n_null_ids or violations.n_repeated_ids:
        raise PrimaryKeyError(
            f"{key} is null on {violations.n_null_ids} rows and has {violations.n_repeated_ids} repeated values."
        )


def _get_min_max_rows(df: DataFrame, key: str, within: Sequence[str]) -> DataFrame:
    """Return each key's minimum and maximum row, which are equal if and only if all its rows are identical."""
    values = F.struct(*(c for c in df.columns if c != key and c not in within))
    return df.groupBy(key, *within).agg(
        F.min(values).alias("least"),
        F.max(values).alias("greatest"),
        F.count("*").alias("n_rows"),
    )


def get_unambiguous_rows(
    df: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row for each non-null key whose rows are all identical."""
    min_max_rows = _get_min_max_rows(df.filter(F.col(key).isNotNull()), key, within)
    return (
        min_max_rows.filter("least = greatest")
        .select(key, *within, "least.*")
        .select(df.columns)
    )


def get_ambiguous_rows(
    df: DataFrame, key: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct rows excluded by :func:`get_unambiguous_rows`, with ``reason`` and ``n_rows``."""
    duplicates = _get_min_max_rows(df, key, within).filter(F.col("n_rows") > 1)
    in_conflict = (F.col("least") != F.col("greatest")).alias("in_conflict")
    conflicts = Lookup(
        duplicates.select(key, *within, "n_rows", in_conflict), key, *within
    )
    reason = F.when(F.col(key).isNull(), "null_id").when(
        F.col("in_conflict"), "conflicting_id"
    )
    quarantined = conflicts.attach(df, "in_conflict").filter(reason.isNotNull())
    return count_by(quarantined, *df.columns, reason.alias("reason"))
