"""Skew-safe lookups that join results computed once per distinct key back onto the source rows."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freguesia.runtime import checkpoint_with_metrics

BROADCAST_BYTES = 32 << 20
# A streaming query collects and rebroadcasts the table for every micro-batch, so its threshold is much lower.
BATCH_BROADCAST_BYTES = 2 << 20
MAX_HOT_KEYS = 10_000
_FIELD_OVERHEAD_BYTES = 16


def count_by(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """Return the row count ``n_rows`` for each distinct key, including null."""
    return rows.groupBy(*keys).agg(F.count("*").alias("n_rows"))


def find_hot_keys(rows: DataFrame, key: str, more_rows_than: int) -> list:
    """Return the non-null keys with too many rows for one task, so that they can be handled separately.

    The list is capped at ``MAX_HOT_KEYS``. Any key past the cap has less than ``1 / MAX_HOT_KEYS`` of the rows.
    """
    counts = count_by(rows.filter(F.col(key).isNotNull()), key).filter(
        F.col("n_rows") > more_rows_than
    )
    return [row[key] for row in counts.orderBy(F.desc("n_rows")).take(MAX_HOT_KEYS)]


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``left``."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, key: str, broadcast_bytes: int | None = None
) -> DataFrame:
    """Return the rows of a large ``stored`` table whose key appears in ``batch``.

    If the batch keys fit the broadcast threshold, they are broadcast to filter the table map-side, so only
    matching rows are shuffled. Otherwise a sort-merge join keeps the keys on the executors.
    """
    batch_keys = Lookup(count_by(batch, key), key, broadcast_bytes=broadcast_bytes)
    strategy = (
        "broadcast" if batch_keys.n_bytes <= batch_keys.broadcast_bytes else "merge"
    )
    return stored.join(batch_keys.table.select(key).hint(strategy), key, "left_semi")


def _estimate_row_bytes(df: DataFrame) -> Column:
    variable_width_columns = [
        name for name, dtype in df.dtypes if dtype in ("string", "binary")
    ]
    lengths = (
        F.coalesce(F.octet_length(name), F.lit(0)) for name in variable_width_columns
    )
    return reduce(operator.add, lengths, F.lit(_FIELD_OVERHEAD_BYTES * len(df.columns)))


class Lookup:
    """A checkpointed lookup table with size metrics, a flat schema and one row per key.

    Its ``n_rows`` column holds each key's row count in the large table; see :func:`count_by`.
    """

    def __init__(
        self, table: DataFrame, *keys: str, broadcast_bytes: int | None = None
    ):
        self.keys = keys
        self.broadcast_bytes = broadcast_bytes or BROADCAST_BYTES
        self.table, metrics = checkpoint_with_metrics(
            table,
            n_keys=F.count("*"),
            n_bytes=F.sum(_estimate_row_bytes(table)),
            n_rows=F.sum("n_rows"),
        )
        self.n_keys = metrics["n_keys"]
        self.n_bytes = metrics["n_bytes"] or 0
        self.n_rows = metrics["n_rows"] or 0

    def attach(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Left-join ``columns`` onto ``rows``, replacing existing columns of the same name.

        A table within the broadcast threshold is broadcast in full. Otherwise a key is broadcast only if
        its share of the rows is at least its share of the threshold. Row shares sum to at most 1, so these
        hot keys always fit. The remaining keys are rare, and only their rows are shuffled.
        """
        rows = rows.drop(*columns)
        lookup_columns = [*self.keys, *columns]
        if self.n_bytes <= self.broadcast_bytes:
            return join_null_safe(
                rows, F.broadcast(self.table.select(lookup_columns)), self.keys, "left"
            )

        is_hot_key = (
            F.col("n_rows") / self.n_rows
            >= _estimate_row_bytes(self.table) / self.broadcast_bytes
        )
        hot_lookup = F.broadcast(self.table.filter(is_hot_key).select(lookup_columns))
        rare_lookup = (
            self.table.filter(~is_hot_key).select(lookup_columns).hint("merge")
        )
        rare_rows = join_null_safe(rows, hot_lookup, self.keys, "left_anti")
        return join_null_safe(rows, hot_lookup, self.keys, "inner").unionByName(
            join_null_safe(rare_rows, rare_lookup, self.keys, "left")
        )
