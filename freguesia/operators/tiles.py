"""Pairwise operations partitioned into tiles of bounded size, with a tile count that scales with the data."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from freguesia.functions.similarity import Outline, find_best_matches
from freguesia.operators.lookup import Lookup, count_by
from freguesia.runtime import checkpoint_with_metrics, estimate_task_count

ENTRIES_PER_TILE = 2_000
PAIRS_PER_TILE = 1_000_000

_MATCH_SCHEMA = pa.struct(
    {"place": pa.int64(), "value_key": pa.string(), "score": pa.float64()}
)


def _replicate_to_tiles(
    df: DataFrame, axis: str, n_buckets: int | Column, other: str, n_other: int | Column
) -> DataFrame:
    """Hash each row into one bucket on ``axis`` and replicate it to every bucket on the ``other`` axis."""
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(n_buckets))
    other_buckets = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_other) - 1))
    return df.select("*", bucket.alias(axis), other_buckets.alias(other))


def find_closest_entries(
    values: DataFrame,
    entries: DataFrame,
    keep: int | None = None,
    at_least: float = 0.0,
) -> DataFrame:
    """Fuzzy-join ``entries.match_key`` to ``values.value_key``, keeping pairs that score ``at_least`` or higher.

    If ``keep`` is set, each tile returns only the top matches per value, with ties broken by the first column
    of ``entries``. The search is exact at any scale: every value is paired with every entry, and scoring is
    skipped only when an entry's characters rule out a match.
    """
    values, value_metrics = checkpoint_with_metrics(
        values.select("value_key"), n=F.count("*")
    )
    entries, entry_metrics = checkpoint_with_metrics(entries, n=F.count("*"))
    n_tasks = estimate_task_count(
        values.sparkSession, value_metrics["n"] * entry_metrics["n"], PAIRS_PER_TILE
    )
    n_tile_columns = max(math.ceil(entry_metrics["n"] / ENTRIES_PER_TILE), 1)
    n_tile_rows = math.ceil(2 * n_tasks / n_tile_columns)
    entry_columns = entries.columns
    schema = (
        StructType(list(entries.schema))
        .add("value_key", "string")
        .add("score", "double")
    )

    def match_tile(tile_values: pa.Table, tile_entries: pa.Table) -> pa.Table:
        sorted_entries = tile_entries.select(entry_columns).sort_by(entry_columns[0])
        index_by_key = {
            key: index
            for index, key in enumerate(sorted_entries["match_key"].to_pylist())
        }
        outlines = list(map(Outline.of, index_by_key))
        matches = [
            (index_by_key[key], value, score)
            for value in tile_values["value_key"].to_pylist()
            for key, score in find_best_matches(value, outlines, keep, at_least)
        ]
        indices, value_keys, scores = pa.array(matches, _MATCH_SCHEMA).flatten()
        return (
            sorted_entries.take(indices)
            .append_column("value_key", value_keys)
            .append_column("score", scores)
        )

    tiled_dfs = (
        _replicate_to_tiles(
            values, "tile_row", n_tile_rows, "tile_column", n_tile_columns
        ),
        _replicate_to_tiles(
            entries, "tile_column", n_tile_columns, "tile_row", n_tile_rows
        ),
    )
    tile_keys = ("tile_row", "tile_column")
    grouped_values, grouped_entries = (
        df.repartition(n_tasks, *tile_keys).groupBy(*tile_keys) for df in tiled_dfs
    )
    return grouped_values.cogroup(grouped_entries).applyInArrow(match_tile, schema)


def join_in_tiles(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform an inner equi-join, salting skewed keys to spread their row pairs across tasks."""
    tile_side_length = math.isqrt(PAIRS_PER_TILE)
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    key_counts = (
        count_by(left, key)
        .toDF(key, "n_left")
        .join(count_by(right, key).toDF(key, "n_right"), key)
    )
    grid_shape = {
        "n_down": F.ceil(n_left / tile_side_length),
        "n_across": F.ceil(n_right / tile_side_length),
    }
    grid_lookup = Lookup(
        key_counts.withColumns(grid_shape | {"n_rows": n_left + n_right}), key
    )
    n_pairs = grid_lookup.table.agg(F.sum(n_left * n_right)).first()[0] or 0

    def attach_grid(df: DataFrame) -> DataFrame:
        return grid_lookup.attach(df, *grid_shape).filter(F.col("n_down").isNotNull())

    join_keys = [key, "tile_row", "tile_column"]
    n_tasks = estimate_task_count(left.sparkSession, n_pairs, PAIRS_PER_TILE)
    tiled_dfs = (
        _replicate_to_tiles(
            attach_grid(left),
            "tile_row",
            F.col("n_down"),
            "tile_column",
            F.col("n_across"),
        ),
        _replicate_to_tiles(
            attach_grid(right),
            "tile_column",
            F.col("n_across"),
            "tile_row",
            F.col("n_down"),
        ),
    )
    tiled_left, tiled_right = (
        df.drop(*grid_shape).repartition(n_tasks, *join_keys) for df in tiled_dfs
    )
    return tiled_left.join(tiled_right.hint("merge"), join_keys).drop(*join_keys[1:])
