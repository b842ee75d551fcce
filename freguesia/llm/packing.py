"""Pack chunks into training sequences without truncation (best-fit packing; Ding et al., 2024).

Packing is hierarchical. Chunks are hashed into partitions of bounded size, and each partition is packed with
best-fit decreasing. Nearly full bins are final. The underfilled bins of ``FAN_IN`` partitions become the items
of one partition at the next level, recursively up to a single root. Packing operates on lengths only.
"""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.llm.frames import (
    hash_partition_id,
    repartition_and_group,
    count_partitions,
    materialise,
)
from freguesia.llm.tokenizing import SEQUENCE_LENGTH

PARTITION_ITEMS = 100_000
FAN_IN = 16
MIN_FILL_RATIO = 0.99

_PLACEMENT_SCHEMA = (
    "partition long, item long, bin long, offset long, fill long, moves_up boolean"
)


def best_fit(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin that fits it. Return each item's bin and offset."""
    bins_by_free_space = defaultdict(list)
    free_spaces = []
    bins, offsets, n_bins = [], [], 0
    for size in sizes:
        index = bisect_left(free_spaces, size)
        if index == len(free_spaces):
            bin_id = n_bins
            free_space = capacity
            n_bins = n_bins + 1
        else:
            free_space = free_spaces[index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[index]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - size]:
            insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _pack_level(
    items: DataFrame, level: int, n_partitions: int, capacity: int, max_promoted: int
) -> DataFrame:
    """Assign each ``item`` a bin and offset within its ``partition``, and flag bins to promote to the next level."""

    def pack_partition(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("item", "ascending")])
        sizes = table["size"].to_numpy()
        bins, offsets = best_fit(sizes.tolist(), capacity)
        fills = np.bincount(bins, sizes).astype(np.int64)
        # Best fit leaves at most one bin half empty, so only the emptiest bins have space to merge with another.
        emptiest = np.argsort(fills, kind="stable")[:max_promoted]
        is_promoted = np.isin(
            bins, emptiest[fills[emptiest] < MIN_FILL_RATIO * capacity]
        )
        bin_ids = (level << 58) + bins * n_partitions + table["partition"][0].as_py()
        placements = {
            "bin": bin_ids,
            "offset": offsets,
            "fill": fills[bins],
            "moves_up": is_promoted,
        }
        return pa.table(
            {"partition": table["partition"], "item": table["item"], **placements}
        )

    return materialise(
        repartition_and_group(items, n_partitions, "partition").applyInArrow(
            pack_partition, _PLACEMENT_SCHEMA
        )
    )


def _pack_recursively(
    items: DataFrame, level: int, n_partitions: int, capacity: int, max_promoted: int
) -> DataFrame:
    """Pack this level and all higher levels, returning ``item``, ``sequence_id`` and ``offset``."""
    placements = _pack_level(items, level, n_partitions, capacity, max_promoted)
    if n_partitions == 1:
        return placements.select("item", F.col("bin").alias("sequence_id"), "offset")

    n_parents = count_partitions(n_partitions, FAN_IN)
    underfilled = placements.filter(F.col("moves_up") & (F.col("offset") == 0))
    promoted = underfilled.select(F.col("partition") % n_parents, "bin", "fill").toDF(
        "partition", "item", "size"
    )
    merged = _pack_recursively(
        promoted, level + 1, n_parents, capacity, max_promoted
    ).toDF("bin", "merged_into", "shift")
    return placements.join(merged, "bin", "left").select(
        "item",
        F.coalesce("merged_into", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
    )


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    length_column: str = "length",
    partition_items: int = PARTITION_ITEMS,
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``. Each sequence is filled contiguously from offset 0.

    Every row is assigned exactly once, including duplicates. Both columns are null for a row whose length is
    null, not positive or above ``capacity``. Packing is deterministic for the same input files.
    """
    fields = (chunks[i].alias(f"_{i}") for i in range(len(chunks.columns)))
    size = F.col(length_column).cast("long").alias("size")
    rows = materialise(
        chunks.select(*fields, size, F.monotonically_increasing_id().alias("item"))
    )
    n_partitions = count_partitions(rows.count(), partition_items)

    items = rows.filter(F.col("size").between(1, capacity))
    items = items.select(
        hash_partition_id(n_partitions, "item").alias("partition"), "item", "size"
    )
    placements = _pack_recursively(
        items, 0, n_partitions, capacity, max(partition_items // FAN_IN, FAN_IN)
    )
    new_cols = ("sequence_id", "offset")
    input_cols = (
        F.col(f"_{i}").alias(name)
        for i, name in enumerate(chunks.columns)
        if name.lower() not in new_cols
    )
    return rows.join(placements, "item", "left").select(*input_cols, *new_cols)


def assemble_sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Aggregate to one row per sequence with its ``length``, ``ids``, ``documents`` and their ``offsets``."""
    parts = F.array_sort(
        F.collect_list(F.struct("offset", F.col(id_column).alias("document"), "ids"))
    )
    assigned = packed.filter(F.col("sequence_id").isNotNull())
    sequences = assigned.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.document").alias("documents"),
        F.col("parts.offset").alias("offsets"),
    )
