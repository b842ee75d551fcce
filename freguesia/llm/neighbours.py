"""Exact k-nearest-neighbour search by cosine similarity, using a block matrix join on int8-quantised vectors.

Queries and candidates are hash-partitioned into blocks of bounded size, and each pair of blocks is a *tile*.
Within a tile, the product of the int8 codes estimates every similarity up to a known quantisation error. Pairs
whose upper bound is below the query's ``k``-th best lower bound are pruned, and the rest are rescored from the
original vectors in double precision. A heap then merges each query's top ``k`` across tiles.

Pruning never drops a true neighbour, so recall is 1. A tile emits at most ``k`` rows per query, even when many
vectors are identical. The full matrix product is still computed, so the cost is O(queries * candidates).
"""

import heapq
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from freguesia.llm.arrays import lengths_to_offsets, ranges
from freguesia.llm.frames import (
    hash_partition_id,
    repartition_and_group,
    count_partitions,
)

BLOCK_VALUES = 1 << 20

_PRODUCTS_PER_BATCH = 1 << 20
_ROWS_PER_BATCH = 10_000
# Allows for rounding error, since the bounds are computed in single precision.
_ROUNDING_TOLERANCE = 1e-5
_PAIR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_NEIGHBOUR_SCHEMA = _PAIR_SCHEMA.insert(1, pa.field("rank", pa.int32()))


@dataclass(frozen=True)
class Quantised:
    """Quantised vectors: ``scales * codes`` approximates each unit vector, with L2 error at most ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> "Quantised":
        # Scaling by a power of two is exact, and prevents overflow or underflow when squaring.
        vectors = np.ldexp(
            vectors.astype(np.float64),
            -np.frexp(np.abs(vectors).max(axis=1))[1][:, None],
        )
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        unit_vectors = vectors / norms[:, None]
        scales = (np.abs(unit_vectors).max(axis=1) / 127).astype(np.float32)
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = (
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
            + _ROUNDING_TOLERANCE
        )
        return cls(ids, vectors, norms, codes, scales, errors.astype(np.float32))


def _quantise_block(block: pa.Table) -> Quantised:
    block = block.sort_by([("id", "ascending"), ("variant", "ascending")])
    ids, first_indices = np.unique(block["id"].to_numpy(), return_index=True)
    vectors = (
        block["vector"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    return Quantised.of(ids, vectors[first_indices])


def iter_candidate_pairs(
    queries: Quantised, block: Quantised, k: int, skip_own_id: bool
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the (query, candidate) indices of pairs that may be in the top ``k``, one query batch at a time."""
    # BLAS has no integer matmul, but floating point is exact on integers as long as the sums fit the mantissa.
    exact_dtype = np.float32 if block.codes.shape[1] * 127**2 < 1 << 24 else np.float64
    codes = block.codes.T.astype(exact_dtype)
    kth = max(len(block.ids) - k, 0)
    batch_size = max(_PRODUCTS_PER_BATCH // len(block.ids), 1)
    for start in range(0, len(queries.ids), batch_size):
        batch = slice(start, start + batch_size)
        estimates = (
            (queries.codes[batch].astype(exact_dtype) @ codes)
            * queries.scales[batch, None]
            * block.scales
        )
        errors = queries.errors[batch, None] * (1 + block.errors) + block.errors
        if skip_own_id:
            estimates[queries.ids[batch, None] == block.ids] = -np.inf
        kth_lower_bound = np.partition(estimates - errors, kth, axis=1)[:, kth, None]
        rows, columns = np.nonzero(
            estimates + errors >= np.maximum(kth_lower_bound, -1)
        )
        yield rows + start, columns


def _cosine_similarities(
    queries: Quantised, block: Quantised, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    n_batches = count_partitions(
        len(rows) * block.vectors.shape[1], _PRODUCTS_PER_BATCH
    )
    batches = zip(np.array_split(rows, n_batches), np.array_split(columns, n_batches))
    dot_products = [
        (queries.vectors[row_idx] * block.vectors[col_idx]).sum(axis=1)
        for row_idx, col_idx in batches
    ]
    return np.concatenate(dot_products) / (queries.norms[rows] * block.norms[columns])


def _top_k_in_tile(
    queries: Quantised, block: Quantised, k: int, skip_own_id: bool
) -> Iterator[pa.RecordBatch]:
    for rows, columns in iter_candidate_pairs(queries, block, k, skip_own_id):
        scores = _cosine_similarities(queries, block, rows, columns)
        counts = np.unique(rows, return_counts=True)[1]
        top_k = np.lexsort((-scores, rows))[
            ranges(lengths_to_offsets(counts)[:-1], np.minimum(counts, k))
        ]
        yield pa.record_batch(
            [queries.ids[rows[top_k]], block.ids[columns[top_k]], scores[top_k]],
            schema=_PAIR_SCHEMA,
        )


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Select and rank each query's top ``k`` pairs with a bounded heap. The input must be sorted by query."""
    pairs = (
        pair
        for batch in batches
        for pair in zip(*(column.to_numpy().tolist() for column in batch.columns))
    )
    ranked = (
        (query_id, rank, vec_id, score)
        for query_id, group in itertools.groupby(pairs, itemgetter(0))
        for rank, (_, vec_id, score) in enumerate(
            heapq.nsmallest(k, group, lambda pair: (-pair[2], pair[1])), 1
        )
    )
    while rows := list(itertools.islice(ranked, _ROWS_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*rows))), schema=_NEIGHBOUR_SCHEMA)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    max_abs = F.greatest(F.array_max("vector"), -F.array_min("vector"))
    has_no_nulls = F.size(F.array_compact("vector")) == F.size("vector")
    # Spark orders NaN above infinity, so the upper bound also filters out NaN.
    valid_vectors = vectors.where(
        F.col("id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return valid_vectors.withColumns(
        {"width": F.size("vector"), "variant": F.xxhash64("vector")}
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's ``k`` nearest candidates.

    Ties are broken by the smaller id. Rows are ignored if their integer id is null, or their vector is null,
    empty, all zeros or contains a null or non-finite value. Only vectors of the same dimension are compared,
    and they are deduplicated by id within each dimension. ``block_values`` is the approximate number of vector
    elements per block and does not affect the result.
    """
    if k < 1:
        raise ValueError("Ask for at least one neighbour.")
    queries, candidates = (
        _select_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    n_rows, n_columns = (
        count_partitions(df.agg(F.sum("width")).first()[0], block_values)
        for df in (queries, candidates)
    )

    def group_by_tile(
        vectors: DataFrame, axis: str, n_blocks: int, other_axis: str, n_replicas: int
    ) -> GroupedData:
        partitioned = vectors.withColumn(
            axis, hash_partition_id(n_blocks, "id").cast("int")
        )
        replicated = partitioned.withColumn(
            other_axis, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return repartition_and_group(
            replicated, n_blocks * n_replicas, "row", "column", "width"
        )

    def search_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        if not len(query_block) or not len(candidate_block):
            return _PAIR_SCHEMA.empty_table()
        blocks = map(_quantise_block, (query_block, candidate_block))
        return pa.Table.from_batches(
            _top_k_in_tile(*blocks, k, skip_own_id), _PAIR_SCHEMA
        ).combine_chunks()

    query_tiles = group_by_tile(queries, "row", n_rows, "column", n_columns)
    candidate_tiles = group_by_tile(candidates, "column", n_columns, "row", n_rows)
    pairs = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, from_arrow_schema(_PAIR_SCHEMA)
    )
    by_query = pairs.repartition("query_id").sortWithinPartitions("query_id")
    return by_query.mapInArrow(
        lambda batches: _merge_top_k(batches, k), from_arrow_schema(_NEIGHBOUR_SCHEMA)
    )
