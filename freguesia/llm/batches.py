"""Run vectorized Python code over whole documents in size-bounded chunks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from freguesia.llm.arrays import lengths_to_offsets

CHUNK_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 10_000_000

Kernel = Callable[..., pa.Array]


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the maximum Arrow batch size, unless it is already configured on the session.

    The JVM and Python each hold several off-heap copies of a batch. The setting persists but does not affect results.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def iter_chunk_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Return slices of consecutive rows with about ``size`` bytes or list items each. Rows are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(values).fill_null(0).to_numpy())
    balanced_size = offsets[-1] // max(1, -(-offsets[-1] // size)) + 1
    starts = np.flatnonzero(np.diff(offsets[:-1] // balanced_size, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def map_chunks(
    kernel_factory: Callable[[], Kernel],
    return_type: pa.DataType,
    *columns: Column,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply a kernel to ``columns`` as an Arrow UDF, chunking by the first column, which should be the largest.

    ``kernel_factory`` runs once per task and returns the kernel, a function from arrays to an array.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch.field(0), size):
                yield kernel(*batch[chunk_slice].flatten())

    limit_arrow_batch_size(SparkSession.active())
    # The UDF is deterministic. Marking it nondeterministic only stops Catalyst from re-evaluating it for a filter.
    udf = F.arrow_udf(
        process_batches, from_arrow_type(return_type)
    ).asNondeterministic()
    return udf(F.struct(*(column.alias(f"_{n}") for n, column in enumerate(columns))))
