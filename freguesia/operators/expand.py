"""A lateral join with a Python generator, for processing each file or distinct string value."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000
# A worker holds several copies of a batch: as Python objects, in Arrow, and serialized for the socket.
_BATCH_BYTES = 1 << 20
# Session config for actions whose input rows contain entire files.
SMALL_INPUT_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_BATCH_BYTES)}


def expand_rows(
    df: DataFrame,
    expand: Callable[..., Iterable[tuple]],
    input_columns: Sequence[str],
    new_columns_ddl: str,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Call ``expand`` with each row's ``input_columns`` values and emit one row per tuple it yields.

    ``new_columns_ddl`` is the schema of the tuples. Their fields follow the ``carry`` passthrough columns
    (all columns by default). Output batches are bounded in size, however many rows one input row produces.
    """
    carry = list(df.columns if carry is None else carry)
    added_schema = StructType.fromDDL(new_columns_ddl)
    added_arrow_schema = to_arrow_schema(added_schema)
    binary_indices = [
        i
        for i, field in enumerate(added_arrow_schema)
        if pa.types.is_binary(field.type)
    ]

    def build_output_batch(
        batch: pa.RecordBatch, source_indices: list[int], rows: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = [batch.column(name).take(source_indices) for name in carry]
        added_arrays = [
            pa.array(values, field.type)
            for values, field in zip(zip(*rows), added_arrow_schema)
        ]
        return pa.record_batch(
            passthrough_arrays + added_arrays, names=carry + added_arrow_schema.names
        )

    def expand_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, rows, n_bytes = [], [], 0
            inputs = zip(*(batch.column(name).to_pylist() for name in input_columns))
            for source_index, values in enumerate(inputs):
                for row in expand(*values):
                    source_indices.append(source_index)
                    rows.append(row)
                    for binary_index in binary_indices:
                        n_bytes += len(row[binary_index])
                    if len(rows) >= _BATCH_ROWS or n_bytes >= _BATCH_BYTES:
                        yield build_output_batch(batch, source_indices, rows)
                        source_indices, rows, n_bytes = [], [], 0
            if rows:
                yield build_output_batch(batch, source_indices, rows)

    input_df = df.select(*dict.fromkeys([*carry, *input_columns]))
    schema = StructType([input_df.schema[name] for name in carry] + added_schema.fields)
    return input_df.mapInArrow(expand_batches, schema)
