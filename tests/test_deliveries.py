"""Tests that Python workers process files in small batches. File contents are synthetic."""

import tracemalloc

from freguesia.operators.expand import expand_rows
from freguesia.sources import deliveries
from tests.support import collect_rows

N_FILES, FILE_BYTES = 200, 100_000


def test_unpacks_archive_in_small_batches(spark, tmp_path, monkeypatch):
    archive = spark.range(N_FILES, numPartitions=1).selectExpr(
        "id AS file_id",
        "DATE '2024-01-01' AS ingest_date",
        "'clientes' AS dataset",
        "'a.csv' AS file_name",
        f"binary(repeat('x', {FILE_BYTES})) AS file_bytes",
    )
    map_in_arrow = type(archive).mapInArrow

    def check_batch_size(batch):
        if batch.num_rows > 20:
            raise MemoryError(f"{batch.num_rows} files at once")
        return batch

    def map_with_size_check(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(type(archive), "mapInArrow", map_with_size_check)
    assert deliveries.unpack_archive(archive, str(tmp_path)) == N_FILES
    assert [file.stat().st_size for file in tmp_path.rglob("*.csv")] == [
        FILE_BYTES
    ] * N_FILES
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_expand_rows_keeps_python_memory_bounded(spark):
    def read_files(_: int):
        tracemalloc.start()
        try:
            for _ in range(N_FILES):
                yield bytes(FILE_BYTES), tracemalloc.get_traced_memory()[0]
        finally:
            tracemalloc.stop()

    # Measure only the second input row, because the first includes the overhead of Arrow's lazy imports.
    expanded = expand_rows(
        spark.range(2, numPartitions=1),
        read_files,
        ["id"],
        "content binary, held bigint",
    )
    memory_samples = [
        n_bytes for (n_bytes,) in collect_rows(expanded.filter("id = 1").select("held"))
    ]
    assert len(memory_samples) == N_FILES
    assert max(memory_samples) < 20 * FILE_BYTES
