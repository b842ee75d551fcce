"""Tests for versioned table writes and the shared checkpoint directory."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from freguesia import runtime
from freguesia.operators.keys import PrimaryKeyError, require_primary_key
from freguesia.runtime import create_small_df
from freguesia.sources.tables import PartitionedTable, Table
from tests.support import assert_same_rows


def test_write_or_validation_failure_preserves_existing_rows(spark, tmp_path):
    table = Table(spark, tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2), notes={"load": 1})
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()))
    with pytest.raises(PrimaryKeyError):
        table.replace(
            spark.range(2).union(spark.range(2)),
            verify=lambda df: require_primary_key(df, "id"),
        )
    assert_same_rows(table.read(), [(0,), (1,)])
    assert (table.notes(), table.superseded()) == ({"load": 1}, [])

    table.replace(table.read().filter("id = 1"))
    assert_same_rows(table.read(), [(1,)])
    assert len(table.superseded()) == 3


def test_csv_table_round_trips_special_characters(spark, tmp_path):
    texts = [
        'say "a, b"',
        "two\nlines",
        "cr\r\nlf",
        " padded\t",
        "back\\slash\\",
        "#hash",
        "São 📱",
        "",
        None,
    ]
    rows = [(text, Decimal("1.50"), datetime(2018, 11, 4, 0, 30)) for text in texts]
    input_df = create_small_df(
        spark, rows, "text string, amount decimal(18,2), moment timestamp_ntz"
    )
    stored_df = Table(spark, tmp_path / "csv", "csv").replace(input_df)
    assert_same_rows(stored_df, [(text or None, *rest) for text, *rest in rows])


def test_partitions_are_overwritten_independently(spark, tmp_path):
    table = PartitionedTable(spark, tmp_path / "parted", "day", DateType())
    first_day = date(2024, 1, 1)
    second_day = date(2024, 1, 2)
    table.part(first_day).replace(spark.range(5))
    table.part(second_day).replace(spark.range(1))
    table.part(first_day).replace(spark.range(7, 8))
    (tmp_path / "parted" / "day=2024-01-03" / "version=1").mkdir(parents=True)
    assert_same_rows(table.read(), [(7, first_day), (0, second_day)])


def test_scratch_paths_use_session_checkpoint_directory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(runtime.CHECKPOINT_SETTING, str(tmp_path))
    assert Path(runtime.new_scratch_path(session, "x")).parent == tmp_path


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=runtime.CHECKPOINT_SETTING):
        runtime.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
