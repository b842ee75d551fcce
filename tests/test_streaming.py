"""Tests for streaming jobs and sinks, including restarts and out-of-order input."""

import json
import random
from datetime import date, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from freguesia.jobs import sql, streams
from freguesia.operators.lookup import Lookup
from freguesia.runtime import create_small_df
from freguesia.streaming import files, ledger
from freguesia.streaming.runner import replay, read_parquet_stream
from freguesia.streaming.sinks import AppendSink, KeyedRows, RunningTotalsSink
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    query,
    recorded_plans,
    collect_rows,
    fail_at_commit,
)


@pytest.mark.parametrize(
    "job, commit_no, committed",
    [
        (streams.stream_rfv_segments, 3, True),
        (streams.stream_rfv_segments, 3, False),
        (streams.stream_silver_transactions, 3, False),
        (streams.stream_daily_product_sales, 3, True),
        (streams.stream_activity_spells, 3, True),
        (streams.stream_quality_monitor, 3, False),
        (streams.stream_customer_upsert, 6, True),
        (streams.stream_file_ingest, 3, True),
        (streams.stream_file_ingest, 5, True),
    ],
)
def test_stream_recovers_from_failure_before_or_after_commit(
    spark, awkward, awkward_db, tmp_path, job, commit_no, committed
):
    with fail_at_commit(commit_no, committed), pytest.raises(StreamingQueryException):
        job(spark, awkward, str(tmp_path))
    assert_same_rows(
        job(spark, awkward, str(tmp_path)), query(awkward_db, job.__name__).fetchall()
    )


def test_deduplicates_across_batches_and_restarts(spark, awkward, awkward_db, tmp_path):
    table = pq.read_table(f"{awkward}/raw_transacoes.parquet")
    shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def ingest_batch(name: str, row_indices: list[int]):
        pq.write_table(table.take(row_indices), input_dir / f"{name}.parquet")
        raw_stream = read_parquet_stream(spark, str(input_dir), ledger.SCHEMA)
        return ledger.deduplicate_transactions(raw_stream, str(tmp_path / "out")).wait()

    ingest_batch("first", shuffled_indices[:2000] + shuffled_indices[:1] * 1000)
    with fail_at_commit(1), pytest.raises(StreamingQueryException):
        ingest_batch("second", shuffled_indices[1500:3000])
    result = collect_rows(
        ingest_batch("third", shuffled_indices[3000:] + shuffled_indices[:500])
    )

    source_rows = awkward_db.sql(f"""
        SELECT id_pessoa, date_text, produto, amount_text, num_loja, ingest_date
        FROM ({sql.build_statement("ledger_rows")}) WHERE NOT is_empty
    """).fetchall()
    assert_same_rows([row[:5] for row in result], {row[:5] for row in source_rows})
    assert set(result) <= set(source_rows)


def test_rerun_processes_new_files_in_source_directory(
    spark, awkward, awkward_db, tmp_path
):
    table = pq.read_table(f"{awkward}/raw_transacoes.parquet")
    input_dir = tmp_path / "raw_transacoes.parquet"
    input_dir.mkdir()
    pq.write_table(table[:1000], input_dir / "0.parquet")
    streams.stream_rfv_segments(spark, str(tmp_path), str(tmp_path / "out"))
    for start in range(1000, len(table), 1000):
        pq.write_table(table[start : start + 1000], input_dir / f"{start}.parquet")
    result_df = streams.stream_rfv_segments(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(result_df, query(awkward_db, "stream_rfv_segments").fetchall())


def test_replay_rejects_changed_source_file(spark, small, awkward, tmp_path):
    replay(spark, f"{small}/raw_transacoes.parquet", ledger.SCHEMA, str(tmp_path))
    with pytest.raises(ValueError, match="has changed"):
        replay(spark, f"{awkward}/raw_transacoes.parquet", ledger.SCHEMA, str(tmp_path))


def test_rows_with_null_id_are_quarantined(spark, awkward, awkward_db, tmp_path):
    streams.stream_customer_upsert(spark, awkward, str(tmp_path))
    quarantined_df = AppendSink(
        spark, tmp_path / "live_customers" / "without_id"
    ).read()
    expected = (
        query(awkward_db, "register_rows")
        .filter("id_pessoa IS NULL")
        .select(*quarantined_df.columns)
    )
    assert_same_rows(quarantined_df, expected.fetchall())
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_files_are_ingested_and_logged_once_even_if_empty(spark, tmp_path):
    drop_dir = tmp_path / "drop" / "ingest_date=2024-01-01" / "clientes"
    drop_dir.mkdir(parents=True)

    def ingest_file(name: str, content: bytes) -> tuple:
        (drop_dir / name).write_bytes(content)
        dirs = (str(tmp_path / dir_name) for dir_name in ("drop", "landing", "out"))
        return collect_rows(files.ingest_files(spark, *dirs).wait())[0][2:]

    assert ingest_file("a b.csv", b"CIDADE\nS\xe3o\n") == (1, 11, 0, 1, 1)
    assert ingest_file("empty.csv", b"") == (2, 11, 1, 1, 1)
    assert ingest_file("copy.csv", b"CIDADE\nS\xe3o\n") == (3, 22, 1, 2, 2)
    manifest_rows = (
        files.get_manifest_table(spark, str(tmp_path / "out"))
        .read()
        .filter("readable")
        .collect()
    )
    bronze_paths = [
        Path(json.loads(row.record)["bronze_path"].removeprefix("file:"))
        for row in manifest_rows
    ]
    assert [path.read_bytes() for path in bronze_paths] == [b"CIDADE\nS\xe3o\n"] * 2


def test_upsert_sink_compacts_batches(spark, tmp_path):
    sink = KeyedRows(spark, tmp_path, "id", compact_every=2)
    expected = {}
    for batch_id in range(6):
        changes = {batch_id: batch_id, 0: None if batch_id == 5 else batch_id}
        sink.take(
            batch_id, create_small_df(spark, changes.items(), "id int, value int")
        )
        expected |= changes
    assert_same_rows(sink.read(), expected.items())
    assert {Path(file).parts[-3] for file in sink.read().inputFiles()} == {
        "batch_id=4",
        "batch_id=5",
    }


def test_readers_do_not_see_uncommitted_batch(spark, tmp_path):
    for sink in (
        KeyedRows(spark, tmp_path / "rows", "id"),
        RunningTotalsSink(spark, tmp_path / "sums", ["id"]),
    ):
        with pytest.raises(FileNotFoundError):
            sink.read()
        sink.take(0, create_small_df(spark, [(1, 5)], "id int, value int"))
        with fail_at_commit(1), pytest.raises(InterruptedError):
            sink.take(1, create_small_df(spark, [(1, 7)], "id int, value int"))
        assert_same_rows(sink.read(), [(1, 5)])


def has_semi_join_before_shuffle(plan: str, source: str) -> bool:
    plan_above_source = plan.partition(source)[0]
    return plan_above_source.rfind("LeftSemi, BuildRight") > plan_above_source.rfind(
        "Exchange"
    )


def test_batch_lookup_does_not_shuffle_stored_table(wide, tmp_path):
    sink = KeyedRows(wide, tmp_path, "id")
    sink.take(0, wide.range(1000).selectExpr("id", "-id AS value"))
    matched_df = sink.before(1, wide.range(5, 7))
    assert has_semi_join_before_shuffle(get_physical_plan(matched_df), "FileScan")
    assert_same_rows(matched_df, [(5, -5), (6, -6)])


@pytest.mark.parametrize("start", [ledger.silver_transactions, ledger.quality_monitor])
def test_batch_does_not_shuffle_customer_table(wide, small, tmp_path, start):
    customers_df = wide.range(0, 123_456).toDF("id_pessoa")
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        pq.read_table(f"{small}/raw_transacoes.parquet")[:50],
        tmp_path / "inbox" / "0.parquet",
    )
    with recorded_plans() as plans:
        start(
            read_parquet_stream(wide, str(tmp_path / "inbox"), ledger.SCHEMA),
            customers_df,
            str(tmp_path / "out"),
        ).wait()
    (plan,) = (plan for plan in plans if "Range (0, 123456" in plan)
    assert has_semi_join_before_shuffle(plan, "Range (0, 123456")


def test_batch_size_is_configurable(spark, small, tmp_path):
    streams.stream_daily_product_sales(spark, small, str(tmp_path), batch_rows=900)
    assert len(list(tmp_path.glob("*/table/batch_id=*"))) >= 5


@pytest.fixture(scope="module")
def long_ledger(tmp_path_factory) -> str:
    """Write six synthetic files of 900,000 rows, each with one sale per customer ID 0-2 and otherwise empty rows."""
    input_dir = tmp_path_factory.mktemp("long") / "raw_transacoes.parquet"
    input_dir.mkdir()
    transactions = duckdb.sql("""
        SELECT sales.*, DATE '2024-01-02' AS ingest_date
        FROM range(900000) lines (n) LEFT JOIN (
            SELECT range AS id_pessoa, '2024-01-01' AS data_transacao, 'vale' AS produto,
                   '10.00' AS valor_transacao, '1' AS num_loja
            FROM range(3)
        ) sales ON n = id_pessoa
    """)
    for n in range(6):
        transactions.write_parquet(str(input_dir / f"{n}.parquet"))
    return str(input_dir.parent)


def count_batches(out_dir: Path) -> int:
    return len(list(out_dir.glob("*/table/batch_id=*")))


def test_large_ledger_does_not_increase_replay_batch_count(
    spark, long_ledger, tmp_path
):
    scores_df = streams.stream_rfv_segments(spark, long_ledger, str(tmp_path))
    assert_same_rows(
        scores_df.select("id_pessoa", "frequencia_total"), [(n, 6) for n in range(3)]
    )
    assert count_batches(tmp_path) == 3


def test_orphan_lookup_contains_only_unmatched_batch_keys(spark, long_ledger, tmp_path):
    raw_stream = replay(
        spark,
        f"{long_ledger}/raw_transacoes.parquet",
        ledger.SCHEMA,
        str(tmp_path / "replay"),
    )
    with mock.patch.object(
        Lookup, "attach", autospec=True, side_effect=Lookup.attach
    ) as attach_spy:
        silver_df = ledger.silver_transactions(
            raw_stream, spark.range(2).toDF("id_pessoa"), str(tmp_path / "out")
        ).wait()
    # Of the four IDs in each batch, only 2 and null (from the empty rows) have no matching customer.
    assert [
        call.args[0].n_keys
        for call in attach_spy.call_args_list
        if call.args[2] == "is_orphan"
    ] == [2, 2, 2]
    assert_same_rows(
        silver_df.select("id_pessoa", "is_orphan"),
        [(0, False), (1, False), (2, True)] * 6,
    )


def test_large_ledger_does_not_increase_deduplication_state_commits(
    spark, long_ledger, tmp_path
):
    deduplicated_df = streams.stream_drop_resends(spark, long_ledger, str(tmp_path))
    assert_same_rows(
        deduplicated_df.select("id_pessoa", "valor_transacao"),
        [(n, "10.00") for n in range(3)],
    )
    assert len(list(tmp_path.glob("*/progress/commits/[0-9]*"))) == 3


def test_large_ledger_does_not_increase_account_broadcasts(
    spark, long_ledger, tmp_path
):
    raw_stream = replay(
        spark,
        f"{long_ledger}/raw_transacoes.parquet",
        ledger.SCHEMA,
        str(tmp_path / "replay"),
    )
    with recorded_plans() as plans:
        metrics_df = ledger.quality_monitor(
            raw_stream, spark.range(2).toDF("id_pessoa"), str(tmp_path / "out")
        ).wait()
    assert sum("LeftSemi, BuildRight" in plan for plan in plans) == 3
    assert_same_rows(
        metrics_df.select("n_rows", "n_empty", "n_orphans"),
        [(5_400_000, 5_400_000 - 18, 6)],
    )


def test_large_ledger_does_not_increase_stored_session_reads(
    spark, long_ledger, tmp_path
):
    with mock.patch.object(
        KeyedRows, "before", autospec=True, side_effect=KeyedRows.before
    ) as before_spy:
        sessions_df = streams.stream_activity_spells(spark, long_ledger, str(tmp_path))
    assert before_spy.call_count == 2
    assert_same_rows(
        sessions_df.select("id_pessoa", "n_purchases"), [(n, 6) for n in range(3)]
    )


def write_sales_delivery(input_dir: Path, day: str, n_customers: int) -> None:
    """Write a synthetic Parquet file with one sale for each of the first ``n_customers`` customer IDs."""
    input_dir.mkdir(exist_ok=True)
    duckdb.sql(f"""
        SELECT range AS id_pessoa, '{day}' AS data_transacao, 'vale' AS produto, '10.00' AS valor_transacao,
               '1' AS num_loja, DATE '{day}' AS ingest_date
        FROM range({n_customers})
    """).write_parquet(str(input_dir / f"{day}.parquet"))


def test_quality_monitor_avoids_broadcasts_for_large_account_sets(spark, tmp_path):
    write_sales_delivery(tmp_path / "inbox", "2024-01-01", 100_000)
    raw_stream = read_parquet_stream(spark, str(tmp_path / "inbox"), ledger.SCHEMA)
    with recorded_plans() as plans:
        metrics_df = ledger.quality_monitor(
            raw_stream, spark.range(90_000).toDF("id_pessoa"), str(tmp_path / "out")
        ).wait()
    assert not any("BroadcastExchange" in plan for plan in plans)
    assert_same_rows(metrics_df.select("n_rows", "n_orphans"), [(100_000, 10_000)])


def test_upsert_sink_does_not_broadcast_large_key_sets(spark, tmp_path):
    sink = KeyedRows(spark, tmp_path, "id")
    sink.take(0, spark.range(3).selectExpr("id", "-id AS value"))
    matched_df = sink.before(1, spark.range(1, 100_000))
    assert_same_rows(matched_df, [(1, -1), (2, -2)])
    assert "BroadcastExchange" not in get_physical_plan(matched_df)


def test_batch_as_large_as_session_table_is_merged_in_one_pass(spark, tmp_path):
    def ingest_batch(day: str, n_customers: int):
        write_sales_delivery(tmp_path / "inbox", day, n_customers)
        raw_stream = read_parquet_stream(spark, str(tmp_path / "inbox"), ledger.SCHEMA)
        return ledger.stream_activity_sessions(raw_stream, str(tmp_path / "out")).wait()

    ingest_batch("2024-01-01", 3)
    with recorded_plans() as plans:
        sessions_df = ingest_batch("2024-03-01", 4)
    assert len(plans) == 1
    assert "Exchange" not in get_physical_plan(sessions_df)
    assert_same_rows(
        sessions_df.select("id_pessoa", "n_purchases"), [(0, 2), (1, 2), (2, 2), (3, 1)]
    )


def test_small_and_large_batches_merge_sessions_and_preserve_other_customers(
    spark, tmp_path
):
    def offset_date(days: int) -> date:
        return date(2024, 1, 1) + timedelta(days)

    def ingest_batch(*sales: tuple[int | None, int]):
        # Each synthetic sale is a (customer ID, day offset) pair.
        rows = [
            (customer_id, str(offset_date(n)), "vale", "10.00", "1", offset_date(400))
            for customer_id, n in sales
        ]
        create_small_df(spark, rows, ledger.SCHEMA).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        raw_stream = read_parquet_stream(spark, str(tmp_path / "inbox"), ledger.SCHEMA)
        return ledger.stream_activity_sessions(raw_stream, str(tmp_path / "out")).wait()

    ingest_batch((1, 0), (1, 120), (2, 0), (2, 120), (3, 0))
    ingest_batch((1, 60))
    sessions_df = ingest_batch((2, 60), (1, 10), (1, 180), (2, 181), (4, 5), (None, 5))
    expected = [
        (1, 0, 180, 5),
        (2, 0, 120, 3),
        (2, 181, 181, 1),
        (3, 0, 0, 1),
        (4, 5, 5, 1),
    ]
    assert_same_rows(
        sessions_df,
        [
            (customer_id, offset_date(start), offset_date(end), n, 10 * n)
            for customer_id, start, end, n in expected
        ],
    )
    batch_row_counts = [
        spark.read.parquet(f"{tmp_path}/out/table/batch_id={n}").count()
        for n in range(3)
    ]
    assert batch_row_counts == [3, 1, 4]
