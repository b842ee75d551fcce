"""Tests for audits, data erasure and the change feed, using synthetic files and injected errors."""

import hashlib
import json
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from freguesia.functions.rfv import DEFAULT_RULES
from freguesia.jobs import gold, quality, silver
from freguesia.plans import erasure, ingest_log, integrity
from freguesia.plans.change_feed import ChangeFeed
from freguesia.plans.validation import TRANSACTIONS
from freguesia.runtime import create_small_df
from freguesia.sources.tables import Table
from tests.support import assert_same_rows, collect_rows, fail_at_commit


def test_sanity_checks_read_stored_cube_without_modifying_it(spark, small, tmp_path):
    cube = gold.rfv_cube(
        spark, small, str(tmp_path), replace(DEFAULT_RULES, as_of=date(2024, 9, 1))
    )
    table = Table(spark, tmp_path / "rfv_cube")
    table.replace(cube.union(cube))
    version_before = table.current()
    for _ in range(2):
        report = (
            quality.gold_sanity_checks(spark, small, str(tmp_path))
            .filter("gold_table = 'rfv_cube'")
            .first()
        )
        assert (report.cubo_rows, report.n_repeated_keys) == (
            2 * cube.count(),
            cube.count(),
        )
    assert table.current() == version_before


def test_cube_audit_reports_each_discrepancy(spark, small, tmp_path):
    cube = gold.rfv_cube(spark, small, str(tmp_path))
    table = Table(spark, tmp_path / "rfv_cube")
    assert quality.gold_cube_audit(spark, small, str(tmp_path)).isEmpty()

    customer_id = F.col("id_pessoa")
    missing_id, stale_id = (
        row.id_pessoa for row in cube.filter("frequencia_total = 0").take(2)
    )
    stale_df = cube.filter(customer_id == stale_id).withColumns(
        {"cidade": F.lit("Nowhere"), "r_score_total": F.lit(5)}
    )
    table.replace(
        cube.filter(customer_id != missing_id)
        .union(stale_df)
        .union(stale_df.withColumn("id_pessoa", F.lit(None)))
    )
    expected = [
        (missing_id, None, "missing", 0, None),
        (stale_id, None, "repeated", 2, None),
        (stale_id, None, "stale", 2, "cidade,r_score_total"),
        (None, None, "unexpected", 1, None),
    ]
    assert_same_rows(quality.gold_cube_audit(spark, small, str(tmp_path)), expected)
    assert (
        Table(spark, tmp_path / "cube_audit/sanity_checks")
        .read()
        .first()
        .n_id_pessoa_null
        == 1
    )
    assert len(table.superseded()) == 1


def test_erasure_removes_ids_from_all_files_and_preserves_revenue(
    spark, small, tmp_path
):
    ledger = silver.silver_transactions(spark, small)
    ids = [
        row.id_pessoa for row in ledger.select("id_pessoa").dropna().distinct().take(20)
    ]
    summary = silver.customer_erasure(
        spark,
        small,
        str(tmp_path),
        create_small_df(spark, zip(ids * 2), "id_pessoa long"),
    )
    assert (
        summary.agg(F.sum("net_amount")).first()
        == ledger.agg(F.sum("valor_transacao")).first()
    )
    assert summary.filter("n_erased > 0").select("stored_table").distinct().count() == 4
    for file in tmp_path.rglob("*.parquet"):
        assert not set(ids) & set(
            pq.ParquetFile(file).read().to_pydict().get("id_pessoa", ())
        )


def test_erasure_is_resumable_and_idempotent(spark, tmp_path):
    day = date(2024, 1, 1)
    requested_ids = create_small_df(spark, [(1,)], "id_pessoa long")
    rows = [(n, day) for n in (1, 1, 2, 2, None)]
    Table(spark, tmp_path).replace(
        create_small_df(spark, rows, "id_pessoa long, ingest_date date")
    )
    with fail_at_commit(1), pytest.raises(InterruptedError):
        erasure.erase_customers(
            Table(spark, tmp_path), erasure.SNAPSHOTS, requested_ids
        )
    table = Table(spark, tmp_path)
    for _ in range(2):
        erasure.erase_customers(table, erasure.SNAPSHOTS, requested_ids)
        assert collect_rows(erasure.summarize_erasure(table, erasure.SNAPSHOTS)) == [
            ("snapshots", day, 2, 3, 1, None)
        ]
        assert [path[-1] for path in table.superseded()] == ["1", "2"]


def test_integrity_check_reports_each_bronze_file_status(spark, tmp_path):
    logged_files = [
        ("intact", b"a"),
        ("lost", b"a"),
        ("outdated", b"b"),
        ("outdated", b"c"),
        ("altered", b"d"),
    ]
    stored_files = [
        ("intact", b"old"),
        ("intact", b"a"),
        ("outdated", b"b"),
        ("altered", b""),
        ("unlogged", b"c"),
    ]
    base_record = {"source_file": "", "ingest_ts": "2024-01-01T00:00:00Z"}
    records = [
        base_record
        | {"bronze_path": path, "sha256": hashlib.sha256(content).hexdigest()}
        for path, content in logged_files
    ]
    log_df = create_small_df(
        spark, enumerate(map(json.dumps, records)), "line_id long, line_text string"
    )
    archive_rows = [(n, *file) for n, file in enumerate(stored_files)]
    archive_df = create_small_df(
        spark, archive_rows, "copy_id long, bronze_path string, file_bytes binary"
    )
    result = integrity.verify_copies(
        integrity.restore_copies(archive_df, str(tmp_path)),
        ingest_log.parse_lines(log_df),
    )
    restore_sources = {
        "intact": None,
        "lost": "intact",
        "outdated": "unlogged",
        "altered": None,
        "unlogged": None,
    }
    assert_same_rows(
        result.select("bronze_path", "status", "restore_from"),
        [(n, n, s) for n, s in restore_sources.items()],
    )


def test_change_feed_skips_rejected_files_and_preserves_earlier_partitions(
    spark, tmp_path
):
    feed = ChangeFeed(spark, str(tmp_path / "feed"), TRANSACTIONS)

    def ingest_file(day: int, content: bytes) -> list[tuple]:
        landing_dir = (
            tmp_path / "landing" / f"ingest_date=2024-01-0{day}" / "transacoes"
        )
        landing_dir.mkdir(parents=True, exist_ok=True)
        (landing_dir / "branch.csv").write_bytes(content)
        feed.catch_up(str(tmp_path / "landing"))
        return sorted(
            collect_rows(
                feed.read()
                .filter(F.day("ingest_date") == day)
                .select("produto", "n_change")
            )
        )

    assert ingest_file(1, b"PRODUTO\na\na\nb\n") == [("a", 2), ("b", 1)]
    assert ingest_file(2, b'PRODUTO\n"cut') == []
    assert ingest_file(3, b"NOTE,produto\nx,c\n,b\n,a\n") == [("a", -1), ("c", 1)]
    assert not list(tmp_path.glob("feed/*/*/version=2"))
    assert ingest_file(3, b"PRODUTO\n") == [("a", -2), ("b", -1)]
