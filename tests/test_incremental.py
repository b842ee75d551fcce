"""Tests for incremental loads and merges: idempotency, out-of-order data and failure recovery."""

from dataclasses import replace
from datetime import date

import pyarrow.compute as pc
import pytest

from freguesia.functions.rfv import DEFAULT_RULES
from freguesia.jobs import gold, silver
from freguesia.jobs.inputs import Inputs
from freguesia.plans import customers, incremental, snapshots
from freguesia.runtime import create_small_df
from freguesia.sources.tables import Table
from freguesia.streaming.ledger import SCHEMA
from tests.support import assert_same_rows, copy_tables, query, fail_at_commit


@pytest.fixture(scope="module")
def until_february_2(awkward, tmp_path_factory) -> str:
    """Copy the tables with transactions and customers as of 2024-02-02, a few days before the last delivery."""

    def filter_to_cutoff(table):
        return table.filter(pc.field("ingest_date") <= date(2024, 2, 2))

    return copy_tables(
        awkward,
        tmp_path_factory.mktemp("early"),
        raw_transacoes=filter_to_cutoff,
        raw_clientes=filter_to_cutoff,
    )


@pytest.mark.parametrize(
    "job",
    [
        silver.transactions_incremental_load,
        silver.customer_upsert,
        gold.rfv_incremental_merge,
    ],
)
def test_job_resumes_after_failure_and_is_idempotent(
    spark, awkward, awkward_db, tmp_path, job
):
    with fail_at_commit(2), pytest.raises(InterruptedError):
        job(spark, awkward, str(tmp_path))
    expected = query(awkward_db, job.__name__).fetchall()
    assert_same_rows(job(spark, awkward, str(tmp_path)), expected)
    assert_same_rows(job(spark, awkward, str(tmp_path)), expected)


def test_snapshot_merge_is_order_independent_and_idempotent(
    spark, awkward, awkward_db, tmp_path
):
    customer_snapshots = Inputs(spark, awkward).register
    table = Table(spark, tmp_path)
    days = customers.list_snapshot_dates(customer_snapshots)
    for day in (*reversed(days), days[1]):
        snapshots.merge_snapshot(
            table,
            customers.deduplicate_snapshot(
                customers.cast_customers(
                    customers.get_snapshot(customer_snapshots, day)
                )
            ),
            day,
        )
    assert_same_rows(table.read(), query(awkward_db, "customer_upsert").fetchall())


def test_key_validation_keeps_last_accepted_snapshot(spark, small, tmp_path):
    latest_result = (
        silver.customer_key_gate(spark, small, str(tmp_path))
        .orderBy("ingest_date")
        .collect()[-1]
    )
    assert not latest_result.accepted
    stored = Table(spark, tmp_path / "keyed_customers").read()
    assert_same_rows(
        stored.groupBy("ingest_date").count(),
        [(latest_result.live_ingest_date, latest_result.live_rows)],
    )


@pytest.mark.parametrize(
    "job", [silver.transactions_incremental_load, silver.customer_upsert]
)
def test_incremental_run_loads_new_deliveries(
    spark, awkward, awkward_db, until_february_2, tmp_path, job
):
    job(spark, until_february_2, str(tmp_path))
    assert_same_rows(
        job(spark, awkward, str(tmp_path)), query(awkward_db, job.__name__).fetchall()
    )
    if job is silver.customer_upsert:
        quarantined = Table(spark, tmp_path / "quarantine_history").read()
        assert_same_rows(
            quarantined, query(awkward_db, "quarantined_customers").fetchall()
        )
    else:
        assert not list(tmp_path.glob("*/part_no=*/version=2"))
        new_rows = Table(spark, tmp_path / "transactions_by_month" / "part_no=3").read()
        assert new_rows.agg({"ingest_date": "min"}).first()[0] == date(2024, 2, 3)


def test_incremental_merge_matches_full_rebuild(
    spark, awkward, awkward_db, until_february_2, tmp_path
):
    gold.rfv_incremental_merge(spark, until_february_2, str(tmp_path))
    merged = gold.rfv_incremental_merge(spark, awkward, str(tmp_path)).drop(
        "merge_action"
    )
    assert_same_rows(
        merged,
        query(awkward_db, "rfv_incremental_merge").select(*merged.columns).fetchall(),
    )


def test_key_validation_never_reverts_to_older_snapshot(spark, tmp_path):
    days = [date(2024, month, 1) for month in (1, 2, 3)]
    rows = [(None, "a", days[0]), (1, "b", days[1]), (1, "c", days[2])]
    customer_snapshots = create_small_df(
        spark, rows, "id_pessoa bigint, cidade string, ingest_date date"
    )
    table = Table(spark, tmp_path)
    for _ in range(2):
        load_results = snapshots.validate_and_load_snapshots(table, customer_snapshots)
        assert_same_rows(
            load_results.select("live_ingest_date"), [(None,), (days[1],), (days[2],)]
        )
    assert len(table.superseded()) == 1
    assert_same_rows(table.read(), rows[2:])


def create_purchases_for_days(spark, *days: int):
    return create_small_df(
        spark,
        [(1, "2024-01-20", "vale", "30", "007", date(2024, 1, n)) for n in days],
        SCHEMA,
    )


def test_merge_rejects_changed_delivery_and_accepts_late_delivery(spark, tmp_path):
    def merge_and_get_frequency(*days: int) -> int:
        merged = incremental.merge_deliveries(
            Table(spark, tmp_path), create_purchases_for_days(spark, *days)
        )
        return merged.first().frequencia_prod

    assert merge_and_get_frequency(21, 23) == merge_and_get_frequency(21, 23) == 2
    with pytest.raises(incremental.DeliveryChangedError, match="2024-01-23"):
        merge_and_get_frequency(21, 23, 23)
    assert merge_and_get_frequency(21, 22, 23) == merge_and_get_frequency(22) == 3


def test_changing_rules_rescores_stored_measures(spark, tmp_path):
    table = Table(spark, tmp_path)
    ledger = create_purchases_for_days(spark, 21, 22)
    assert (
        incremental.merge_deliveries(table, ledger).first().rfv_score_prod == 5 + 2 + 2
    )
    next_year_rules = replace(DEFAULT_RULES, as_of=date(2025, 2, 1))
    assert (
        incremental.merge_deliveries(table, ledger, next_year_rules)
        .first()
        .rfv_score_prod
        == 1 + 2 + 2
    )


def test_new_rows_for_loaded_date_rewrite_only_affected_partition(spark, tmp_path):
    table = incremental.MonthlyLedger(spark, tmp_path)
    for days in ((21,), (21, 22), (21, 22, 22)):
        table.catch_up(create_purchases_for_days(spark, *days), [])
    assert table.read().count() == 3
    assert [path.parent.name for path in tmp_path.glob("*/version=2")] == ["part_no=1"]
    with pytest.raises(incremental.DeliveryChangedError):
        table.catch_up(create_purchases_for_days(spark, 22), [])
