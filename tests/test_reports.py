"""Tests for reports, using small synthetic datasets and hand-computed expected results."""

import json
import re
from datetime import date, timedelta
from decimal import Decimal

import pytest

from freguesia import runtime
from freguesia.jobs import quality
from freguesia.plans import (
    campaigns,
    checks,
    corrections,
    ingest_log,
    migration,
    stores,
)
from freguesia.plans.transactions import DIGITAL, VOUCHER
from freguesia.runtime import create_small_df
from tests.support import assert_same_rows, get_max_partition_rows, get_physical_plan


def january_date(day: int | None) -> date | None:
    return day and date(2024, 1, day)


def ledger(spark, *rows: tuple):
    typed_rows = [
        (customer_id, january_date(day), Decimal(amount))
        for customer_id, day, amount in rows
    ]
    return create_small_df(
        spark,
        typed_rows,
        "id_pessoa bigint, data_transacao date, valor_transacao decimal(18,2)",
    )


def test_refunds_report_matched_purchase_or_unmatched_reason(spark):
    excess_refunds = [(1, 1, 10), (1, 2, 10), (1, 5, -10), (1, 6, -10), (1, 7, -10)]
    early_and_same_day_refunds = [
        (2, 1, -10),
        (2, 2, 10),
        (2, 2, 10),
        (2, 3, 10),
        (2, 3, 99),
        *[(2, 3, -10)] * 4,
    ]
    missing_id_or_date = [
        (None, 1, 10),
        (None, 2, -10),
        (1, None, 10),
        (1, None, -10),
        (None, None, -10),
    ]
    df = ledger(
        spark, *excess_refunds, *early_and_same_day_refunds, *missing_id_or_date
    )
    expected = [
        (1, 5, "matched", 1, 1),
        (1, 6, "matched", 2, 1),
        (1, 7, "no_purchase", None, 1),
        (2, 1, "no_purchase", None, 1),
        (2, 3, "matched", 2, 2),
        (2, 3, "matched", 3, 1),
        (2, 3, "no_purchase", None, 1),
        (None, 2, "no_id", None, 1),
        (None, None, "no_id", None, 1),
        (1, None, "no_date", None, 1),
    ]
    assert sum(row[-1] for row in expected) == df.filter("valor_transacao < 0").count()
    assert_same_rows(
        corrections.match_refunds(df).drop("amount"),
        [
            (customer_id, january_date(day), status, january_date(purchase_day), n)
            for customer_id, day, status, purchase_day, n in expected
        ],
    )


def test_refund_matching_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SORTED_ROWS_PER_TASK", 100)
    df = ledger(
        spark,
        *(
            (n, day, amount)
            for n in range(1000)
            for day, amount in ((1, 10), (2, -10), (3, 99))
        ),
    )
    matched_df = corrections.match_refunds(df)
    assert_same_rows(
        matched_df,
        [
            (n, january_date(2), Decimal("10.00"), "matched", january_date(1), 1)
            for n in range(1000)
        ],
    )
    assert get_max_partition_rows(matched_df) < 70


def create_deliveries_df(spark, *rows: tuple):
    string_fields = (
        "data_transacao string, produto string, valor_transacao string, num_loja string"
    )
    dated_rows = [(*values, january_date(day)) for *values, day in rows]
    return create_small_df(
        spark, dated_rows, f"id_pessoa bigint, {string_fields}, ingest_date date"
    )


@pytest.mark.parametrize("n_buckets, most_rows", [(1000, 1000), (1000, 3), (1, 3)])
def test_duplicate_counts_match_in_normal_and_hot_buckets(
    wide, monkeypatch, n_buckets, most_rows
):
    monkeypatch.setattr(checks, "N_BUCKETS", n_buckets)
    monkeypatch.setattr(checks, "MAX_BUCKET_ROWS", most_rows)
    sale, refund = (
        (1, "2024-01-01", "vale", amount, "007") for amount in ("10.50", "-5")
    )
    no_id = (None, None, "vale", "2", None)
    only_id = (2, None, None, None, None)
    unique_rows = [
        (1, "2024-01-01", "VALE", "10.50", "007", 1),
        (None, "vale", None, "2", None, 1),
    ]
    ingest_days = {
        sale: (3, 1, 3, 9),
        refund: (2, 2),
        no_id: (None, 4),
        only_id: (None, None),
    }
    df = create_deliveries_df(
        wide,
        *unique_rows,
        *((*values, day) for values in ingest_days for day in ingest_days[values]),
    )
    expected = [
        (*sale, 4, 3, january_date(1), Decimal("31.50")),
        (*refund, 2, 1, january_date(2), Decimal("0.00")),
        (*no_id, 2, 1, january_date(4), Decimal("2.00")),
        (*only_id, 2, 0, None, Decimal("0.00")),
    ]
    assert_same_rows(checks.find_duplicate_transactions(df), expected)
    assert_same_rows(checks.find_duplicate_transactions(create_deliveries_df(wide)), [])


def test_hot_bucket_duplicates_are_preaggregated_per_ingest_date(wide, monkeypatch):
    monkeypatch.setattr(checks, "MAX_BUCKET_ROWS", 100)
    df = create_deliveries_df(
        wide,
        *(
            (n if n % 3 else None, "2024-01-01", "vale", "5", "007", 1 + n % 2)
            for n in range(900)
        ),
    )
    aggregated_df = checks._preaggregate_hot_buckets(df).select("id_pessoa", "n_rows")
    assert_same_rows(
        aggregated_df, [(None, 150)] * 2 + [(n, 1) for n in range(900) if n % 3]
    )


def test_receipt_audit_validates_refunds_against_original_sales(spark, tmp_path):
    sales = [
        (1, None, 7, 5, "99"),
        (1, None, 7, 5, "12,50"),
        (2, None, 7, 5, "20"),
        (3, None, 7, 5, "20"),
    ]
    refunds = {
        (10, 1, 7, 6, "(12,50)"): "full",
        (11, 2, 7, 6, "-5"): "partial",
        (12, 2, 7, 4, "-5"): "before_sale",
        (13, 2, 8, 6, "-20"): "other_buyer",
        (14, 3, 7, 6, "-15"): "exceeds_sale",
        (15, 3, 7, 6, "-15"): "exceeds_sale",
        (16, 10, 7, 6, "-1"): "not_a_sale",
        (17, 99, 7, 6, "-1"): "unknown_receipt",
        (18, None, None, None, "-1"): "names_nothing",
    }
    rows = [
        (n, *row[:3], str(january_date(row[3])), row[4])
        for n, row in enumerate([*sales, *refunds, *refunds])
    ]
    base_schema = "line_id long, id_recibo long, id_recibo_origem long, id_pessoa long, data_transacao string"
    raw_df = create_small_df(spark, rows, f"{base_schema}, valor_transacao string")
    raw_df.selectExpr("*", "DATE '2024-01-09' AS ingest_date").write.parquet(
        f"{tmp_path}/raw_recibos.parquet"
    )
    audit = quality.receipt_refund_audit(spark, str(tmp_path)).select(
        "id_recibo", "status"
    )
    assert_same_rows(audit, [(refund[0], status) for refund, status in refunds.items()])


def test_weekly_file_is_not_overdue_before_scheduled_weekday(spark):
    run_days = {
        "monday": [1, 8, 15],
        "friday": [5, 12, 19],
        "skipped": [1, 16],
        "stopped": [4],
    }
    runs = [
        {"source_file": name, "ingest_ts": f"{january_date(n)}T08:00:00Z"}
        for name in run_days
        for n in run_days[name]
    ]
    log_df = create_small_df(
        spark, enumerate(map(json.dumps, runs)), "line_id bigint, line_text string"
    )
    expected = [
        ("skipped", january_date(1), january_date(16), 1),
        ("stopped", january_date(4), None, 2),
    ]
    assert_same_rows(ingest_log.missed_runs(ingest_log.parse_lines(log_df)), expected)


def test_malformed_store_code_is_not_canonical_even_if_most_frequent(spark):
    codes = [*["7.0"] * 3, *["7"] * 4, "007", "007", "app", "APP", "APP"]
    df = create_small_df(
        spark,
        [(code, Decimal(1)) for code in codes],
        "num_loja string, valor_transacao decimal",
    )
    expected = {"7.0": "007", "7": "007", "007": "007", "app": "APP", "APP": "APP"}
    assert_same_rows(
        stores.audit_store_codes(df).select("num_loja", "standard_code"),
        expected.items(),
    )


@pytest.mark.parametrize(
    "as_of, counts", [(date(2022, 6, 1), (2, 0, 1)), (date(2023, 6, 1), (3, 1, 2))]
)
def test_progress_by_city_ignores_purchases_after_as_of_date(spark, as_of, counts):
    early, late = date(2022, 5, 1), date(2023, 5, 1)
    rows = [
        (1, early, VOUCHER),
        (1, late, DIGITAL),
        (2, early - timedelta(100), VOUCHER),
    ]
    rows += [(2, late, VOUCHER), (3, late, VOUCHER)]
    purchases = create_small_df(
        spark, rows, "id_pessoa bigint, data_transacao date, produto_padronizado string"
    )
    customers = spark.range(4).selectExpr(
        "id AS id_pessoa", "'Vila' AS cidade_padronizada", "1 AS nivel_cliente"
    )
    progress = migration.progress_by_city(
        purchases.selectExpr("*", "5.00 AS valor_transacao"), customers, as_of
    )
    assert_same_rows(
        progress.select("n_voucher_buyers", "n_adopters", "n_prospects"), [counts]
    )


def test_campaign_uplift_is_measured_against_control_arm(spark):
    arms = [
        *[(1, "a", "mail")] * 2,
        (2, "a", "mail"),
        (3, "a", "control"),
        (4, "a", "control"),
        (1, "b", "mail"),
    ]
    schema = "id_pessoa bigint, campaign string, arm string, contact_date date"
    contacts = create_small_df(
        spark,
        [(*arm, january_date(10 if arm[1] == "a" else 11)) for arm in arms],
        schema,
    )
    purchases = ledger(
        spark,
        (1, 10, 10),
        (1, 10, 10),
        (2, 14, 12),
        (3, 12, 6),
        (4, 9, 50),
        (4, 15, 50),
    )
    expected = [
        ("a", 2, 2, 0.5, 0.5, 13.0, 5.0, 26.0, True),
        ("b", 1, 0, None, None, None, None, None, False),
    ]
    assert_same_rows(
        campaigns.estimate_uplift(
            contacts, purchases, window_days=5, as_of=january_date(14)
        ),
        expected,
    )


def test_campaign_join_scales_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(runtime, "SORTED_ROWS_PER_TASK", 10)
    schema = "id_pessoa bigint, campaign string, arm string, contact_date date"
    contacts = create_small_df(
        spark,
        [(n, "a", "mail" if n % 2 else "control", january_date(1)) for n in range(400)],
        schema,
    )
    effects = campaigns.estimate_uplift(
        contacts, ledger(spark, *((n, 2, 10) for n in range(1, 400, 2)))
    )
    partition_counts = re.findall(
        r"Exchange hashpartitioning\((?:id_pessoa|buyer)#\d+L, (\d+)\)",
        get_physical_plan(effects),
    )
    assert partition_counts == [str(max(60, runtime.parallelism(spark)))] * 2
    assert_same_rows(effects, [("a", 200, 200, 1.0, 0.0, 10.0, 0.0, 2000.0, True)])
