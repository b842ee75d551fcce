"""Tests that approximate aggregates and random splits stay within their stated error bounds."""

import bisect
import math

import pytest

from freguesia.jobs import gold, quality, retention, sql
from freguesia.jobs.inputs import Inputs
from freguesia.plans import segments
from freguesia.runtime import checkpoint
from tests.support import assert_same_rows, connect, query, collect_rows


@pytest.fixture(scope="module")
def large_db(large):
    return connect(large)


def test_approx_distinct_buyers_within_error_bounds(spark, large, large_db):
    exact = large_db.sql(f"""
        SELECT ['store_month', 'store', 'month', 'all'][grouping(num_loja, month_start) + 1],
               num_loja, month_start, count(*), count(DISTINCT id_pessoa)
        FROM ({sql.build_statement("traceable_purchases")}) GROUP BY CUBE (num_loja, month_start)
    """).fetchall()
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(retention.approx_active_buyers(spark, large))
    }
    assert set(estimated) == {row[:4] for row in exact}
    errors = [(abs(estimated[row[:4]] - row[4]), row[4]) for row in exact]
    assert all(error <= max(3, 0.15 * exact_count) for error, exact_count in errors)
    assert sum(
        error <= max(1, 0.05 * exact_count) for error, exact_count in errors
    ) >= 0.95 * len(errors)


def test_approx_percentiles_within_error_bounds(spark, medium, medium_db):
    buyers = query(medium_db, "rfv_by_customer").filter("frequencia_total > 0").df()
    columns = {
        name: buyers[column] for name, column in segments.MEASURE_COLUMNS.items()
    }
    columns["amount"] = query(medium_db, "purchases").df()["amount"]
    result = collect_rows(gold.approx_rfv_percentiles(spark, medium))
    assert len(result) == 36
    for measure, pct, n_values, estimate in result:
        values = sorted(columns[measure].dropna())
        min_rank = bisect.bisect_left(values, estimate) + 1
        max_rank = bisect.bisect_right(values, estimate)
        tolerance = 0.005 * n_values + 1
        assert n_values == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= n_values * pct / 100 <= max_rank + tolerance


def test_approx_heavy_hitters_within_error_bounds(spark, large, large_db):
    ledger = query(large_db, "ledger_rows").filter("NOT is_empty").df()
    estimated = {
        row[:2]: row[2]
        for row in collect_rows(quality.approx_heavy_hitters(spark, large))
    }
    exact = {
        (column, str(item)): n
        for column in ("id_pessoa", "num_loja", "produto")
        for item, n in ledger[column].value_counts().items()
    }
    assert {item for item, n in exact.items() if n >= 0.01 * len(ledger)} <= set(
        estimated
    )
    for item, estimate in estimated.items():
        assert exact[item] >= 0.005 * len(ledger) and abs(
            estimate - exact[item]
        ) <= 0.002 * len(ledger)


def test_control_group_is_unbiased_ten_percent_of_each_segment(
    spark, large, large_db, tmp_path
):
    customers = query(large_db, "rfv_by_customer").df()
    assignments = (
        gold.campaign_holdout(spark, large, str(tmp_path)).toPandas().merge(customers)
    )
    assert len(assignments) == len(customers)
    assert len(list(tmp_path.glob("campaign_lists/*/cluster_rfv_total=*/arm=*"))) == 10
    for _, segment in assignments.groupby("cluster_rfv_total"):
        n_controls = (segment.arm == "control").sum()
        assert n_controls == math.ceil(len(segment) / 10)
        for sort_columns in (["id_pessoa"], ["valor_total_geral", "id_pessoa"]):
            first_half = segment.sort_values(sort_columns).head(len(segment) // 2)
            assert 0.4 < (first_half.arm == "control").sum() / n_controls < 0.6


def test_arm_assignment_depends_on_campaign_not_row_order(spark, medium):
    scored = checkpoint(Inputs(spark, medium).scored_customers())
    assignments = collect_rows(segments.assign_arms(scored))
    assert_same_rows(segments.assign_arms(scored.repartition(5)), assignments)
    assert set(collect_rows(segments.assign_arms(scored, "spring"))) != set(assignments)
