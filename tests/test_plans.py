"""Tests for the physical plan properties that determine job scalability."""

import itertools
import re
import subprocess
import sys
from collections.abc import Iterator

import pytest
from pyspark import cloudpickle

from freguesia.cli import get_jobs
from freguesia.functions.similarity import similarity_of
from freguesia.jobs.inputs import ARCHIVE, Inputs
from freguesia.plans import customers, gold, transactions, validation
from freguesia.sources.csv_files import split_archived_files
from tests.support import get_physical_plan, recorded_plans


def find_ledger_scans(plans: list[str]) -> list[str]:
    return re.findall(
        r"ReadSchema: struct<([^>]*(?:produto|valor_transacao):string[^>]*)>",
        "".join(plans),
    )


def test_cube_uses_one_extra_product_scan_and_no_python_udfs(spark, small):
    with recorded_plans() as eager_plans:
        plan = get_physical_plan(gold.rfv_cube(*Inputs(spark, small).gold_inputs()))
    assert find_ledger_scans(eager_plans) == ["produto:string"]
    assert plan.count("FileScan") == 2
    assert not re.search("Python|InArrow|InPandas", plan)
    assert "num_loja" not in plan


def test_rfv_by_customer_prunes_columns_and_pushes_down_snapshot_filter(
    spark, small, capsys
):
    get_jobs()["rfv_by_customer"](spark, small).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<id_pessoa:bigint,data_transacao:string,valor_transacao:string>"
        in plan
    )
    assert "EqualTo(ingest_date,2024-02-05)" in plan


@pytest.mark.parametrize("name", ["rfv_by_customer", "snapshot_diff"])
def test_join_on_id_shuffles_each_side_once(wide, small, name):
    assert (
        get_physical_plan(get_jobs()[name](wide, small)).count(
            "Exchange hashpartitioning"
        )
        == 2
    )


def test_duplicate_transactions_uses_one_shuffle_one_sort_and_no_broadcast(wide, small):
    plan = get_physical_plan(get_jobs()["duplicate_transactions"](wide, small))
    assert re.findall("Exchange|Sort|Aggregate", plan) == ["Sort", "Exchange"]


@pytest.mark.parametrize(
    "name",
    [
        "similarity_join",
        "store_scorecard",
        "tier_change_effect",
        "spend_by_tier_at_purchase",
        "segment_forecast",
        "refund_matching",
        "rfv_restated",
    ],
)
def test_plan_avoids_cartesian_nested_loop_and_single_partition(spark, small, name):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(get_jobs()[name](spark, small)),
    )


def iter_ledger_scan_ancestors(node, ancestors: tuple = ()) -> Iterator[tuple]:
    """Yield the ancestor nodes of each ledger scan in a logical plan, nearest first."""
    if node.nodeName() == "LogicalRelation" and "valor_transacao" in node.toString():
        yield ancestors
    for i in range(node.children().size()):
        yield from iter_ledger_scan_ancestors(
            node.children().apply(i), (node, *ancestors)
        )


@pytest.mark.parametrize(
    "name",
    [
        "orphan_accounts",
        "layer_reconciliation",
        "product_engagement",
        "segment_rollup",
        "segment_forecast",
        "store_scorecard",
        "rfv_restated",
        "refund_matching",
        "purchase_cadence",
        "tier_change_effect",
        "spend_by_tier_at_purchase",
        "migration_by_city",
    ],
)
def test_ledger_is_aggregated_before_any_window_or_shuffle_join(spark, small, name):
    scan_ancestors = list(
        iter_ledger_scan_ancestors(
            get_jobs()[name](spark, small)._jdf.queryExecution().optimizedPlan()
        )
    )
    assert scan_ancestors
    for ancestors in scan_ancestors:
        for ancestor in itertools.takewhile(
            lambda node: node.nodeName() != "Aggregate", ancestors
        ):
            assert ancestor.nodeName() != "Window"
            assert (
                ancestor.nodeName() != "Join"
                or "broadcast" in ancestor.hint().toString()
            )


def test_cleaning_codegen_stays_below_jit_method_size_limit(spark, small, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    inputs = Inputs(session, small)
    transactions.silver(inputs.ledger).explain("codegen")
    customers.cast_customers(inputs.register).explain("codegen")
    chunks = split_archived_files(inputs.read(ARCHIVE)).selectExpr("*", "'' AS path")
    validation.parse(chunks, validation.TRANSACTIONS).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_executor_helpers_run_without_package_installed(tmp_path):
    script = "import pickle, sys; print(pickle.load(sys.stdin.buffer)('ab', 'abc'), 'freguesia' in sys.modules)"
    command = [sys.executable, "-c", script]
    result = subprocess.run(
        command,
        input=cloudpickle.dumps(similarity_of),
        cwd=tmp_path,
        capture_output=True,
    )
    assert result.stdout.split() == [b"90.0", b"False"]
