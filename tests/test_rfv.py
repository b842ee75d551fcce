"""Tests for RFV scores, segments and gold table checks, using hand-computed examples."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from freguesia.functions.rfv import DEFAULT_RULES, RfvRules, Segment
from freguesia.operators.lookup import count_by
from freguesia.plans import checks, gold, transactions
from freguesia.plans.transactions import DIGITAL, VOUCHER
from freguesia.runtime import create_small_df
from tests.support import assert_same_rows, get_max_partition_rows, collect_rows

NO_PURCHASES_RFV = (None, 0, Decimal("0.00"), 1, 1, 1, 3, "Inativos")


@pytest.fixture(scope="module")
def customers(spark):
    rows = [(n, None if n == 2 else "Vila", 1) for n in range(1, 6)]
    return create_small_df(
        spark, rows, "id_pessoa bigint, cidade_padronizada string, nivel_cliente int"
    )


@pytest.fixture(scope="module")
def ledger(spark):
    rows = [
        (1, date(2024, 1, 2), VOUCHER, "500.00"),
        (1, date(2024, 1, 2), VOUCHER, "500.00"),
        (1, date(2023, 12, 3), DIGITAL, "49.99"),
        (2, date(2024, 1, 31), VOUCHER, "-10.00"),
        (2, date(2024, 1, 31), VOUCHER, "0.00"),
        (3, None, None, "50.00"),
        (4, date(2024, 2, 5), DIGITAL, "200.00"),
        (99, date(2024, 1, 15), VOUCHER, "10.00"),
        (None, date(2024, 1, 15), VOUCHER, "10.00"),
    ]
    schema = "id_pessoa bigint, data_transacao date, produto_padronizado string, valor_transacao decimal(18,2)"
    return create_small_df(
        spark, [(*row, Decimal(amount)) for *row, amount in rows], schema
    )


@pytest.fixture(scope="module")
def measures(ledger):
    return gold.Breakdown.of(
        gold.aggregate_product_measures(transactions.purchases(ledger))
    )


@pytest.mark.parametrize(
    "rule, expected",
    [
        (
            DEFAULT_RULES.recency_score,
            {
                -4: 5,
                30: 5,
                31: 4,
                60: 4,
                61: 3,
                120: 3,
                121: 2,
                240: 2,
                241: 1,
                None: 1,
            },
        ),
        (
            DEFAULT_RULES.frequency_score,
            {0: 1, 1: 2, 2: 2, 3: 3, 5: 3, 6: 4, 9: 4, 10: 5},
        ),
        (
            DEFAULT_RULES.value_score,
            {49.99: 1, 50: 2, 199.99: 2, 200: 3, 499.99: 3, 500: 4, 999.99: 4, 1000: 5},
        ),
        (
            DEFAULT_RULES.segment,
            {
                3: "Inativos",
                4: "Adormecidos",
                6: "Adormecidos",
                7: "Em risco",
                9: "Em risco",
                10: "Engajados",
                12: "Engajados",
                13: "Clientes VIP",
                15: "Clientes VIP",
            },
        ),
    ],
)
def test_score_and_segment_boundaries(spark, rule, expected):
    df = create_small_df(spark, [(value,) for value in expected], "value double")
    assert dict(collect_rows(df.select("value", rule(F.col("value"))))) == expected


def test_cube_computes_product_and_overall_scores(customers, measures):
    vip_rfv = (30, 3, Decimal("1049.99"), 5, 3, 5, 13, "Clientes VIP")
    undated_rfv = (None, 1, Decimal("50.00"), 1, 2, 2, 5, "Adormecidos")
    future_dated_rfv = (-4, 1, Decimal("200.00"), 5, 2, 3, 10, "Engajados")
    assert_same_rows(
        gold.rfv_cube(customers, measures),
        [
            (
                1,
                "Vila",
                1,
                VOUCHER,
                30,
                2,
                Decimal("1000.00"),
                5,
                2,
                5,
                12,
                "Engajados",
                *vip_rfv,
            ),
            (
                1,
                "Vila",
                1,
                DIGITAL,
                60,
                1,
                Decimal("49.99"),
                4,
                2,
                1,
                7,
                "Em risco",
                *vip_rfv,
            ),
            (2, None, 1, None, *NO_PURCHASES_RFV, *NO_PURCHASES_RFV),
            (3, "Vila", 1, None, *undated_rfv, *undated_rfv),
            (4, "Vila", 1, DIGITAL, *future_dated_rfv, *future_dated_rfv),
            (5, "Vila", 1, None, *NO_PURCHASES_RFV, *NO_PURCHASES_RFV),
        ],
    )


def test_account_with_many_products_is_split_across_partitions(wide, monkeypatch):
    row_id = F.col("id")
    purchases = wide.range(12_000, numPartitions=8).select(
        F.when(row_id % 3 == 0, 1)
        .when(row_id % 3 == 1, -1)
        .otherwise(row_id % 1000)
        .alias("id_pessoa"),
        F.concat(F.lit("note "), row_id).alias("produto_padronizado"),
        F.date_sub(F.lit(date(2024, 1, 1)), (row_id % 400).cast("int")).alias(
            "data_transacao"
        ),
        (row_id % 90 + 1).cast("decimal(18,2)").alias("valor_transacao"),
    )
    customer_ids = wide.range(1200).toDF("id_pessoa")
    product_measures = gold.aggregate_product_measures(purchases)
    windowed_df = gold.score_products(customer_ids, gold.Breakdown.of(product_measures))
    monkeypatch.setattr(gold, "MAX_ACCOUNT_ROWS", 100)
    split_df = gold.score_products(customer_ids, gold.Breakdown.of(product_measures))
    assert_same_rows(split_df, collect_rows(windowed_df))
    assert (
        get_max_partition_rows(split_df)
        < 1500
        < 4000
        <= get_max_partition_rows(windowed_df)
    )


def test_rfv_rules_are_configurable(customers, measures):
    segments = [Segment("good", 6, "keep"), Segment("other", 3, "call")]
    rules = RfvRules(date(2024, 1, 3), [1], [3], [1049.99], segments)
    cube = gold.rfv_cube(customers, measures, rules).filter("id_pessoa IN (1, 4)")
    assert set(
        collect_rows(cube.select("recencia_dias_total", "cluster_rfv_total"))
    ) == {(1, "good"), (-33, "other")}
    with pytest.raises(ValueError, match="min_value"):
        RfvRules(min_value=(50, 200, 500, 1000))


def test_gold_checks_detect_injected_errors(customers, ledger, measures):
    cube = gold.rfv_cube(customers, measures)
    pivot = gold.build_volume_pivot(customers, measures)
    tables = {checks.RFV_CUBE: cube, checks.VOLUME_PIVOT: pivot}
    silver = checks.GoldInputs(customers, count_by(ledger, "id_pessoa"))
    assert_same_rows(
        checks.run_gold_sanity_checks(
            tables, checks.find_duplicate_gold_keys(tables), silver
        ),
        [
            ("rfv_cube", 6, 5, 0, 0, 1, 0, 0, 0, 0, 2),
            ("customer_volume_pivot", 5, 5, 0, 0, 1, 0, 0, 0, 0, 2),
        ],
    )

    bad_cube = cube.union(
        cube.filter("id_pessoa IN (3, 4)").withColumn("valor_total_prod", F.lit(-1))
    )
    invalid_values = {
        "id_pessoa": F.lit(None),
        "nivel_cliente": F.lit(None),
        "volume_total": F.lit(-1),
    }
    bad_pivot = pivot.union(pivot.filter("id_pessoa > 2").withColumns(invalid_values))
    bad_tables = {checks.RFV_CUBE: bad_cube, checks.VOLUME_PIVOT: bad_pivot}
    assert_same_rows(
        checks.run_gold_sanity_checks(
            bad_tables, checks.find_duplicate_gold_keys(bad_tables), silver
        ),
        [
            ("rfv_cube", 8, 5, 2, 0, 1, 0, 0, 1, 0, 2),
            ("customer_volume_pivot", 8, 5, 1, 3, 1, 3, 3, 0, 0, 2),
        ],
    )
    assert_same_rows(
        checks.find_duplicate_gold_keys(bad_tables),
        [
            ("rfv_cube", 3, None, 2),
            ("rfv_cube", 4, DIGITAL, 2),
            ("customer_volume_pivot", None, None, 3),
        ],
    )
