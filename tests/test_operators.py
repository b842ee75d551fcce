"""Tests for the generic operators on skewed data, where one key holds at least a third of the rows."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from freguesia.operators import keys, quality, ranking
from freguesia.operators.components import connected_components
from freguesia.operators.expand import expand_rows
from freguesia.operators.lookup import Lookup, count_by
from freguesia.runtime import create_small_df
from tests.support import assert_same_rows, get_max_partition_rows, collect_rows


@pytest.mark.parametrize("budget", [1 << 20, 2000])
def test_lookup_preserves_rows_and_avoids_partition_skew(wide, budget):
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 3 == 1, F.col("id").cast("string")
    )
    df = wide.range(9000, numPartitions=8).withColumn("key", key)
    lookup = Lookup(
        count_by(df, "key").withColumn("size", F.length("key")),
        "key",
        broadcast_bytes=budget,
    )
    assert (lookup.n_bytes > budget) == (budget == 2000)
    joined_df = lookup.attach(df, "size")
    assert_same_rows(joined_df, collect_rows(df.withColumn("size", F.length("key"))))
    assert get_max_partition_rows(joined_df) < 1500


def test_running_totals_split_large_group_across_partitions(wide):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", None, "rare"]), rng.choice([5, 5, i]), i)
        for i in range(4000)
    ]
    df = create_small_df(wide, rows, "grp string, value int, id int")
    result = ranking.add_running_totals(
        df, ["grp"], [F.desc("value"), "id"], {"value": F.col("value")}
    )
    expected = []
    for group in ("hot", None, "rare"):
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: (-row[1], row[2])
        )
        running_totals = list(itertools.accumulate(row[1] for row in group_rows))
        expected += [
            (*row, total, running_totals[-1])
            for row, total in zip(group_rows, running_totals)
        ]
    assert_same_rows(result, expected)
    assert get_max_partition_rows(result) < 800


def test_exact_medians_and_quantiles(wide):
    rng = random.Random(2)
    groups = {
        size: sorted(rng.choice([7, rng.randrange(100)]) for _ in range(size))
        for size in (1, 2, 5, 600, 601)
    }
    df = create_small_df(
        wide,
        [(size, v) for size, values in groups.items() for v in values],
        "size int, v int",
    )
    ranked_df = ranking.add_value_positions(count_by(df, "size", "v"), ["size"], "v")
    result = ranked_df.groupBy("size").agg(
        ranking.exact_median("v"), ranking.exact_quantile("v", 4, 5)
    )
    expected = [
        (n, statistics.median(values), values[-(-4 * n // 5) - 1])
        for n, values in groups.items()
    ]
    assert sorted(collect_rows(result)) == expected


def test_connected_components_on_path_and_star_graphs(spark):
    path_nodes = random.Random(3).sample(range(300), 300)
    edges = [
        *itertools.pairwise(path_nodes),
        *((2000, leaf) for leaf in range(1000, 1500)),
        (5000, 5000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in (*range(1001, 1500), 2000)
    ]
    assert_same_rows(
        connected_components(create_small_df(spark, edges, "a int, b int")), expected
    )


def test_expand_rows_handles_multi_batch_and_empty_output(spark):
    df = create_small_df(spark, [(25_000,), (0,), (2,)], "n int").coalesce(1)
    expanded_df = expand_rows(df, lambda n: ((i,) for i in range(n)), ["n"], "i int")
    assert collect_rows(expanded_df) == [(n, i) for n in (25_000, 2) for i in range(n)]


def test_deduplicates_rows_and_quarantines_key_conflicts(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, None),
        (2, None),
        (3, None),
        (3, None),
        (None, "b"),
    ]
    df = create_small_df(spark, rows, "id int, city string")
    assert_same_rows(keys.get_unambiguous_rows(df, "id"), [(1, "a"), (3, None)])
    assert_same_rows(
        keys.get_ambiguous_rows(df, "id"),
        [
            (2, "a", "conflicting_id", 1),
            (2, None, "conflicting_id", 2),
            (None, "b", "null_id", 1),
        ],
    )
    with pytest.raises(keys.PrimaryKeyError, match="null on 1 rows and has 3 repeated"):
        keys.require_primary_key(df, "id")


def test_null_ratios_round_half_to_even(spark):
    df = create_small_df(
        spark,
        [("x" * i, "NA" if i < 3 else " ") for i in range(32)],
        "a string, b string",
    )
    assert_same_rows(
        quality.profile_columns(df, ["a", "b"]),
        [("a", 32, 1, 0.0312, 31, 31), ("b", 32, 3, 0.0938, 1, 1)],
    )
