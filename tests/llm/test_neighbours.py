import math

import numpy as np
import pytest

from freguesia.llm.neighbours import Quantised, nearest_neighbours, iter_candidate_pairs
from freguesia.runtime import create_small_df
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows

INVALID_VECTORS = [
    None,
    [],
    [0.0] * 8,
    [1.0] * 7 + [None],
    [1.0] * 7 + [math.nan],
    [1.0] * 7 + [-math.inf],
]


def table(spark, rows):
    return create_small_df(spark, rows, "vec_id long, embedding array<double>")


def brute_force(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    def cosine_similarity(a: list[float], b: list[float]) -> float:
        return math.fsum(x * y for x, y in zip(a, b)) / (
            math.hypot(*a) * math.hypot(*b)
        )

    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-cosine_similarity(vectors[query_id], vec), n)
            for n, vec in vectors.items()
            if n != query_id
        )
        rows += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        ]
    return rows


@pytest.mark.parametrize("block_values", [400, 1 << 20])
def test_neighbours_match_brute_force(wide, block_values):
    rng = np.random.default_rng(0)
    centre = rng.normal(size=8)
    scaled = rng.normal(size=(200, 8)) * 10.0 ** rng.integers(-20, 20, (200, 1))
    values = rng.permutation(
        np.vstack(
            [
                scaled,
                np.tile(centre, (150, 1)),
                centre + rng.normal(size=(100, 8)) / 1000,
            ]
        )
    )
    vectors = dict(enumerate(values.tolist()))
    edge_cases = [
        *((1000 + 5 * n, vec) for n, vec in enumerate(INVALID_VECTORS)),
        (None, vectors[1]),
        (5, vectors[5]),
    ]
    df = with_conflicting_columns(table(wide, [*vectors.items(), *edge_cases]))
    neighbours = nearest_neighbours(
        df.filter("vec_id % 5 = 0"), df, 5, block_values=block_values
    )
    assert_same_rows(neighbours, brute_force(vectors, list(range(0, 450, 5)), 5))


def test_similarity_bounds_prune_most_candidate_pairs():
    vectors = np.random.default_rng(0).normal(size=(5000, 64))
    queries = Quantised.of(np.arange(100), vectors[:100])
    block = Quantised.of(np.arange(5000), vectors)
    assert block.codes.dtype == np.int8
    assert (
        500
        <= sum(
            len(rows)
            for rows, _ in iter_candidate_pairs(queries, block, 5, skip_own_id=True)
        )
        < 2000
    )


def test_handles_fewer_than_k_candidates_and_mismatched_dimensions(spark):
    df = table(spark, [(1, [1e200, 0.0]), (2, [-1e-200, 0.0]), (3, [1.0, 1.0, 1.0])])
    assert_same_rows(nearest_neighbours(df, df, 5), [(1, 1, 2, -1.0), (2, 1, 1, -1.0)])
    with_self_match = nearest_neighbours(
        df.filter("vec_id = 1"), df, 1, skip_own_id=False
    )
    assert_same_rows(with_self_match, [(1, 1, 1, 1.0)])


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    one_row_df = table(spark, [(1, [1.0])])
    assert (
        nearest_neighbours(empty_df, one_row_df, 5).collect()
        == nearest_neighbours(one_row_df, empty_df, 5).collect()
        == []
    )
