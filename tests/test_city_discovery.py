"""Tests for dictionary expansion and learning. Names that do not come from the tables are synthetic."""

import random
from collections import Counter

import pytest

from freguesia.functions.similarity import similarity_of
from freguesia.functions.spelling import key_of
from freguesia.jobs import matching
from freguesia.jobs.inputs import Inputs
from freguesia.operators import blocking, proposals, tiles
from freguesia.operators.matching import count_keys
from freguesia.plans import city_discovery, customers
from freguesia.runtime import create_small_df
from freguesia.sources.dictionaries import read_dictionary_lines
from freguesia.sources.tables import Table
from tests.support import assert_same_rows, get_max_partition_rows, query, collect_rows


def propose_cities_sequentially(unmatched_keys) -> list[tuple]:
    remaining = Counter(filter(None, unmatched_keys))
    selected = []
    while remaining and len(selected) < 20:
        key, n_rows = min(remaining.items(), key=lambda item: (-item[1], item[0]))
        matched_counts = [
            remaining.pop(other)
            for other in list(remaining)
            if similarity_of(other, key) >= 80
        ]
        selected.append(
            (
                len(selected) + 1,
                key,
                n_rows,
                len(matched_counts),
                sum(matched_counts),
                remaining.total(),
            )
        )
    return selected


@pytest.mark.parametrize("leaders_per_pass", [500, 7])
def test_city_proposals_match_sequential_greedy_selection(
    spark, medium, medium_db, monkeypatch, leaders_per_pass
):
    unmatched_keys = (
        query(medium_db, "standardize_city")
        .filter("city_match_score < 80")
        .df()
        .cidade_normalizada
    )
    monkeypatch.setattr(proposals, "_LEADERS_PER_PASS", leaders_per_pass)
    assert_same_rows(
        matching.city_dictionary_growth(spark, medium),
        propose_cities_sequentially(unmatched_keys),
    )


def test_product_proposals_match_sequential_greedy_selection(
    spark, awkward, awkward_db
):
    unmatched_keys = (
        query(awkward_db, "matched_ledger")
        .filter("match_score < 80")
        .df()
        .produto.map(key_of)
    )
    assert_same_rows(
        matching.product_dictionary_growth(spark, awkward),
        propose_cities_sequentially(unmatched_keys),
    )


def test_clusters_spellings_by_single_edits_including_long_keys(spark):
    long_key = "abcde" * 100
    rows = [
        ("a", 1),
        ("ab", 5),
        ("cab", 5),
        ("cub", 1),
        ("bca", 9),
        (long_key, 1),
        (long_key + "x", 2),
        (long_key + "yyy", 1),
    ]
    clusters = city_discovery.cluster_spellings(
        create_small_df(spark, rows, "value_key string, n_rows bigint")
    )
    expected = (
        [("ab", 4, 12)] * 4
        + [("bca", 1, 9)]
        + [(long_key + "x", 2, 3)] * 2
        + [(long_key + "yyy", 1, 1)]
    )
    assert_same_rows(clusters, [row + cluster for row, cluster in zip(rows, expected)])


def test_blocking_has_high_recall_with_few_candidate_pairs(
    spark, medium, medium_db, tmp_path
):
    scores = (
        query(medium_db, "similarity_join")
        .df()
        .set_index(["value_key", "match_key"])
        .score
    )
    best_scores = scores.groupby("value_key").max()
    result = collect_rows(matching.approx_city_match(spark, medium, str(tmp_path)))
    assert {row[0]: row[1] for row in result} == Counter(
        query(medium_db, "city_keys").df().value_key
    )
    actual_scores = {key: score for key, _, _, score in result}
    assert all(
        score is None or 80 <= score == scores[key, match]
        for key, _, match, score in result
    )
    assert all(
        actual_scores[key] == 100 for key in best_scores[best_scores == 100].index
    )
    fuzzy_scores = best_scores[(best_scores >= 80) & (best_scores < 100)]
    assert sum(
        actual_scores[key] != score for key, score in fuzzy_scores.items()
    ) <= 0.03 * len(fuzzy_scores)
    pair_counts = Table(spark, tmp_path / "pairs_scored").read().first()
    assert pair_counts.n_pairs_possible == len(scores) > 5 * pair_counts.n_pairs_scored


def test_blocking_scales_to_large_dictionary_with_frequent_token(spark):
    rng = random.Random(4)
    syllables = [c + v for c in "bcdfglmnprstv" for v in "aeiou"]
    names = sorted(
        {
            rng.choice(["", "", "santa "]) + "".join(rng.choices(syllables, k=5))
            for _ in range(3000)
        }
    )
    typos = {name[:-4] + "x" + name[-3:]: name for name in names[::5]}
    values = create_small_df(spark, [(typo,) for typo in typos], "value_key string")
    entries = create_small_df(spark, [(name,) for name in names], "match_key string")
    matches = blocking.find_similar_pairs(values, entries, 88).select(
        "value_key", "match_key"
    )
    assert set(typos.items()) <= set(collect_rows(matches))
    assert blocking.generate_candidate_pairs(values, entries).count() < 0.02 * len(
        typos
    ) * len(names)


def test_distinguishes_frequent_misspellings_from_similar_city_names(spark):
    rows = [
        ("tarumacaia", 900, 6, "tarumacaia"),
        ("tarumacaux", 400, 1, "tarumacaia"),
        ("tarumacux", 400, 1, "tarumacux"),
        ("tarumacaias", 200, 5, "tarumacaias"),
        ("trumacaia", 2, 1, "tarumacaia"),
        ("porto belo", 30, 3, "porto belo"),
        ("belo porto", 1, 1, "porto belo"),
        ("quixote", 1, 1, "quixote"),
    ]
    keys = create_small_df(
        spark,
        [row[:3] for row in rows],
        "value_key string, n_rows bigint, n_spellings bigint",
    )
    assert_same_rows(
        city_discovery.learn_canonical_names(keys),
        [(key, n, name) for key, n, _, name in rows],
    )


def test_learned_names_agree_with_held_out_dictionary(
    spark, medium, medium_db, tmp_path
):
    learned = {
        key: name
        for key, _, name in collect_rows(
            matching.learned_city_matcher(spark, medium, str(tmp_path))
        )
    }
    assert all(learned[name] == name for name in learned.values())
    matched = query(medium_db, "standardize_city").filter("city_match_key <> ''").df()
    n_mismatches = (
        matched.cidade_normalizada.map(learned) != matched.city_match_key
    ).sum()
    assert (
        n_mismatches
        <= 0.4 * (matched.cidade_normalizada != matched.city_match_key).sum()
    )
    lines = sorted(
        collect_rows(read_dictionary_lines(spark, str(tmp_path / "learned_cities")))
    )
    assert [line_no for line_no, _ in lines] == list(
        range(1, len(set(learned.values())) + 1)
    )
    assert lines[0][1] == matched.cidade_padronizada.mode()[0]


def test_unrelated_keys_do_not_affect_learned_names(spark, medium):
    keys = count_keys(
        customers.select_clean_city(Inputs(spark, medium).newest_snapshot), "cidade"
    )
    rng = random.Random(0)
    unrelated = {("".join(rng.choices("kwyq", k=14)), 5000, 9) for _ in range(2500)}
    all_keys = keys.unionByName(
        create_small_df(
            spark, unrelated, "value_key string, n_rows long, n_spellings long"
        )
    )
    assert set(collect_rows(city_discovery.learn_canonical_names(keys))) <= set(
        collect_rows(city_discovery.learn_canonical_names(all_keys))
    )


def test_tiled_join_spreads_skewed_trigram_across_partitions(wide, monkeypatch):
    monkeypatch.setattr(tiles, "PAIRS_PER_TILE", 2_500)
    left, right = (
        wide.range(600).selectExpr(f"id AS {side}", "if(id < 500, 0, id) AS trigram")
        for side in "ab"
    )
    pairs = tiles.join_in_tiles(left, right, "trigram")
    assert pairs.distinct().count() == pairs.count() == 500 * 500 + 100
    assert get_max_partition_rows(pairs) < 20_000
