import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freguesia.llm import partenum
from freguesia.llm.arrays import KeyGroups, splitmix64
from freguesia.llm.jaccard_join import drop_near_duplicate_docs, near_copy_groups
from freguesia.llm.shingle_sets import Similarity
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    split_lowercase_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, recorded_plans


def brute_force(
    texts: list[str | None], similarity: Similarity = Similarity()
) -> list[tuple]:
    def build_shingles(words: list[bytes]) -> set[tuple]:
        n_windows = max(len(words) - similarity.width + 1, 1) if words else 0
        return {
            tuple(words[start : start + similarity.width]) for start in range(n_windows)
        }

    shingle_sets, group_ids = [
        build_shingles(split_lowercase_words(text)) for text in texts
    ], list(range(len(texts)))
    for (i, a), (j, b) in itertools.combinations(enumerate(shingle_sets), 2):
        if a and 100 * (n_shared := len(a & b)) >= similarity.percent * (
            len(a) + len(b) - n_shared
        ):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [(n, len(shingles), group_ids[n]) for n, shingles in enumerate(shingle_sets)]


def family(seed: int, n_texts: int, n_words: int) -> list[str]:
    """Generate near-duplicates by randomly editing earlier texts, with similarities above and below the threshold."""
    rng = random.Random(seed)
    texts = [generate_text(seed, n_words).split()]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(5)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = [
                f"edit{rng.randrange(3)}"
            ] * rng.randrange(3)
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "similarity, cell_shingles", [(Similarity(), 3_000), (Similarity(2, 45), 400_000)]
)
def test_groups_match_brute_force(wide, similarity, cell_shingles):
    shared_prefix = generate_text(99, 80)
    texts = [
        *family(1, 150, 110),
        *family(2, 40, 25),
        *(f"{shared_prefix} {generate_text(n, n % 30)}" for n in range(100, 160)),
        *EDGE_CASE_TEXTS * 2,
        EDGE_CASE_TEXTS[-1][:-9000],
    ]
    random.Random(0).shuffle(texts)
    docs = with_conflicting_columns(documents(wide, texts)).repartition(4)
    groups = near_copy_groups(docs, similarity, cell_shingles=cell_shingles)
    assert_same_rows(groups, brute_force(texts, similarity))


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 700), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_threshold_share_probe_key(
    n_shared, threshold_percent, split_ratio, seed
):
    n_differences = n_shared * 100 // threshold_percent - n_shared
    elements = splitmix64(np.arange(n_shared + n_differences) + (seed << 20))
    n_first_only = round(split_ratio * n_differences)
    first = elements[: n_first_only + n_shared]
    second = elements[n_first_only:]
    signatures = partenum.compute_signatures(
        np.append(first, second), np.array([len(first), len(second)]), threshold_percent
    )
    key_groups = KeyGroups(signatures.keys)
    extra_counts = np.random.default_rng(seed).integers(0, 3, len(key_groups.counts))
    keys, set_ids = signatures.probes(
        key_groups.spread(np.where(key_groups.counts > 1, 100, 1) + extra_counts)
    )
    assert set(keys[set_ids == 0]) & set(keys[set_ids == 1])


def test_deduplication_keeps_one_document_per_group(spark):
    words = [f"w{n}" for n in range(14)]
    full = " ".join(words)
    similar = " ".join(words[:12])
    short = " ".join(words[:9])
    rows = [
        (5, full),
        (3, similar),
        (9, short),
        (9, short),
        (4, full.upper()),
        (None, full),
        (6, None),
        (7, None),
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduped = drop_near_duplicate_docs(docs)
    assert deduped.columns == docs.columns
    assert_same_rows(
        deduped.select("doc_id", "text"),
        [(3, similar), (9, short), (None, full), (6, None), (7, None)],
    )


def test_duplicate_rows_across_partitions_preserve_groups(spark):
    words = generate_text(7, 400).split()
    texts = [
        " ".join(variant)
        for variant in (
            words,
            *(words[:n] + words[n + 70 :] for n in range(0, 330, 30)),
        )
    ]
    docs = documents(spark, texts).coalesce(1)
    assert_same_rows(
        near_copy_groups(docs.union(docs.repartition(2))), brute_force(texts) * 2
    )


def test_joins_bucket_members_to_components_once(spark):
    texts = family(3, 30, 110)
    with recorded_plans() as plans:
        groups = near_copy_groups(documents(spark, texts), cell_shingles=2_000)
    assert (
        sum(
            bool(re.search(r"Join \[id#\d+L\], \[id#\d+L\], LeftOuter", plan))
            for plan in plans
        )
        == 1
    )
    assert_same_rows(groups, brute_force(texts))


def test_empty_input_returns_no_rows(spark):
    assert near_copy_groups(documents(spark, [])).count() == 0
