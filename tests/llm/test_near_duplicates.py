from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    mutate_text,
    with_ids,
    random_text,
    records,
    split_on_whitespace,
)
from wickwork.llm.minhash import ParityBitmaps, SimilarityConfig
from wickwork.llm.near_duplicates import drop_near_duplicates, find_near_duplicates


def shingles(text):
    words = split_on_whitespace(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force_components(rows):
    """Map each document ID to its shingle count and the minimum ID in its connected component."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in combinations(shingle_sets, 2):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in shingle_sets
    }


def excerpt(seed, start, n_words):
    return " ".join(random_text(seed, 1000).split()[start : start + n_words])


TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS,
    "one  TWO three",
    "ONE two\nthree",
    "one two three four",
    *(mutate_text(random_text(1, 200), seed, seed % 9) for seed in range(90)),
    *(excerpt(2, 12 * step, 104) for step in (5, 0, 7, 3, 1, 8, 2, 6, 4, 10)),
    *(excerpt(3, 0, n_words) for n_words in (104, 79)),
    *(excerpt(4, 0, n_words) for n_words in (104, 78)),
    *(
        f"{random_text(5, 120)} {random_text(seed, seed - 95)}"
        for seed in range(100, 150)
    ),
    random_text(6, 60_000),
    mutate_text(random_text(6, 60_000), 1, 500),
]


@pytest.mark.parametrize("tile_nodes", [1024, 12])
def test_components_match_brute_force_regardless_of_tile_size(spark, tile_nodes):
    results = records(
        find_near_duplicates(documents(spark, with_ids(TEXTS)), tile_nodes=tile_nodes)
    )
    assert len(results) == len(TEXTS)
    assert {
        row["doc_id"]: (row["n_shingles"], row["component_id"]) for row in results
    } == brute_force_components(with_ids(TEXTS))
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in results)


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    first, second, third = (random_text(seed, 100) for seed in range(3))
    rows = [
        (None, first),
        (7, mutate_text(first, 1, 1)),
        (3, second),
        (3, second, "de"),
        (3, third),
        (8, None),
        (9, None),
    ]
    docs = documents(spark, rows)
    deduplicated = [
        (row["doc_id"], row["text"])
        for row in assert_preserves_columns(drop_near_duplicates(docs), docs)
    ]
    assert sorted(deduplicated, key=repr) == sorted(
        [rows[1], rows[2], *rows[4:]], key=repr
    )


def test_empty_input_has_no_components(spark):
    assert records(find_near_duplicates(documents(spark, []))) == []


def test_lsh_collision_rate_matches_theoretical_probability():
    config = SimilarityConfig(halves=4)
    n_trials = 1500
    texts = [
        " ".join(random_text(seed, 79).split()[start : start + 64])
        for seed in range(n_trials)
        for start in (0, 15)
    ]
    halves = np.array(config.sketch(pa.array(texts))["halves"].to_pylist())
    collisions = (halves[0::2] == halves[1::2]).reshape(n_trials, 2, -1)
    assert collisions.any(axis=2).all(axis=1).mean() == pytest.approx(
        1 - config.miss_rate(45 / 75), abs=0.04
    )
    assert SimilarityConfig().miss_rate(0.75) < 4e-5


def test_parity_gives_tight_lower_bound_on_symmetric_difference():
    texts = [mutate_text(random_text(1, 240 + seed), seed, seed) for seed in range(40)]
    left, right = np.array(list(combinations(range(len(texts)), 2))).T
    lower_bounds = ParityBitmaps(
        SimilarityConfig().sketch(pa.array(texts))["parity"]
    ).least_differences(left, right)
    shingle_sets = [shingles(text) for text in texts]
    exact_differences = np.array(
        [len(shingle_sets[i] ^ shingle_sets[j]) for i, j in zip(left, right)]
    )
    assert (lower_bounds <= exact_differences).all()
    assert lower_bounds.sum() > 0.7 * exact_differences.sum()
