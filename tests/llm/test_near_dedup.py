"""Tests for near-duplicate document grouping against a brute-force pairwise reference."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from driftgauge.llm.lsh_forest import LshForest
from driftgauge.llm.near_dedup import find_near_duplicate_groups, remove_near_duplicates
from driftgauge.llm.shingles import shingle_sets
from tests.llm.corpus import (
    documents,
    generate_random_words,
    find_components_union_find,
    with_conflicting_columns,
    replace_random_words,
)


def plain_shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    } - {()}


def brute_force_near_dedup(texts):
    sets = list(map(plain_shingles, texts))
    pairs = combinations(range(len(sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    return [
        (n, len(sets[n]), root, n == root)
        for n, root in find_components_union_find(range(len(sets)), edges).items()
    ]


def test_shingle_hashing_preserves_intersection_sizes():
    rng = random.Random(23)
    words = [
        "a",
        "A",
        "É",
        "é",
        "a\0",
        "x\u00a0y",
        "\x1c",
        "sixteen-letters-x",
        "sixteen-letters-y",
        "12345678",
    ]
    texts = [
        "",
        " \t",
        *(
            "".join(
                word + rng.choice(" \t\n\v\f\r") for word in rng.choices(words, k=n % 9)
            )
            for n in range(300)
        ),
    ]
    hashed = [
        set(hashes) for hashes in shingle_sets([text.encode() for text in texts], 5)
    ]
    unhashed = list(map(plain_shingles, texts))
    assert all(
        len(hashed[a] & hashed[b]) == len(unhashed[a] & unhashed[b])
        for a in range(302)
        for b in range(a, 302)
    )


def test_root_collision_rate_matches_theoretical_probability():
    elements = np.random.default_rng(24).integers(-(2**63), 2**63, (1000, 40))
    left_roots, right_roots = (
        LshForest().labels(list(part))[0]
        for part in (elements[:, :35], elements[:, 5:])
    )
    assert (left_roots == right_roots).mean() == pytest.approx(0.75**4, abs=0.015)
    assert (left_roots == right_roots).any(axis=1).all()


def test_depth_adapts_to_bucket_size():
    roots = np.array([1, 1, 2, 3, 3, 3, 3, 3, 3])
    paths = np.array(
        [
            0,
            9 << 24,
            0,
            0x01010000,
            0x01010100,
            0x01010200,
            0x01020000,
            0x02000000,
            0x02050000,
        ],
        np.int32,
    )
    left_indices, right_indices, depths = LshForest(leaf_size=3).neighbours(
        roots, paths
    )
    assert depths.tolist() == [0, 0, 0, 2, 2, 2, 2, 1, 1]
    assert sorted(zip(left_indices, right_indices)) == [
        (0, 1),
        (3, 4),
        (3, 5),
        (4, 5),
        (5, 6),
        (6, 7),
        (7, 8),
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_matches_brute_force_with_skew_transitive_duplicates_and_boundary_cases(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(25)
    base_words = generate_random_words(rng, 80)
    short_words = generate_random_words(rng, 44)
    chain = [generate_random_words(rng, 100)]
    for _ in range(10):
        chain.append(replace_random_words(rng, chain[-1], 2))
    variants = [
        replace_random_words(rng, base_words, rng.randint(0, 5)) for _ in range(250)
    ]
    extended_docs = [base_words + generate_random_words(rng, 30) for _ in range(60)]
    boundary_cases = [
        short_words,
        short_words[:34],
        short_words[15:] + ["x"],
        ["a", "b"],
        ["A", "B"],
        ["a"],
        ["é"],
        ["É"],
        [],
        [],
    ]
    texts = [
        " ".join(words)
        for words in [
            *variants,
            *chain,
            *extended_docs,
            *(doc[:-3] for doc in extended_docs[:20]),
            *boundary_cases,
        ]
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(documents(spark, enumerate(texts)))
    assert sorted(map(tuple, groups_df.collect())) == brute_force_near_dedup(texts)


def test_recovers_pairs_missed_by_lsh_forest_in_oversized_buckets(spark, monkeypatch):
    def stub_neighbours(forest, roots, paths):
        return np.empty(0, int), np.empty(0, int), np.ones(len(roots), int)

    monkeypatch.setattr(LshForest, "neighbours", stub_neighbours)
    rng = random.Random(26)
    prefix = generate_random_words(rng, 80)
    extended_docs = [prefix + generate_random_words(rng, 20) for _ in range(30)]
    texts = [
        " ".join(words)
        for words in [*extended_docs, *(doc[:-2] for doc in extended_docs)]
    ]
    assert sorted(
        map(
            tuple,
            find_near_duplicate_groups(documents(spark, enumerate(texts))).collect(),
        )
    ) == brute_force_near_dedup(texts)


def test_handles_edge_case_documents(spark):
    long_text = " ".join(generate_random_words(random.Random(27), 200_000))
    expected = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (1, "c d"),
        (4, None),
        (5, None),
        (6, ""),
        (7, " "),
        (8, long_text),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*expected, (2, "A\nb"), (3, "c d"), (9, long_text + " end")])
    )
    result_df = remove_near_duplicates(docs_df)
    assert result_df.columns == docs_df.columns
    assert sorted((row[:2] for row in result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
