"""Test pigeonhole matching against a full-text dynamic programming reference, on synthetic texts with injected edits."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from driftgauge.llm.decontamination import (
    MatchSettings,
    find_leaked_items,
    expand_item_fragments,
)
from driftgauge.llm.edit_search import PassageSearch, min_substring_distance
from tests.llm.corpus import (
    documents,
    edit_distance,
    generate_random_words,
    table,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def apply_random_edits(rng, text, n_edits, alphabet):
    for _ in range(n_edits):
        position, (n_removed, n_added) = rng.randint(0, len(text)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        text = (
            text[:position]
            + rng.choice(alphabet) * n_added
            + text[position + n_removed :]
        )
    return text


def leaks(spark, texts, benchmark_df, **options):
    docs_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    rows = docs_df.select(
        "doc_id",
        find_leaked_items(F.col("text"), benchmark_df, MatchSettings(**options)),
    ).collect()
    return [list(map(tuple, row[1])) for row in sorted(rows)]


@settings(deadline=None, database=None)
@given(st.text("abé", min_size=1, max_size=150), st.text("abé", max_size=200))
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert min_substring_distance(pattern, text) == edit_distance(
        pattern, text, anywhere=True
    )


@pytest.mark.parametrize("error_rate", [0, 0.01, 0.04, 0.1, 0.3])
@pytest.mark.parametrize("alphabet", ["ab", "aš🙂bcdefg "])
def test_passage_search_has_no_false_negatives_or_positives(error_rate, alphabet):
    rng = random.Random(29)

    def generate_noise(length):
        return "".join(rng.choices(alphabet, k=length))

    passages = [generate_noise(length) for length in (1, 9, 10, 31, 64, 65, 130, 260)]
    texts = [""] + [
        generate_noise(rng.choice([0, 40]))
        + apply_random_edits(
            rng, passage, int(error_rate * len(passage)) + extra_edits, alphabet
        )
        + generate_noise(rng.choice([0, 40]))
        for passage in passages
        for extra_edits in (0, 0, 1, 2, 4)
    ]
    distances = [
        (t, p, edit_distance(passage, text, anywhere=True))
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
    ]
    expected = [
        (t, p, distance)
        for t, p, distance in distances
        if distance <= int(error_rate * len(passages[p]))
    ]
    assert list(PassageSearch(passages, error_rate).find(texts)) == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 120])
def test_edit_distance_threshold_and_edge_case_rows(spark, block_bytes):
    rng = random.Random(30)
    item = " ".join(generate_random_words(rng, 40))[:99] + "x"
    other_item = " ".join(generate_random_words(rng, 20))
    filler = " ".join(generate_random_words(rng, 200_000))

    def corrupt_item(n_edits):
        return "".join(
            "7" if i % 9 == 4 and i < 9 * n_edits else char
            for i, char in enumerate(item)
        )

    expected = {
        None: [],
        "": [],
        item[:50]: [],
        item[50:]: [],
        item.upper().replace(" ", " \n\t"): [(1, 0), (2, 0)],
        corrupt_item(10): [(1, 10), (2, 10)],
        corrupt_item(11): [],
        f"{filler} {corrupt_item(3)} {other_item} {corrupt_item(2)}": [
            (1, 2),
            (2, 2),
            (3, 0),
        ],
    }
    benchmark_df = table(
        spark,
        BENCHMARK_SCHEMA,
        [(1, item), (1, item), (2, item), (3, other_item), (4, None), (5, " \n")],
    )
    assert leaks(
        spark, expected, with_conflicting_columns(benchmark_df), block_bytes=block_bytes
    ) == list(expected.values())


def test_matches_long_line_fragments_and_handles_empty_tables(spark):
    line = " ".join(generate_random_words(random.Random(31), 30))
    benchmark_df = table(
        spark, BENCHMARK_SCHEMA, [(1, f"Question:\n{line}\n{line[::-1]}")]
    )
    assert leaks(spark, [line, "Question:"], benchmark_df) == [[], []]
    assert leaks(spark, [line, "Question:"], expand_item_fragments(benchmark_df)) == [
        [(1, 0)],
        [],
    ]
    assert leaks(spark, [line], benchmark_df.limit(0)) == [[]]
    assert leaks(spark, [], benchmark_df) == []
