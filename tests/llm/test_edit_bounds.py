"""Tests for the edit distance bounds against a dynamic programming reference."""

import random

from pyspark.sql import functions as F

from driftgauge.llm.edit_bounds import within_edit_distance
from tests.llm.corpus import edit_distance, generate_random_words, table


def evaluate_within_edit_distance(spark, rows):
    pairs_df = table(
        spark,
        "n long, a string, b string, k int",
        [(n, *row) for n, row in enumerate(rows)],
    )
    return [
        is_match
        for _, is_match in sorted(
            pairs_df.select("n", within_edit_distance(*map(F.col, "abk"))).collect()
        )
    ]


def test_is_exact_below_at_and_above_threshold(spark):
    rng, rows = random.Random(41), []
    for _ in range(400):
        vocabulary = [
            *generate_random_words(rng, rng.choice([2, 10, 100])),
            "",
            "größe",
            "日本🙂",
        ]
        words = rng.choices(vocabulary, k=rng.choice([0, 1, 5, 40, 90]))
        edited = list(words)
        for _ in range(rng.choice([1, 2, 12])):
            position = rng.randint(0, len(edited))
            edited[position : position + rng.choice([0, 1, 9])] = rng.choices(
                vocabulary, k=rng.choice([0, 1, 9])
            )
        a, b = " ".join(words), " ".join(edited)
        distance = edit_distance(a, b) if a and b else len(a + b)
        rows += [
            (a, b, threshold, threshold >= distance)
            for threshold in (max(distance - 1, 0), distance, 2 * distance)
        ]
    assert evaluate_within_edit_distance(spark, [row[:3] for row in rows]) == [
        row[3] for row in rows
    ]


def test_bounds_short_circuit_very_long_texts(spark):
    unspaced = "".join(generate_random_words(random.Random(42), 60_000))
    rows = [
        ("snowfall " * 40_000, "snowball " * 40_000, 72_000),
        ("snowfall " * 40_000, "raindrop " * 40_000, 72_000),
        (unspaced, unspaced[:1000] + "inserted" + unspaced[1000:], 60_000),
    ]
    assert evaluate_within_edit_distance(spark, rows) == [True, False, True]
