"""Tests for fuzzy line deduplication against a brute-force pairwise reference."""

import random
import re
from itertools import combinations
from uuid import uuid4

import pytest
import regex
from pyspark.sql import functions as F

from driftgauge.llm import line_dedup
from driftgauge.llm.edit_bounds import within_edit_distance
from driftgauge.llm.line_dedup import normalise_line, remove_duplicate_lines
from driftgauge.llm.simhash import FINGERPRINT_COLUMNS, block_mask, with_simhash
from driftgauge.storage import workspace
from tests.llm.corpus import (
    documents,
    edit_distance,
    generate_random_words,
    has_python_operator,
    find_components_union_find,
    table,
    with_conflicting_columns,
    replace_random_words,
)
from tests.shuffles import max_shuffle_write_rows


def reference_fingerprints(spark, lines):
    """Compute the five SimHash blocks of each normalised line with an explicit per-bit majority vote."""
    words_df = table(
        spark,
        "word string",
        [(word,) for word in {word for line in lines for word in line.split()}],
    )
    word_hashes = dict(words_df.select("word", F.xxhash64("word")).collect())

    def compute_block(index, words):
        block_words = [
            word
            for word in words
            if len(word.encode()) >= 4
            and (word_hashes[word] + 2**63) * 5 >> 64 == index
        ]
        hashes = {word_hashes[word] for word in block_words or words}
        majority_bits = sum(
            1 << bit
            for bit in range(63)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
        return majority_bits & block_mask(index, index // 3)

    return {
        line: [compute_block(index, line.split()) for index in range(5)]
        for line in lines
    }


def brute_force_line_dedup(spark, rows):
    def normalise(line):
        return " ".join(re.findall(r"[^\W_]+", line.lower()))

    lines = {normalise(line) for _, text in rows for line in text.split("\n")} - {""}
    fingerprints = reference_fingerprints(spark, lines)

    def is_near_duplicate(a, b):
        hamming_distances = [
            (x ^ y).bit_count() for x, y in zip(fingerprints[a], fingerprints[b])
        ]
        return sum(hamming_distances) <= 28 and 5 * edit_distance(a, b) <= max(
            len(a), len(b)
        )

    groups = find_components_union_find(
        lines, (pair for pair in combinations(lines, 2) if is_near_duplicate(*pair))
    )
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            group = groups.get(normalise(line))
            if group is None or group not in seen:
                retained_lines.append(line)
            seen.add(group)
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return result


def test_simhash_matches_majority_vote_reference(spark):
    rng = random.Random(18)
    lines = [
        "a",
        "of the",
        "größe größe",
        *(
            " ".join(generate_random_words(rng, n))
            for n in [*range(1, 40), 3300, 3500, 9000]
        ),
    ]
    simhash_df = with_simhash(
        table(spark, "words array<string>", [(line.split(),) for line in lines]),
        "words",
    )
    actual = {
        " ".join(words): parts
        for words, *parts in simhash_df.select("words", *FINGERPRINT_COLUMNS).collect()
    }
    assert actual == {
        line: [sum(blocks[:3]), sum(blocks[3:])]
        for line, blocks in reference_fingerprints(spark, lines).items()
    }


def test_normalise_line_returns_lowercase_words(spark):
    rng = random.Random(33)
    fuzzed_lines = [
        "a"
        + "".join(
            rng.choices("ab1 .-_\t\rÉßİ²—“日🙂\N{COMBINING ACUTE ACCENT}", k=n % 30)
        )
        for n in range(2000)
    ]
    lines = [
        *fuzzed_lines,
        "",
        " - ",
        *(" ".join(generate_random_words(rng, n)) for n in range(1, 4000, 99)),
    ]
    result_df = table(spark, "line string", [(line,) for line in lines]).select(
        "line", normalise_line(F.col("line"))
    )
    word_pattern = regex.compile(r"[\p{L}\p{N}\p{M}]+")
    assert dict(result_df.collect()) == {
        line: " ".join(word_pattern.findall(line.lower())) for line in lines
    }


def test_fast_paths_match_exact_edit_distance(spark):
    rng = random.Random(19)
    parts = [
        "a",
        "é",
        "ab" * 30,
        *(" ".join(generate_random_words(rng, n)) for n in (1, 3, 12)),
    ]
    pairs = [
        ["".join(rng.choices(parts, k=rng.randint(1, 6))) for _ in "ab"]
        for _ in range(600)
    ]
    rows = [
        (n, a, b, max(0, edit_distance(a, b) - n % 2)) for n, (a, b) in enumerate(pairs)
    ]
    matched_df = table(spark, "n long, a string, b string, k int", rows).where(
        within_edit_distance(*map(F.col, "abk"))
    )
    assert sorted(row.n for row in matched_df.collect()) == [
        n for n, a, b, _ in rows if n % 2 == 0 or a == b
    ]


@pytest.mark.parametrize("is_large", [False, True])
def test_matches_brute_force_with_skew_and_transitive_duplicates(
    spark, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(20)
    base_words = generate_random_words(rng, 16)
    chain = [generate_random_words(rng, 25)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 1))
    variants = [
        replace_random_words(rng, base_words, rng.randint(0, 4)) for _ in range(90)
    ]
    shuffled = [rng.sample(base_words, len(base_words)) for _ in range(4)]
    lines = [
        *variants,
        *chain,
        *shuffled,
        *(replace_random_words(rng, words, 1) for words in shuffled),
    ]
    lines += [generate_random_words(rng, n) for n in range(60)]
    rng.shuffle(lines)
    rows = [
        (n, "\n".join(" ".join(words) for words in lines[n::40])) for n in range(40)
    ]
    result_df = remove_duplicate_lines(documents(spark, rows))
    assert sorted(map(tuple, result_df.collect())) == brute_force_line_dedup(
        spark, rows
    )
    assert not has_python_operator(result_df)


def test_high_recall_with_one_word_replaced(spark):
    rng = random.Random(21)
    lines = [generate_random_words(rng, rng.randint(12, 80)) for _ in range(300)]
    rows = [
        (0, "\n".join(map(" ".join, lines))),
        (
            1,
            "\n".join(" ".join(replace_random_words(rng, words, 1)) for words in lines),
        ),
    ]
    original, edited = sorted(remove_duplicate_lines(documents(spark, rows)).collect())
    assert original.n_lines_removed == 0 and edited.n_lines_removed >= 0.97 * len(lines)


def measure_recall(spark, lines):
    """Return recall relative to deduplicating by edit similarity alone, asserting there are no false positives."""

    def is_similar(a, b):
        max_edits = max(len(a), len(b)) // 5
        # Each edit changes at most three character trigrams.
        return (
            len(trigrams[a] - trigrams[b])
            <= 3 * max_edits
            >= len(trigrams[b] - trigrams[a])
            and edit_distance(a, b) <= max_edits
        )

    trigrams = {line: set(zip(line, line[1:], line[2:])) for line in lines}
    edges = (
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(lines), 2)
        if is_similar(a, b)
    )
    expected_ids = {
        n
        for n, root in find_components_union_find(range(len(lines)), edges).items()
        if n != root
    }
    result_df = remove_duplicate_lines(documents(spark, enumerate(lines)))
    removed_ids = {row.doc_id for row in result_df.collect() if row.n_lines_removed}
    assert removed_ids <= expected_ids
    return len(removed_ids) / len(expected_ids)


def test_high_recall_with_2_to_15_percent_of_words_replaced(spark):
    rng, lines = random.Random(34), []
    for percent in [2, 5, 10, 15] * 60:
        words = generate_random_words(rng, rng.randint(20, 150))
        lines += [
            words,
            replace_random_words(rng, words, max(1, len(words) * percent // 100)),
        ]
    assert measure_recall(spark, list(map(" ".join, lines))) >= 0.99


def test_deduplicates_short_numbered_and_dated_lines(spark):
    # Synthetic web page boilerplate.
    lines = [
        "posted on 12 may by ann",
        "posted on 13 may by ann",
        "page 3 of 10",
        "page 4 of 10",
        "12 comments",
        "13 comments",
        "1 like",
        "2 like",
        "2024 05 12 10 31",
        "2024 06 13 10 32",
        "fig 1",
        "fig 2",
        "no 1",
        "no 2",
    ]
    assert measure_recall(spark, lines) == 1


def test_deduplicates_short_and_unspaced_lines_with_one_character_replaced(spark):
    rng, lines = random.Random(35), []
    unspaced = [
        "".join(chr(0x4E00 + rng.randrange(2000)) for _ in range(n))
        for n in range(5, 105)
    ]
    for line in [
        *unspaced,
        *(" ".join(generate_random_words(rng, 2 + n % 6)) for n in range(150)),
    ]:
        position = rng.randrange(len(line))
        lines += [line, f"{line[:position]}7{line[position + 1 :]}"]
    assert measure_recall(spark, lines) == 1


def test_very_short_lines_match_on_edit_similarity_alone(spark):
    rng, lines = random.Random(36), []
    for length in [*range(4, 20)] * 8:
        line = "".join(rng.choices("abcdefgh日𠀀", k=length))
        edited = list(line)
        for position in rng.sample(range(length), length // 5):
            edited[position] = rng.choice(["", "7"])
        lines += [line, "".join(edited)]
    assert measure_recall(spark, lines) == 1


def test_handles_edge_case_documents(spark):
    long_line = generate_random_words(random.Random(22), 100_000)
    expected = {
        (None, "Share this page\nno id"): ("no id", 1),
        (1, "Share this page!\n\n---\nOwn words\r\nshare  THIS page"): (
            "Share this page!\n\n---\nOwn words\r",
            1,
        ),
        (2, "---\n\nOwn, words.\n"): ("---\n\n", 1),
        (3, "own words"): ("", 1),
        (3, "same id"): ("same id", 0),
        (4, None): (None, 0),
        (5, ""): ("", 0),
        (6, " ".join(long_line)): (" ".join(long_line), 0),
        (7, " ".join([*long_line[:50_000], "inserted", *long_line[50_000:]])): ("", 1),
    }
    input_rows = [*expected, (3, "same id")]
    docs_df = with_conflicting_columns(documents(spark, input_rows))
    result_df = remove_duplicate_lines(docs_df)
    actual = [
        (row.doc_id, row.text, row.n_lines_removed, row.lines)
        for row in result_df.collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        ((row[0], *expected[row], "lines") for row in input_rows), key=repr
    )
    assert result_df.columns == [*docs_df.columns, "n_lines_removed"]


def test_multiple_passes_preserve_recall_and_clean_up_large_staging_tables(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(line_dedup, "_LINES_PER_PASS", 30)
    rng = random.Random(37)
    lines = ["fig 1", "fig 2", "fig 33"]
    for n_words in range(4, 30):
        line = " ".join(generate_random_words(rng, n_words))
        lines += [line, f"7{line[1:]}"]
    monkeypatch.setattr(
        workspace, "scratch_path", lambda _, label: f"{tmp_path}/{label}-{uuid4().hex}"
    )
    assert measure_recall(spark, lines) == 1
    assert {path.name.rpartition("-")[0] for path in tmp_path.iterdir()} == {
        "edges",
        "line-links",
    }


def test_shared_prefix_does_not_cause_quadratic_shuffle(spark):
    rng = random.Random(43)
    prefix = " ".join(f"passage{letter}" for letter in "abcdefghijklmnop")
    lines = [
        " ".join([prefix, *(str(rng.randrange(100, 1000)) for _ in range(30))])
        for _ in range(300)
    ]
    docs_df = documents(
        spark, enumerate([*lines, *(f"{line} 7" for line in lines[:5])])
    )
    actual = []
    n_shuffled = max_shuffle_write_rows(
        spark, lambda: actual.extend(remove_duplicate_lines(docs_df).collect())
    )
    assert {row.doc_id for row in actual if row.n_lines_removed} == set(range(300, 305))
    assert n_shuffled < 50 * len(lines)


def test_key_codegen_stays_within_jit_method_size_limit(
    spark, set_conf, monkeypatch, capsys
):
    def get_huge_method_limit():
        return int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))

    def staged_spy(df, label):
        df.explain("codegen")
        method_sizes = map(
            int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        )
        used_method_sizes.extend(
            size for size in method_sizes if size <= get_huge_method_limit()
        )
        return workspace.staged(df, label)

    used_method_sizes = []
    original_limit = get_huge_method_limit()
    set_conf("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(line_dedup, "staged", staged_spy)
    assert measure_recall(spark, ["fig 1", "fig 2"]) == 1
    assert max(used_method_sizes) <= 8_000
    assert get_huge_method_limit() == original_limit
