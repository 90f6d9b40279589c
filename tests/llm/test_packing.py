"""Tests for harmonic packing: lossless token ID round trips, size class invariants and padding."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from driftgauge.llm.packing import HarmonicPacking, Piece, pack_documents
from driftgauge.llm.queries import get_tokenizer_path
from driftgauge.llm.tokens import build_text_encoder
from tests.llm.corpus import documents, generate_random_words, with_conflicting_columns

EDGE_CASE_TEXTS = [
    "",
    " ",
    "a\r\n\r\n  b\t",
    "it's <|endoftext|> over!",
    "日本語 🙂\u00a0\u2003x\u00ad",
    "\0\x7f",
    "a" * 5000,
]


def sequences(packing, lengths):
    return list(
        packing.sequences(
            Piece(n, length, 0, np.arange(length)) for n, length in enumerate(lengths)
        )
    )


def test_each_size_class_packs_fixed_number_of_whole_documents():
    packed = sequences(
        HarmonicPacking(capacity=12, n_classes=5, max_slack=1),
        [5, 7, 4, 3, 6, 4, 3, 3, 4, 3, 12],
    )
    actual = [
        (size_class, [piece.doc_id for piece in pieces])
        for size_class, pieces in packed
    ]
    assert actual == [
        (1, [1]),
        (2, [0, 4]),
        (3, [2, 5, 8]),
        (4, [3, 6, 7, 9]),
        (1, [10]),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3000), max_size=80),
    st.sampled_from([1, 7, 1024]),
    st.sampled_from([0, 0.02, 1]),
)
def test_packs_each_token_once_and_preserves_size_class_invariants(
    lengths, capacity, max_slack
):
    packing = HarmonicPacking(capacity, max_slack=max_slack)
    ids_by_doc = defaultdict(list)
    lengths = [1 + length % (3 * capacity) for length in lengths]
    for size_class, pieces in sequences(packing, lengths):
        assert sum(len(piece.ids) for piece in pieces) <= capacity
        if size_class < packing.n_classes:
            assert [capacity // len(piece.ids) for piece in pieces] == [
                size_class
            ] * size_class
        for piece in pieces:
            assert piece.ids[0] == piece.start
            ids_by_doc[piece.doc_id] += piece.ids.tolist()
    assert [sorted(ids_by_doc[n]) for n in range(len(lengths))] == [
        list(range(length)) for length in lengths
    ]


def test_padding_is_small():
    lengths = np.random.default_rng(4).integers(1, 2000, 2000).tolist()
    assert sum(lengths) > 0.995 * 1024 * len(sequences(HarmonicPacking(), lengths))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_tokenizers_library(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    rng = random.Random(5)
    encode = build_text_encoder(path.read_text())
    tokenizer = Tokenizer.from_file(str(path))
    fuzzed_texts = [
        "".join(rng.choices(" \n\t'sdl1²aÉß.🙂\u00a0\u0301\x85", k=40))
        for _ in range(500)
    ]
    for text in [*EDGE_CASE_TEXTS, *fuzzed_texts, " " * 1_100_000 + "x"]:
        assert (
            encode(text).tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_round_trip_with_edge_case_rows(spark, as_if_large):
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        *(" ".join(generate_random_words(rng, n)) for n in [*range(1, 400, 3), 30_000]),
    ]
    rows = [*enumerate(texts), (None, "no id"), (-1, "twice"), (-1, "twice")]
    docs_df = with_conflicting_columns(documents(spark, rows)).repartition(3, "doc_id")
    pieces = (
        pack_documents(docs_df, get_tokenizer_path(), end_id=0).coalesce(1).collect()
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    ids_by_doc = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in rows
    }
    expected = Counter(
        (doc_id, position, token)
        for doc_id, _ in rows
        for position, token in enumerate(ids_by_doc[doc_id])
    )
    actual, sequence_lengths = Counter(), Counter()
    for piece in pieces:
        actual.update(
            (piece.doc_id, *indexed_token)
            for indexed_token in enumerate(
                np.frombuffer(piece.ids, "<u4").tolist(), piece.start
            )
        )
        assert (piece.offset, piece.doc_tokens) == (
            sequence_lengths[piece.sequence_id],
            len(ids_by_doc[piece.doc_id]),
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        actual == expected
        and sequence_lengths.total() == expected.total()
        and max(sequence_lengths.values()) == 1024
    )


def test_empty_table(spark):
    assert (
        pack_documents(documents(spark, []), get_tokenizer_path(), end_id=0).count()
        == 0
    )
