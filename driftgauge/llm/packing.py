"""Harmonic bin packing of tokenised documents into training sequences.

A piece in size class j has a length in (capacity / (j + 1), capacity / j], so a sequence fits exactly j
pieces of that class. Each task therefore keeps one open sequence per class and packs in a single pass,
with no shuffle or coordination between tasks.

Standard harmonic packing can waste up to half of a sequence. To reduce padding, a document that would leave
too much of its slot unused is split at the next smaller slot size, and the remainder is reclassified.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from driftgauge.llm.tokens import build_text_encoder
from driftgauge.llm.words import decode_utf8, iter_chunk_slices

_PIECES_PER_BATCH = 2048
_SEQUENCE_BITS = 33

_PIECES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"],
            pa.int64(),
        ),
        "size_class": pa.int32(),
        "ids": pa.binary(),
    }
)


@dataclass
class Piece:
    """A contiguous span of token `ids` at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split into the first `length` tokens and the remainder.

        The head is copied so that a buffered piece does not keep the whole document in memory.
        """
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length].copy())
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


@dataclass(frozen=True)
class HarmonicPacking:
    """A configurable harmonic packing strategy.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        n_classes: Number of size classes. The last concatenates all pieces of up to `capacity / n_classes` tokens.
        max_slack: Fraction of its slot that a piece may leave unused before it is split, which roughly bounds
            the padding ratio. At 1, a document is split only where it would not otherwise fit.
    """

    capacity: int = 1024
    n_classes: int = 12
    max_slack: float = 0.02

    def __post_init__(self):
        if self.capacity < 1 or self.n_classes < 1 or not 0 <= self.max_slack <= 1:
            raise ValueError(
                "capacity and n_classes must be positive, and max_slack from 0 to 1"
            )

    def _classed(self, remainder: Piece) -> Iterator[tuple[int, Piece]]:
        while length := min(len(remainder.ids), self.capacity):
            size_class = self.capacity // length
            if size_class < self.n_classes and length < (1 - self.max_slack) * (
                self.capacity // size_class
            ):
                length = self.capacity // (size_class + 1)
            piece, remainder = remainder.cut(length)
            yield min(self.capacity // length, self.n_classes), piece

    def _end_to_end(
        self, sequence: list[Piece], remainder: Piece
    ) -> Iterator[tuple[int, list[Piece]]]:
        while len(remainder.ids):
            free_capacity = self.capacity - sum(len(piece.ids) for piece in sequence)
            piece, remainder = remainder.cut(min(free_capacity, len(remainder.ids)))
            sequence.append(piece)
            if len(piece.ids) == free_capacity:
                yield self.n_classes, sequence.copy()
                sequence.clear()

    def sequences(
        self, documents: Iterable[Piece]
    ) -> Iterator[tuple[int, list[Piece]]]:
        """Yield `(size_class, pieces)` per sequence, repacking leftover partial sequences into the last class."""
        open_sequences = defaultdict(list)
        last_class_buffer = []
        for size_class, piece in chain.from_iterable(map(self._classed, documents)):
            if size_class == self.n_classes:
                yield from self._end_to_end(last_class_buffer, piece)
                continue
            open_sequences[size_class].append(piece)
            if len(open_sequences[size_class]) == size_class:
                yield size_class, open_sequences.pop(size_class)
        for piece in chain.from_iterable(open_sequences.values()):
            yield from self._end_to_end(last_class_buffer, piece)
        if last_class_buffer:
            yield self.n_classes, last_class_buffer


def _iter_piece_rows(
    sequences: Iterable[tuple[int, list[Piece]]], first_sequence_id: int
) -> Iterator[tuple]:
    for sequence_id, (size_class, pieces) in enumerate(sequences, first_sequence_id):
        offset = 0
        for piece in pieces:
            id_bytes = piece.ids.astype("<u4", copy=False).tobytes()
            yield piece.doc_id, piece.start, len(
                piece.ids
            ), piece.doc_tokens, sequence_id, offset, size_class, id_bytes
            offset += len(piece.ids)


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packing: HarmonicPacking = HarmonicPacking(),
) -> DataFrame:
    """Tokenise each `text`, append `end_id` and pack the tokens into sequences, returning one row per piece.

    The output columns are `doc_id`, `start` and `length` (within the document), `doc_tokens`, `sequence_id`,
    `offset` (within the sequence), `size_class` and `ids` (little-endian uint32). The pieces of a sequence are
    contiguous within one partition. Sequence ids are unique and stable across task retries, but not consecutive.

    All rows are packed, including duplicates and rows with a null id. Other columns are ignored. Null or empty
    text produces only `end_id`, long text spans multiple sequences, and empty input returns no rows.
    """
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenise_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Piece]:
        encode = build_text_encoder(tokenizer_broadcast.value)
        end_token = np.array([end_id], np.uint32)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                for doc_id, text in zip(
                    batch["doc_id"][chunk].to_pylist(),
                    decode_utf8(batch["text"][chunk]),
                ):
                    token_ids = np.concatenate([encode(text), end_token])
                    yield Piece(doc_id, len(token_ids), 0, token_ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        sequences = packing.sequences(tokenise_batches(chain([first_batch], batches)))
        for rows in batched(
            _iter_piece_rows(
                sequences, first_batch["partition"][0].as_py() << _SEQUENCE_BITS
            ),
            _PIECES_PER_BATCH,
        ):
            yield pa.RecordBatch.from_arrays(list(zip(*rows)), schema=_PIECES_SCHEMA)

    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary")
    )
    sorted_df = texts_df.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", F.spark_partition_id()
    )
    return sorted_df.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))
