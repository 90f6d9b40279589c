"""Random-indexing word vectors, fitted in a single pass over the corpus.

Each word has a fixed, sparse *index vector* with a few +1 and -1 entries derived from a hash. A word's
*context vector* is the sum of its neighbours' index vectors, so words that occur in similar contexts have
similar vectors. Partial sums can be merged in any order, so no training loop is needed.

Words are hashed into a fixed-size embedding table that covers the whole vocabulary and can always be
broadcast. Because rare words collide in this table, each word *shape* (the classes of its first and last
bytes, and its length) also has a context vector. A word's vector is the concatenation of the two.
"""

import string
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgauge.llm.words import TokenizedTexts, as_bytes, iter_chunk_slices, mix64

N_DIMENSIONS = 32
N_POOLED_FEATURES = 2 * (2 * N_DIMENSIONS + 1)

_N_NONZERO = 4
_WORD_ROWS = 1 << 15
_SHAPE_ROWS = 1 << 12
_WORD_BATCH_SIZE = 1 << 12

# Byte classes used in word shapes. Two implicit classes cover the remaining ASCII bytes and all non-ASCII bytes.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".!?",
    ",;:",
    "\"'()-",
)


def get_embedding_indices(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding table indices of each word and of its shape."""
    class_by_byte = np.repeat([len(_BYTE_CLASSES), len(_BYTE_CLASSES) + 1], 128)
    for class_id, chars in enumerate(_BYTE_CLASSES):
        class_by_byte[list(chars.encode())] = class_id
    last_offsets = words.starts + words.lengths - 1
    shapes = np.minimum(np.frexp(words.lengths)[1], 7)
    for offsets in (
        words.starts,
        np.maximum(last_offsets - 1, words.starts),
        last_offsets,
    ):
        shapes = 8 * shapes + class_by_byte[words.data[offsets]]
    return (words.hashes() & np.uint64(_WORD_ROWS - 1)).astype(
        np.int64
    ), _WORD_ROWS + shapes


def _generate_index_entries() -> tuple[np.ndarray, np.ndarray]:
    """Return the dimensions and signs of each index vector's non-zero entries, one per quarter of the vector."""
    n_rows = _WORD_ROWS + _SHAPE_ROWS
    segment_size = N_DIMENSIONS // _N_NONZERO
    hashes = mix64(np.arange(1, _N_NONZERO * n_rows + 1, dtype=np.uint64)).reshape(
        _N_NONZERO, n_rows
    )
    dimensions = (hashes % segment_size).astype(np.int8) + segment_size * np.arange(
        _N_NONZERO, dtype=np.int8
    )[:, None]
    return dimensions, np.where(hashes >> 63, -1, 1)


def build_index_vectors() -> np.ndarray:
    """Build a dense matrix with one index vector per embedding table row."""
    vectors = np.zeros((_WORD_ROWS + _SHAPE_ROWS, N_DIMENSIONS), np.int64)
    for dimensions, signs in zip(*_generate_index_entries()):
        vectors[np.arange(len(vectors)), dimensions] = signs
    return vectors


def compute_context_sums(docs_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the corpus-wide sum and count of adjacent words' index vectors for each embedding table row."""
    columns = [f"d{dimension}" for dimension in range(N_DIMENSIONS)] + ["n_neighbours"]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        entries = list(zip(*_generate_index_entries()))
        sums = np.zeros((_WORD_ROWS + _SHAPE_ROWS, len(columns)), np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                words = TokenizedTexts(as_bytes(batch["text"][chunk]))
                bigram_starts = np.flatnonzero(np.diff(words.owners()) == 0)
                for indices in get_embedding_indices(words):
                    left = indices[bigram_starts]
                    right = indices[bigram_starts + 1]
                    for row_offsets, neighbours in (
                        (left * len(columns), right),
                        (right * len(columns), left),
                    ):
                        np.add.at(sums.ravel(), row_offsets + N_DIMENSIONS, 1)
                        for dimensions, signs in entries:
                            np.add.at(
                                sums.ravel(),
                                row_offsets + dimensions[neighbours],
                                signs[neighbours],
                            )
        populated_rows = np.flatnonzero(sums[:, -1])
        yield pa.record_batch(
            [populated_rows, *sums[populated_rows].T], names=["row", *columns]
        )

    schema = ", ".join(f"{name} long" for name in ["row", *columns])
    partial_sums_df = docs_df.select(F.col("text").cast("binary")).mapInArrow(
        aggregate_partition, schema
    )
    totals = (
        partial_sums_df.groupBy("row")
        .agg(*(F.sum(name).alias(name) for name in columns))
        .toArrow()
    )
    sums = np.zeros((_WORD_ROWS + _SHAPE_ROWS, len(columns)), np.int64)
    sums[totals["row"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in columns]
    )
    return sums[:, :-1], sums[:, -1]


def fit_word_vectors(docs_df: DataFrame) -> np.ndarray:
    """Fit a table of L2-normalised word vectors on the `text` column.

    Context vectors are mean-centred. Each row's own index vector is then added so that words with
    identical contexts, or no context, remain distinguishable.
    """

    def normalise(vectors: np.ndarray) -> np.ndarray:
        return vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)

    sums, counts = compute_context_sums(docs_df)
    centred_contexts = [
        sums[row_slice]
        - np.outer(
            counts[row_slice],
            sums[row_slice].sum(axis=0) / max(1, counts[row_slice].sum()),
        )
        for row_slice in (slice(_WORD_ROWS), slice(_WORD_ROWS, None))
    ]
    return normalise(
        normalise(np.concatenate(centred_contexts)) + normalise(build_index_vectors())
    ).astype(np.float32)


def pool_word_vectors(texts: Sequence[bytes], vectors: np.ndarray) -> np.ndarray:
    """Pool word vectors into `N_POOLED_FEATURES` features per text, all zero for a text with no words.

    The word and shape embeddings each contribute their mean, their standard deviation and the mean cosine
    similarity of consecutive words, which captures repetition.
    """
    words = TokenizedTexts(texts)
    features = []
    n_words = np.maximum(words.counts(), 1)[:, None]
    for indices in get_embedding_indices(words):
        sums, sum_squares = np.zeros((2, len(texts), N_DIMENSIONS))
        cosine_sums = np.zeros((len(texts), 1))
        for text_index, (text_start, text_end) in enumerate(
            zip(words.bounds.tolist(), words.bounds[1:].tolist())
        ):
            for start in range(text_start, text_end, _WORD_BATCH_SIZE):
                batch_with_next = vectors.take(
                    indices[start : min(start + _WORD_BATCH_SIZE + 1, text_end)], axis=0
                )
                batch = batch_with_next[:_WORD_BATCH_SIZE]
                sums[text_index] += batch.sum(axis=0)
                sum_squares[text_index] += np.einsum("ij,ij->j", batch, batch)
                cosine_sums[text_index] += np.vdot(
                    batch_with_next[:-1], batch_with_next[1:]
                )
        means = sums / n_words
        features += [
            means,
            np.sqrt(np.maximum(sum_squares / n_words - means**2, 0)),
            cosine_sums / n_words,
        ]
    return np.hstack(features).astype(np.float32)
