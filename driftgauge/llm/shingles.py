"""Executor-side computation of each document's word shingles as a set of 64-bit hashes."""

from collections.abc import Sequence

import numpy as np

from driftgauge.llm.words import TokenizedTexts, mix64


def shingle_sets(texts: Sequence[bytes], shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's word shingles, after lowercasing ASCII letters.

    A text with fewer than `shingle_size` words produces a single shingle, and a text with no words produces none.
    """
    words = TokenizedTexts([text.lower() for text in texts])
    # Zero-pad after each text so that shingles do not cross text boundaries.
    pad_width = shingle_size - 1
    padded = np.zeros(len(words.starts) + pad_width * (len(texts) + 1), np.uint64)
    padded[np.arange(len(words.starts)) + pad_width * words.owners()] = words.hashes()
    shingles = np.zeros(len(padded) - pad_width, np.uint64)
    for offset in range(shingle_size):
        shingles = mix64(shingles + padded[offset : offset + len(shingles)])

    starts = words.bounds[:-1] + pad_width * np.arange(len(texts))
    counts = words.counts()
    ends = starts + np.maximum(counts - pad_width, np.minimum(counts, 1))
    sorted_shingles = (
        np.sort(shingles[start:end].view(np.int64)) for start, end in zip(starts, ends)
    )
    return [
        np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        for hashes in sorted_shingles
    ]
