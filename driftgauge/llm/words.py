"""Vectorised tokenisation and word hashing for batches of texts within a task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 1 << 19
_SPACE = ord(" ")
_WHITE_SPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return slices of whole texts, about half a megabyte each, to limit a task's memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(sizes) // _CHUNK_BYTES, prepend=-1)
    ).tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert a binary array to a list of bytes, treating null as empty."""
    return [text or b"" for text in texts.to_pylist()]


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode a binary array as UTF-8, treating null as empty and replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def indices_within_groups(counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges 0 to `count - 1` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    Attributes:
        data: The concatenated bytes of all texts.
        starts, lengths: The byte offset and length of each word in `data`.
        bounds: Text `i` has the words from `bounds[i]` up to `bounds[i + 1]`.
    """

    def __init__(self, texts: Sequence[bytes]):
        joined = b" ".join([b"", *texts, b" " * 8]).translate(_WHITE_SPACE_TO_SPACE)
        self.data = np.frombuffer(joined, np.uint8)
        word_boundaries = np.flatnonzero(np.diff(self.data != _SPACE)) + 1
        self.starts = word_boundaries[::2]
        self.lengths = word_boundaries[1::2] - word_boundaries[::2]
        self.bounds = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def _read(self, starts: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]

    def beginnings(self, word_mask: np.ndarray, n_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of each selected word's prefix. `n_bytes` must not exceed eight or the word length."""
        return mix64(self._read(self.starts[word_mask], n_bytes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        sums = mix64(self._read(self.starts, self.lengths))
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_blocks)
        offsets = 8 * (indices_within_groups(n_extra_blocks) + 1)
        extra_blocks = self._read(
            self.starts[word_indices] + offsets, self.lengths[word_indices] - offsets
        )
        np.add.at(
            sums, word_indices, mix64(extra_blocks ^ mix64(offsets.astype(np.uint64)))
        )
        return mix64(sums + self.lengths.astype(np.uint64))
