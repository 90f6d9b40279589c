"""Approximate substring search for known passages, run locally within a task.

A passage that allows k edits is split into k + 1 seeds. By the pigeonhole principle, at least one must match
exactly, and an Aho-Corasick automaton finds all seed hits in one pass. Hits are verified with Myers'
bit-parallel edit distance (1999), in two stages with no false negatives.

The first stage checks only a *run* of g adjacent seeds that fits in one machine word, so NumPy can vectorise
across hits. The pigeonhole principle applies again: some run has fewer than g edits, so one of its seeds
matches exactly. The second stage verifies the remaining candidates against the full passage.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import ahocorasick
import numpy as np

from driftgauge.llm.words import indices_within_groups

_WORD_BITS = 64
_HIT_BATCH_SIZE = 1 << 14


def _iter_edit_distances(pattern: str, text: str) -> Iterator[int]:
    """Yield, for each text position, the minimum edit distance between the pattern and a substring ending there."""
    char_masks = defaultdict(int)
    for pos, char in enumerate(pattern):
        char_masks[char] |= 1 << pos
    all_bits = (1 << len(pattern)) - 1
    last_bit = 1 << len(pattern) >> 1
    # vp/vn and hp/hn mark positive/negative vertical and horizontal deltas; d0 marks zero diagonal deltas.
    vp, vn, distance = all_bits, 0, len(pattern)
    yield distance
    for char in text:
        match_mask = char_masks.get(char, 0)
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        if hp & last_bit:
            distance += 1
        elif hn & last_bit:
            distance -= 1
        yield distance
        hp <<= 1
        vp = ((hn << 1) | ~(d0 | hp)) & all_bits
        vn = hp & d0 & all_bits


def min_substring_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text."""
    return min(_iter_edit_distances(pattern, text))


def _batch_min_substring_distances(
    match_masks: Iterable[np.ndarray], lengths: np.ndarray
) -> np.ndarray:
    """Vectorised `min_substring_distance` for short patterns, given their match bitmasks at each text position."""
    last_bit_idx = (lengths - 1).astype(np.uint64)
    vn = np.zeros(len(lengths), np.uint64)
    vp, distances = ~vn, lengths.astype(np.uint64)
    min_distances = distances.copy()
    for match_mask in match_masks:
        d0 = (((match_mask & vp) + vp) ^ vp) | match_mask | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distances += ((hp >> last_bit_idx) & 1) - ((hn >> last_bit_idx) & 1)
        np.minimum(min_distances, distances, out=min_distances)
        hp <<= 1
        vp, vn = (hn << 1) | ~(d0 | hp), hp & d0
    return min_distances


def _to_low_bytes(text: str) -> np.ndarray:
    """Return the low byte of each character. Collisions can only add false positives to the prefilter."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4]


def _merge_windows(windows: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    (start, end), *remaining = sorted(windows)
    for next_start, next_end in remaining:
        if next_start > end:
            yield start, end
            start = next_start
        end = max(end, next_end)
    yield start, end


class PassageSearch:
    """Finds passages within `floor(error_rate * length)` edits. Passages must be non-empty and have no newlines."""

    def __init__(self, passages: Sequence[str], error_rate: float):
        self._passages = passages
        self._budgets = [int(error_rate * len(passage)) for passage in passages]
        postings, runs = defaultdict(list), []
        for passage_idx, (passage, max_edits) in enumerate(
            zip(passages, self._budgets)
        ):
            boundaries = (
                np.arange(max_edits + 2) * len(passage) // (max_edits + 1)
            ).tolist()
            seeds_per_run = max(1, _WORD_BITS // (boundaries[1] + 1))
            for seed_indices in np.array_split(
                np.arange(max_edits + 1), max_edits // seeds_per_run + 1
            ):
                start = boundaries[seed_indices[0]]
                run = passage[
                    start : min(boundaries[seed_indices[-1] + 1], start + _WORD_BITS)
                ]
                for seed_idx in seed_indices:
                    end = boundaries[seed_idx + 1]
                    postings[passage[boundaries[seed_idx] : end]].append(
                        (
                            passage_idx,
                            end,
                            len(runs),
                            end - start,
                            len(run),
                            len(seed_indices) - 1,
                        )
                    )
                runs.append(run)

        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for seed_id, seed in enumerate(postings):
            self._automaton.add_word(seed, seed_id)
        self._automaton.make_automaton()
        self._n_uses = np.array([len(entries) for entries in postings.values()])
        self._first_use = np.cumsum(self._n_uses) - self._n_uses
        self._uses = np.array(list(chain.from_iterable(postings.values())))
        self._places = np.zeros((len(runs), 256), np.uint64)
        for char_masks, run in zip(self._places, runs):
            np.bitwise_or.at(
                char_masks,
                _to_low_bytes(run),
                np.uint64(1) << np.arange(len(run), dtype=np.uint64),
            )

    def _likely_starts(self, text: str) -> Iterator[tuple[int, int, int]]:
        """Yield (hit end offset, passage index, implied passage start) for each seed hit whose run matches."""
        hits = np.fromiter(
            chain.from_iterable(self._automaton.iter(text)), np.int64
        ).reshape(-1, 2)
        chars = _to_low_bytes(text)
        counts = self._n_uses[hits[:, 1]]
        for batch in np.split(
            np.arange(len(hits)),
            np.flatnonzero(np.diff(np.cumsum(counts) // _HIT_BATCH_SIZE)) + 1,
        ):
            ends = np.repeat(hits[batch, 0] + 1, counts[batch])
            posting_idx = np.repeat(
                self._first_use[hits[batch, 1]], counts[batch]
            ) + indices_within_groups(counts[batch])
            (
                passage_idx,
                end_in_passage,
                run_idx,
                end_in_run,
                run_length,
                run_max_edits,
            ) = self._uses[posting_idx].T
            starts, char_masks = ends - end_in_run - run_max_edits, self._places.ravel()
            steps = range((run_length + 2 * run_max_edits).max(initial=0))
            match_masks = (
                char_masks[
                    256 * run_idx + chars[np.clip(starts + step, 0, len(chars) - 1)]
                ]
                for step in steps
            )
            is_match = (
                _batch_min_substring_distances(match_masks, run_length) <= run_max_edits
            )
            yield from zip(
                ends[is_match].tolist(),
                passage_idx[is_match].tolist(),
                (ends - end_in_passage)[is_match].tolist(),
            )

    def find(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, passage index, minimum edit distance) for each match, in sorted order."""
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        windows = defaultdict(set)
        for hit_end, passage_idx, start in self._likely_starts("\n".join(texts)):
            text_idx = int(np.searchsorted(text_starts, hit_end)) - 1
            start, max_edits = (
                start - int(text_starts[text_idx]),
                self._budgets[passage_idx],
            )
            windows[text_idx, passage_idx].add(
                (
                    max(0, start - max_edits),
                    start + len(self._passages[passage_idx]) + max_edits,
                )
            )
        for (text_idx, passage_idx), spans in sorted(windows.items()):
            pattern, candidates = self._passages[passage_idx], [
                texts[text_idx][start:end] for start, end in _merge_windows(spans)
            ]
            is_exact = any(pattern in candidate for candidate in candidates)
            distance = (
                0
                if is_exact
                else min(
                    min_substring_distance(pattern, candidate)
                    for candidate in candidates
                )
            )
            if distance <= self._budgets[passage_idx]:
                yield text_idx, passage_idx, distance
