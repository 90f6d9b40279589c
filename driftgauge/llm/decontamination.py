"""Detect benchmark contamination in documents using approximate (pigeonhole) string matching.

Documents are searched map-side and never shuffled. The benchmark is broadcast in blocks of bounded
size, with one pass over each document batch per block, so it can also be arbitrarily large.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from driftgauge.llm.edit_search import PassageSearch
from driftgauge.llm.words import decode_utf8, iter_chunk_slices
from driftgauge.storage.workspace import checkpoint_rows

_MATCHES_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "distance": pa.int32()}))


@dataclass(frozen=True)
class MatchSettings:
    """Settings for matching benchmark items against documents.

    Attributes:
        error_rate: Edits allowed per item character when matching a document substring. The total is rounded down.
        block_bytes: Approximate size of the benchmark block loaded into a task's automaton at a time.
    """

    error_rate: float = 0.1
    block_bytes: int = 2 << 20

    def __post_init__(self):
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be at least 0 and below 1")


def normalise(text: str) -> str:
    """Lowercase the text and collapse whitespace, so case and line wrapping do not count as edits."""
    return " ".join(text.lower().split())


def _extract_item_fragments(item: str, min_chars: int, min_words: int) -> list[str]:
    """Return an item's long lines, plus runs of short lines joined until they reach the minimum length.

    A long line that survives in a document matches on its own, so runs skip all long lines. A run may also skip
    at most one span of short lines, which keeps the fragment count at most quadratic in the line count.
    """

    def meets_min_length(text: str) -> bool:
        return len(text) >= min_chars or len(text.split()) >= min_words

    fragments, contiguous_runs, prefixes, gapped_runs = set(), set(), set(), set()
    for line in filter(str.strip, item.split("\n")):
        if meets_min_length(line):
            fragments.add(line)
            continue
        gapped_runs = {f"{run} {line}" for run in prefixes | gapped_runs}
        prefixes |= contiguous_runs
        contiguous_runs = {line, *(f"{run} {line}" for run in contiguous_runs)}
        fragments.update(filter(meets_min_length, contiguous_runs | gapped_runs))
        contiguous_runs, gapped_runs = (
            contiguous_runs - fragments,
            gapped_runs - fragments,
        )
    return sorted(fragments)


def expand_item_fragments(
    benchmark: DataFrame, min_chars: int = 80, min_words: int = 8
) -> DataFrame:
    """Return `item_id` and `text` for each item and for the fragments left when some of its lines are removed.

    A fragment is one or more joined lines with at least `min_words` words or `min_chars` characters.
    """

    @F.arrow_udf("array<string>")
    def extract_fragments(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _extract_item_fragments(text, min_chars, min_words)
                for text in decode_utf8(texts)
            ],
            pa.list_(pa.string()),
        )

    items = benchmark.select("item_id", "text")
    text = F.col("text")
    fragments = items.where(text.contains("\n")).withColumn(
        "text", F.explode(extract_fragments(text.cast("binary")))
    )
    return items.unionByName(fragments)


def _match_benchmark_block(text: Column, block: Broadcast, error_rate: float) -> Column:
    @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids, passages = zip(*block.value)
        search = PassageSearch(passages, error_rate)
        for texts in batches:
            matches = [[] for _ in range(len(texts))]
            for chunk in iter_chunk_slices(texts):
                for text_idx, passage_idx, distance in search.find(
                    list(map(normalise, decode_utf8(texts[chunk])))
                ):
                    matches[chunk.start + text_idx].append(
                        (item_ids[passage_idx], distance)
                    )
            yield pa.array(matches, _MATCHES_TYPE)

    return find_matches(text.cast("binary"))


def find_leaked_items(
    text: Column, benchmark: DataFrame, settings: MatchSettings = MatchSettings()
) -> Column:
    """Return the benchmark rows found anywhere in `text`, as a sorted array of `item_id` and minimum edit `distance`.

    `benchmark` must have `item_id` and `text`. Null or blank items never match, duplicate rows count once, and
    identical items with different ids are all reported. There is no minimum item length. The array is empty
    if the text is null or empty or the benchmark is empty, and it depends on no other column.
    """
    items = checkpoint_rows(
        benchmark.select(
            F.col("item_id").cast("long"), F.col("text").cast("binary")
        ).distinct()
    )
    n_blocks = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
        / settings.block_bytes
    )
    block_matches = [F.array().cast(from_arrow_type(_MATCHES_TYPE))]
    for block_idx in range(n_blocks):
        rows = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        ).toArrow()
        passages = zip(
            rows["item_id"].to_pylist(), map(normalise, decode_utf8(rows["text"]))
        )
        if block := [(item_id, passage) for item_id, passage in passages if passage]:
            block_matches.append(
                _match_benchmark_block(
                    text,
                    benchmark.sparkSession.sparkContext.broadcast(block),
                    settings.error_rate,
                )
            )
    return F.sort_array(F.concat(*block_matches))
