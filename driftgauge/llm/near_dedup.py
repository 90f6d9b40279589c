"""Near-duplicate document detection using MinHash and an LSH forest.

Documents with identical shingle sets are indexed once. Candidate pairs are neighbours by longest common prefix.
Members of a hot bucket (a dense root) are also paired with its hub: the set with the greatest depth across all
trees, and therefore the most similar to the rest. Every link is verified against the full shingle sets.

A hot bucket generates only a subset of its pairs. If its members are not all connected afterwards, an exact
prefix filter finds the missing links, so hot buckets do not reduce recall.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgauge.llm.buckets import (
    generate_hub_pairs,
    filter_multi_component_buckets,
    generate_cross_component_pairs,
    join_pair_contents,
    with_components,
)
from driftgauge.llm.components import connected_components
from driftgauge.llm.joins import attach, checkpoint_and_maybe_broadcast
from driftgauge.llm.lsh_forest import LshForest, search_forest
from driftgauge.llm.shingles import shingle_sets
from driftgauge.llm.words import as_bytes, iter_chunk_slices
from driftgauge.storage.workspace import checkpoint_rows, stage_to_parquet


@dataclass(frozen=True)
class NearDedupSettings:
    """Documents are linked if the Jaccard similarity of their `n_words`-word shingles is at least `min_percent`."""

    n_words: int = 5
    min_percent: int = 75
    forest: LshForest = LshForest()

    def is_enough(self, n_common: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets of the given sizes with `n_common` shared shingles meet the Jaccard threshold."""
        return (100 + self.min_percent) * n_common.cast("long") >= self.min_percent * (
            size.cast("long") + other_size
        )


def _to_list_array(rows: Iterable[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)], dtype=np.int32), np.concatenate(rows)
    )


def _compute_sketches(texts: DataFrame, settings: NearDedupSettings) -> DataFrame:
    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                sets = shingle_sets(as_bytes(batch["text"][chunk]), settings.n_words)
                roots, paths = settings.forest.labels(sets)
                yield pa.record_batch(
                    {
                        "node": batch["node"][chunk],
                        "n_shingles": [len(shingles) for shingles in sets],
                        "digest": [
                            hashlib.blake2b(shingles, digest_size=16).digest()
                            for shingles in sets
                        ],
                        "roots": _to_list_array(roots),
                        "paths": _to_list_array(paths),
                    }
                )

    schema = (
        "node long, n_shingles long, digest binary, roots array<long>, paths array<int>"
    )
    return stage_to_parquet(texts.mapInArrow(sketch_batches, schema), "sketches")


def _compute_shingle_sets(
    texts: DataFrame, pairs: DataFrame, n_words: int
) -> DataFrame:
    """Return `node` and `shingles` for every node in `pairs`. Recomputing these few is cheaper than storing all sets."""

    def shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                sets = shingle_sets(as_bytes(batch["text"][chunk]), n_words)
                yield pa.record_batch(
                    {"node": batch["node"][chunk], "shingles": _to_list_array(sets)}
                )

    nodes = pairs.select(F.explode(F.array("node", "other")).alias("node")).distinct()
    pair_texts = texts.join(
        checkpoint_and_maybe_broadcast(nodes), "node", "left_semi"
    ).distinct()
    return stage_to_parquet(
        pair_texts.mapInArrow(shingle_batches, "node long, shingles array<long>"),
        "shingle-sets",
    )


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    joined = join_pair_contents(pairs, sets, "shingles", "other_shingles")
    n_common = F.size(F.array_intersect("shingles", "other_shingles"))
    is_linked = settings.is_enough(
        n_common, F.size("shingles"), F.size("other_shingles")
    )
    return joined.where(is_linked).select("node", "other")


def _generate_prefix_filter_pairs(
    sets: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Generate all cross-component candidate pairs of `sets` using prefix filtering (Xiao et al., 2008).

    Only shingles that occur in multiple components can link them. With shingles sorted from rare to frequent, two
    similar sets must both have enough `remaining` shingles, counting from their first common one, to meet the threshold.
    """
    postings = sets.select(
        "node",
        "component",
        F.size("shingles").alias("size"),
        F.xxhash64("shingles").alias("version"),
        "shingles",
    ).select(
        "node", "component", "size", "version", F.explode("shingles").alias("bucket")
    )
    shared_shingles = (
        postings.groupBy("bucket")
        .agg(
            F.count("*").alias("frequency"),
            (F.min("component") < F.max("component")).alias("is_shared"),
        )
        .where("is_shared")
        .drop("is_shared")
    )
    frequency_window = Window.partitionBy("node", "version").orderBy(
        F.desc("frequency"), "bucket"
    )
    prefixes = (
        attach(postings, shared_shingles, "bucket", spread_by=["node"])
        .select(
            "bucket",
            "node",
            "component",
            "size",
            F.row_number().over(frequency_window).alias("remaining"),
        )
        .where(
            settings.is_enough(F.col("remaining"), F.col("size"), F.col("remaining"))
        )
    )
    is_candidate = settings.is_enough(
        F.least("a.remaining", "b.remaining"), F.col("a.size"), F.col("b.size")
    )
    return generate_cross_component_pairs(checkpoint_rows(prefixes), is_candidate)


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link documents with identical shingle sets to the one with the smallest id."""
    id_ranges = sketches.groupBy("digest").agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    duplicates = id_ranges.where(F.col("other") < F.col("last")).drop("last")
    return attach(
        sketches.select("digest", "node"), duplicates, "digest", spread_by=["node"]
    ).select("node", "other")


def find_near_duplicate_groups(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Group documents by `text` similarity, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the document's connected component, and the document with that id is kept.
    Other input columns are ignored. Rows with a null id, null text or no words produce no links and are kept. Rows
    that share an id are treated as one document, linked by any of their texts. Empty input returns no rows.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("node"), F.col("text").cast("binary")
    )
    sketches = _compute_sketches(texts, settings)
    valid_sketches = sketches.where(
        F.col("node").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_sets = valid_sketches.groupBy("digest").agg(
        F.min("node").alias("node"),
        F.first("roots").alias("roots"),
        F.first("paths").alias("paths"),
    )
    neighbours, hot_members = search_forest(distinct_sets, settings.forest)
    candidates = checkpoint_rows(
        neighbours.unionByName(generate_hub_pairs(hot_members, "depth")).distinct()
    )
    sets = _compute_shingle_sets(texts, candidates, settings.n_words)
    initial_components = connected_components(_verify_pairs(candidates, sets, settings))

    unresolved = (
        filter_multi_component_buckets(with_components(hot_members, initial_components))
        .select("node", "component")
        .distinct()
    )
    missing_links = _verify_pairs(
        _generate_prefix_filter_pairs(
            sets.join(checkpoint_and_maybe_broadcast(unresolved), "node"), settings
        ),
        sets,
        settings,
    )
    components = connected_components(
        initial_components.union(missing_links).union(
            _link_exact_duplicates(valid_sketches)
        )
    )
    return with_components(sketches.select("node", "n_shingles"), components).select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("node").eqNullSafe(F.col("component")).alias("kept"),
    )


def remove_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Return the rows that `find_near_duplicate_groups` marks as `kept`, with all their original columns."""
    duplicates = checkpoint_and_maybe_broadcast(
        find_near_duplicate_groups(docs, settings)
        .where(~F.col("kept"))
        .select("doc_id")
    )
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")
