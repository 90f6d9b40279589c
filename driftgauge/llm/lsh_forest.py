"""An LSH forest (Bawa, Condie and Ganesan, 2005) implemented by sorting MinHash signatures.

Each tree assigns a set a *label* of MinHash values. Sorting by label orders the sets like the leaves of a prefix
tree, and the longer the common prefix of two sets, the more likely they are to be similar. The leading values of a
label are hashed into a single number, the *root*; the next four are packed into the bytes of its *path*.

A set's *region* is the largest subtree that contains it and has at most `leaf_size` sets. The depth is therefore
adaptive: it stays at the root where signatures are sparse and increases where they are dense.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgauge.llm.words import mix64
from driftgauge.storage.workspace import stage_to_parquet

_PATH_LEVELS = 4
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LshForest:
    """LSH forest parameters.

    Two sets with Jaccard similarity s share no root with probability `(1 - s ** root_depth) ** n_trees`. With the
    defaults, that is 5e-6 at s = 0.75 and 5e-8 at s = 0.8.
    """

    n_trees: int = 32
    root_depth: int = 4
    leaf_size: int = 4

    def __post_init__(self):
        if not 1 <= self.n_trees <= 256 or self.root_depth < 1 or self.leaf_size < 2:
            raise ValueError(
                "a forest needs 1 to 256 trees, a root_depth of 1 or more and a leaf_size of 2 or more"
            )

    def labels(self, sets: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Compute the roots and paths of each set of hashes, one column per tree. A root's top byte is its tree index."""
        depth = self.root_depth + _PATH_LEVELS
        # The elements are already well-mixed hashes, so multiplying by an odd number is a good enough permutation.
        multipliers = (
            mix64(np.arange(1, self.n_trees * depth + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        signatures = np.full(
            (len(sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, hashes in zip(signatures, sets):
            elements = hashes.astype(np.uint32)[:, None] | 1
            for start in range(0, len(elements), _SHINGLE_BATCH_SIZE):
                np.minimum(
                    signature,
                    (elements[start : start + _SHINGLE_BATCH_SIZE] * multipliers).min(
                        axis=0
                    ),
                    out=signature,
                )

        levels = (
            signatures.reshape(len(sets), depth, self.n_trees)
            .swapaxes(0, 1)
            .astype(np.uint64)
        )
        roots = paths = np.zeros_like(levels[0])
        for values in levels[: self.root_depth]:
            roots = mix64(roots + values)
        for values in levels[self.root_depth :]:
            paths = (paths << 8) | (mix64(values) >> 56)
        roots = (np.arange(self.n_trees, dtype=np.uint64) << 56) | (roots >> 8)
        return roots.astype(np.int64), paths.astype(np.int32)

    def neighbours(
        self, roots: np.ndarray, paths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given sorted labels, return both row indices of each candidate pair and each row's region depth below the root.

        Candidates are rows in the same region, and adjacent rows on the boundary between two regions of the same root.
        """

        def common_prefix_lengths(offset: int) -> np.ndarray:
            """Return the common path prefix length of rows `offset` apart, or -1 where their roots differ."""
            differences = (paths[offset:] ^ paths[:-offset]).view(np.uint32)
            prefix_lengths = sum(
                (differences >> 8 * level) == 0 for level in range(_PATH_LEVELS)
            )
            return np.where(roots[offset:] == roots[:-offset], prefix_lengths, -1)

        overflow_depths = np.full(len(roots) + self.leaf_size, -1)
        overflow_depths[self.leaf_size : len(roots)] = common_prefix_lengths(
            self.leaf_size
        )
        depths = (
            sliding_window_view(overflow_depths, self.leaf_size + 1).max(axis=1) + 1
        )
        left_by_offset = {
            offset: np.flatnonzero(
                common_prefix_lengths(offset) >= (depths[offset:] if offset > 1 else 0)
            )
            for offset in range(1, self.leaf_size)
        }
        right_indices = [indices + offset for offset, indices in left_by_offset.items()]
        return (
            np.concatenate(list(left_by_offset.values())),
            np.concatenate(right_indices),
            depths,
        )


def search_forest(
    labelled: DataFrame, forest: LshForest
) -> tuple[DataFrame, DataFrame]:
    """Sort the `roots` and `paths` of every `node`, and return candidate pairs and the members of split roots.

    Pairs have columns `node` and `other`. A root is *split* if it spans multiple regions or lies on a partition or
    batch boundary, so some of its pairs may not be candidates. Its members have columns `bucket`, `node` and `depth`.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots, paths, nodes = (column.to_numpy() for column in batch.columns)
            left_idx, right_idx, depths = forest.neighbours(roots, paths)
            endpoints = np.sort([nodes[left_idx], nodes[right_idx]], axis=0)
            nulls = pa.nulls(len(left_idx), pa.int64())
            yield pa.record_batch(
                {
                    "node": endpoints[1],
                    "other": endpoints[0],
                    "bucket": nulls,
                    "depth": nulls,
                }
            )
            rows = np.flatnonzero(
                (depths > 0) | (roots == roots[0]) | (roots == roots[-1])
            )
            nulls = pa.nulls(len(rows), pa.int64())
            yield pa.record_batch(
                {
                    "node": nodes[rows],
                    "other": nulls,
                    "bucket": roots[rows],
                    "depth": depths[rows],
                }
            )

    leaves = labelled.select(F.inline(F.arrays_zip("roots", "paths")), "node")
    ordered = leaves.repartitionByRange(*leaves.columns).sortWithinPartitions(
        *leaves.columns
    )
    results = stage_to_parquet(
        ordered.mapInArrow(
            scan_batches, "node long, other long, bucket long, depth long"
        ),
        "forest",
    )
    pairs = results.where(F.col("other").isNotNull()).select("node", "other")
    return pairs, results.where(F.col("bucket").isNotNull()).select(
        "bucket", "node", "depth"
    )
