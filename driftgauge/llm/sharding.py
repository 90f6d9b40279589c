"""Size-balanced sharding with a k-d tree over metadata, using only DataFrame functions.

Each leaf is a shard. Rows with similar metadata are colocated, so range queries can skip most shards.
The tree is built one level at a time. Each node is split at the byte-weighted median of its widest
dimension. A node with an odd number of shards is split in proportion to its children's shard counts.

Medians are found without sorting or shuffling the input rows. A row's *position* in its node is a
three-digit radix key: its coordinate on the split axis, a hash of its group and a hash of its id. A
histogram of the first digit locates the bucket containing the median, and that bucket is refined by the
next digit only if it is too large to assign to one side. Any number of rows can therefore tie on every
dimension.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from driftgauge.functions.arrays import array_literal, evaluate_once
from driftgauge.llm.joins import checkpoint_and_maybe_broadcast
from driftgauge.storage.workspace import stage_to_parquet

_DIGIT_BITS = 16
_N_CELLS = 1 << _DIGIT_BITS
_N_DIGITS = 3


@dataclass
class _SplitNode:
    """A tree node covering shards `[first, end)`, with the state of its split point search.

    Rows with a position of at least `cut` go to the right child. While `is_open`, the median is in the bucket
    starting at `cut`. `bytes_left` is the total size of the rows left of the split, including earlier nodes.
    """

    first: int
    end: int
    bytes_before: int
    axis: int = 0
    low: float = 0.0
    high: float = 0.0
    cut: int = 0
    bytes_left: int = 0
    is_open: bool = False

    @property
    def middle(self) -> int:
        return (self.first + self.end) // 2


def _lookup_by_node(
    nodes: Sequence[_SplitNode], data_type: str, values: Sequence
) -> Column:
    """Look up the value for each row's node, keyed by the node's first `shard`. Rows already in a leaf get null."""
    lookup = [None] * (nodes[-1].first + 1)
    for node, value in zip(nodes, values):
        lookup[node.first] = value
    return F.get(array_literal(lookup, data_type), "shard")


def _split_position(nodes: Sequence[_SplitNode]) -> Column:
    low = _lookup_by_node(nodes, "double", [node.low for node in nodes])
    width = _lookup_by_node(
        nodes, "double", [node.high - node.low or 1.0 for node in nodes]
    )
    coordinate = F.get(
        "point", _lookup_by_node(nodes, "int", [node.axis for node in nodes])
    )
    bucket = F.floor((coordinate - low) / width * (_N_CELLS - 1))
    return F.shiftleft(bucket, 2 * _DIGIT_BITS) + F.col("tiebreak")


def _route_to_children(points_df: DataFrame, nodes: Sequence[_SplitNode]) -> DataFrame:
    goes_right = _split_position(nodes) >= _lookup_by_node(
        nodes, "long", [node.cut for node in nodes]
    )
    right_child = _lookup_by_node(nodes, "int", [node.middle for node in nodes])
    return points_df.withColumn(
        "shard",
        evaluate_once(F.when(goes_right, right_child).otherwise(F.col("shard"))),
    )


def _choose_split_axes(
    points_df: DataFrame, nodes: Sequence[_SplitNode], n_dimensions: int
) -> None:
    """Set each node's split axis to the dimension with the widest range relative to the whole table."""
    ranges = [
        F.array(F.min(F.col("point")[axis]), F.max(F.col("point")[axis]))
        for axis in range(n_dimensions)
    ]
    bounds_by_shard = dict(points_df.groupBy("shard").agg(F.array(*ranges)).collect())
    for node in nodes:
        node.bytes_left = node.bytes_before
        if bounds := bounds_by_shard.get(node.first):
            widths = [high - low for low, high in bounds]
            node.axis = widths.index(max(widths))
            node.low, node.high = bounds[node.axis]
            node.is_open = True


def _find_split_points(
    points_df: DataFrame,
    nodes: Sequence[_SplitNode],
    shard_bytes: float,
    tolerance: float,
) -> None:
    """Refine each node's split point one digit at a time.

    Byte targets are measured from the first shard, so errors do not accumulate.
    """
    nodes_by_first_shard = {node.first: node for node in nodes}
    for shift in range((_N_DIGITS - 1) * _DIGIT_BITS, -1, -_DIGIT_BITS):
        if not any(node.is_open for node in nodes):
            return
        bucket_start = _lookup_by_node(
            nodes, "long", [node.cut if node.is_open else None for node in nodes]
        )
        target_offset = _lookup_by_node(
            nodes,
            "double",
            [max(0, node.middle * shard_bytes - node.bytes_left) for node in nodes],
        )
        histogram_df = (
            points_df.select(
                "shard",
                "size",
                F.shiftright(_split_position(nodes) - bucket_start, shift).alias(
                    "digit"
                ),
            )
            .where(F.col("digit").between(0, _N_CELLS - 1))
            .groupBy("shard", "digit")
            .agg(F.sum("size").alias("size"))
            .withColumn(
                "before",
                F.sum("size").over(Window.partitionBy("shard").orderBy("digit"))
                - F.col("size"),
            )
        )
        candidates = histogram_df.where(F.col("before") <= target_offset).groupBy(
            "shard"
        )
        for first_shard, (digit, bytes_before, bucket_bytes) in candidates.agg(
            F.max(F.struct("digit", "before", "size"))
        ).collect():
            node = nodes_by_first_shard[first_shard]
            node.cut += digit << shift
            node.bytes_left += bytes_before
            bytes_needed = node.middle * shard_bytes - node.bytes_left
            node.is_open = (
                shift > 0
                and min(bytes_needed, bucket_bytes - bytes_needed)
                > tolerance * shard_bytes
            )
            if not node.is_open and bytes_needed > bucket_bytes / 2:
                node.cut += 1 << shift
                node.bytes_left += bucket_bytes


def _build_kd_tree(
    points_df: DataFrame,
    n_dimensions: int,
    n_shards: int,
    shard_bytes: float,
    tolerance: float,
) -> list[list[_SplitNode]]:
    """Build the tree and return its internal nodes by level. Each collect fetches at most one row per node."""
    levels, nodes = [], [_SplitNode(0, n_shards, 0)]
    while nodes := [node for node in nodes if node.end - node.first > 1]:
        _choose_split_axes(points_df, nodes, n_dimensions)
        _find_split_points(points_df, nodes, shard_bytes, tolerance)
        levels.append(nodes)
        points_df = _route_to_children(points_df, nodes)
        nodes = [
            child
            for node in nodes
            for child in (
                _SplitNode(node.first, node.middle, node.bytes_before),
                _SplitNode(node.middle, node.end, node.bytes_left),
            )
        ]
    return levels


def _to_coordinate(df: DataFrame, dimension: Column) -> Column:
    if isinstance(df.select(dimension).schema[0].dataType, NumericType):
        value = dimension.cast("double")
        return F.when(F.abs(value) < math.inf, value)
    return F.xxhash64(dimension).cast("double")


def _min_max_scale(
    points_df: DataFrame, ranges: Sequence[Sequence[float | None]]
) -> DataFrame:
    """Scale coordinates to [0, 1] so that widths are comparable across dimensions. Nulls become 0."""
    scaled = [
        F.try_divide(F.col("point")[axis] - low, F.lit(high) - low)
        for axis, (low, high) in enumerate(ranges)
    ]
    return points_df.withColumn(
        "point",
        evaluate_once(F.array(*(F.coalesce(value, F.lit(0.0)) for value in scaled))),
    )


def _with_slots(df: DataFrame, points_df: DataFrame, n_shards: int) -> DataFrame:
    """Number the rows of each shard in id hash order, distributing the work across tasks by hash range."""
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hash_range = F.shiftright(
        "id_hash", 64 - math.ceil(64 * n_partitions / n_shards).bit_length()
    )
    counts_df = points_df.groupBy("shard", hash_range.alias("stretch")).count()
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy("stretch")
    ) - F.col("count")
    offsets_df = checkpoint_and_maybe_broadcast(
        counts_df.select("shard", "stretch", rows_before.alias("rows_before"))
    )
    rank = F.row_number().over(
        Window.partitionBy("shard", "stretch").orderBy("id_hash", "tiebreak")
    )
    ranked_df = df.withColumn("stretch", hash_range).withColumn("rank", rank)
    return ranked_df.join(offsets_df, ["shard", "stretch"]).withColumn(
        "slot", F.col("rows_before") + F.col("rank") - 1
    )


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[Column],
    size: Column,
    row_id: Column,
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
    group: Column | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add or replace the `shard` and `slot` columns, where `slot` is a row's zero-based index in its shard.

    Nodes are split until they hold at most roughly `target_bytes`, or `1 / n_shards` of the total bytes. Each
    split deviates from its target by at most `tolerance` times the shard size, or by half a row. Rows with equal
    dimensions and `group` are colocated unless that would exceed this bound. Results do not depend on input
    order or partitioning.

    Non-numeric dimensions are hashed. Null or non-finite numbers are treated as the dimension's minimum, and null
    sizes as 0. Duplicate rows share a shard but get distinct slots, and null is a valid id. Some shards stay
    empty if there are too few rows, and empty input returns no rows.
    """
    if (
        (target_bytes is None) == (n_shards is None)
        or (target_bytes or n_shards or 0) < 1
        or not dimensions
    ):
        raise ValueError(
            "give at least one dimension, and either a positive target_bytes or n_shards"
        )
    group_digit = F.pmod(
        F.xxhash64(row_id if group is None else group, F.lit("group")), _N_CELLS
    )
    passthrough_cols = {
        f"input_{i}": name for i, name in enumerate(df.drop("shard", "slot").columns)
    }
    enriched_df = df.select(
        *(df[f"`{name}`"].alias(alias) for alias, name in passthrough_cols.items()),
        F.array(*(_to_coordinate(df, dimension) for dimension in dimensions)).alias(
            "point"
        ),
        F.coalesce(size.cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(row_id).alias("id_hash"),
        (group_digit * _N_CELLS + F.pmod(F.xxhash64(row_id), _N_CELLS)).alias(
            "tiebreak"
        ),
        F.lit(0).alias("shard"),
    )
    points_df = stage_to_parquet(enriched_df.drop(*passthrough_cols), "shard-points")
    ranges = [
        F.array(F.min(F.col("point")[axis]), F.max(F.col("point")[axis]))
        for axis in range(len(dimensions))
    ]
    total_bytes, *ranges = points_df.agg(
        F.coalesce(F.sum("size"), F.lit(0)), *ranges
    ).first()
    points_df = _min_max_scale(points_df, ranges)
    enriched_df = _min_max_scale(enriched_df, ranges)

    n_shards = n_shards or max(1, math.ceil(total_bytes / target_bytes))
    for nodes in _build_kd_tree(
        points_df, len(dimensions), n_shards, total_bytes / n_shards, tolerance
    ):
        points_df = _route_to_children(points_df, nodes)
        enriched_df = _route_to_children(enriched_df, nodes)
    sharded_df = _with_slots(enriched_df, points_df, n_shards)
    return sharded_df.select(
        *(F.col(alias).alias(name) for alias, name in passthrough_cols.items()),
        "shard",
        "slot",
    )
