"""Candidate pair generation within buckets, preserving connectivity without an all-pairs comparison.

A bucket of near-duplicates can hold an arbitrarily large fraction of the corpus. Pairing each member with
the bucket's hub connects most of it in linear time. Edges within a component are redundant, so only the
members left outside that component then need to be compared with the rest.

Both steps expect a materialised DataFrame with `bucket` and `node` columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.llm.joins import attach, checkpoint_and_maybe_broadcast, salted_join
from driftgauge.storage.workspace import checkpoint_rows

_TILE_SIDE = 512
# Per-axis limit. Beyond about a thousand tasks, more tiles would only increase row replication.
_MAX_TILES = 32


def generate_hub_pairs(members: DataFrame, centrality_column: str) -> DataFrame:
    """Pair each `node` with each of its buckets' hubs (`other`), the member with the highest total centrality."""
    totals = members.groupBy("node").agg(F.sum(centrality_column).alias("total"))
    scored = members.select("bucket", "node").join(totals, "node")
    hubs = scored.groupBy("bucket").agg(
        F.max(F.struct("total", "node"))["node"].alias("other")
    )
    pairs = attach(members, hubs, "bucket", spread_by=["node"])
    return pairs.where(F.col("node") != F.col("other")).select("node", "other")


def join_pair_contents(
    pairs: DataFrame, contents: DataFrame, name: str, other_name: str
) -> DataFrame:
    """Join a (node, content) table onto both `node` and `other`. Key skew is handled only for `other`."""
    pairs = checkpoint_rows(pairs)
    with_content = pairs.join(contents.toDF("node", name).hint("merge"), "node")
    return salted_join(
        with_content,
        contents.toDF("other", other_name),
        "other",
        spread_by=["node"],
        keys_from=pairs,
    )


def with_components(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's `component`, from the result of `connected_components`."""
    joined = members.join(checkpoint_and_maybe_broadcast(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple components.

    Adds `main` (the bucket's largest component), `n_members` (the bucket size) and `n_outside` (members not in `main`).
    """
    component_sizes = members.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("main"),
        F.sum("count").alias("n_members"),
        (F.sum("count") - F.max("count")).alias("n_outside"),
    )
    return attach(
        members,
        bucket_stats.where(F.col("n_outside") > 0),
        "bucket",
        spread_by=["node"],
    )


def replicate_across_tiles(
    df: DataFrame, tile_size: int, tile_key: Column, axis: str, other_axis: str
) -> DataFrame:
    """Partition rows by `tile_key` along one `axis` of a tile grid and replicate them along `other_axis`.

    Axis lengths are read from the `n_<axis>` columns, and tile indices are added as `<axis>_tile`.
    """
    n_tiles, n_replicas = (
        F.least(F.ceil(F.col(f"n_{name}") / tile_size), F.lit(_MAX_TILES))
        for name in (axis, other_axis)
    )
    tiled = df.withColumn(f"{axis}_tile", F.pmod(tile_key, n_tiles))
    return tiled.withColumn(
        f"{other_axis}_tile", F.explode(F.sequence(F.lit(0), n_replicas - 1))
    )


def generate_cross_component_pairs(members: DataFrame, may_link: Column) -> DataFrame:
    """Return distinct (`node`, `other`) pairs that share a bucket, differ in component and satisfy `may_link`.

    `may_link` refers to the two members' columns as `a.<column>` and `b.<column>`, and is evaluated as part of
    the join condition. Large buckets are split into tiles to spread the work across tasks.
    """
    candidates = checkpoint_rows(filter_multi_component_buckets(members))
    tile_key = F.xxhash64("node")
    outside_main = replicate_across_tiles(
        candidates.where(F.col("component") != F.col("main")),
        _TILE_SIDE,
        tile_key,
        "outside",
        "members",
    )
    all_members = replicate_across_tiles(
        candidates, _TILE_SIDE, tile_key, "members", "outside"
    )
    same_tile = [
        F.col(f"a.{name}") == F.col(f"b.{name}")
        for name in ("bucket", "outside_tile", "members_tile")
    ]
    is_canonical_pair = (F.col("b.component") == F.col("a.main")) | (
        F.col("b.component") < F.col("a.component")
    )
    pairs = outside_main.alias("a").join(
        all_members.hint("merge").alias("b"), [*same_tile, is_canonical_pair, may_link]
    )
    return pairs.select("a.node", F.col("b.node").alias("other")).distinct()


def find_large_buckets(members: DataFrame) -> DataFrame:
    """Return each `bucket` with more components than fit in one tile, checkpointed and broadcast if small."""
    sizes = members.groupBy("bucket").agg(F.count_distinct("component").alias("size"))
    return checkpoint_and_maybe_broadcast(
        sizes.where(F.col("size") > _TILE_SIDE).select("bucket")
    )


def generate_small_bucket_pairs(members: DataFrame, may_link: Column) -> DataFrame:
    """Like `generate_cross_component_pairs` for singleton components. Shuffles members once, with no checkpoint."""
    is_candidate = F.when(F.col("a.node") < F.col("b.node"), may_link)
    same_bucket = F.col("a.bucket") == F.col("b.bucket")
    joined = members.alias("a").join(
        members.hint("merge").alias("b"), [same_bucket, is_candidate]
    )
    return joined.select("a.node", F.col("b.node").alias("other")).distinct()
