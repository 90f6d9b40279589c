"""Compare large clusters of similar texts without materialising every candidate pair.

A cluster (the `family` column) is the set of nodes assigned to one hub, linked to it or not. Any other node is a
singleton cluster. Near-duplicates just below the link threshold and texts that share a passage are all mutual
candidates, so only cluster pairs are listed. Their members are compared in a join condition that emits only links.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.llm.buckets import replicate_across_tiles
from driftgauge.llm.joins import attach
from driftgauge.storage.workspace import checkpoint_rows

_CHUNK_SIZE = 64


def piece() -> Column:
    """Return a hash-based chunk id for a `node` in a cluster of `n_members`. Each chunk fits in a single row."""
    return F.pmod(F.xxhash64("node"), F.ceil(F.col("n_members") / _CHUNK_SIZE)).alias(
        "piece"
    )


def _assign_target_clusters(
    members: DataFrame, candidate_pairs: DataFrame
) -> DataFrame:
    """Pair each `node` with every target cluster (`host`) it must be compared with, and that cluster's `n_members`.

    In each pair, the smaller cluster probes the larger. A node not linked to its hub also probes its own cluster.
    """
    sizes = (
        members.where(F.col("n_members") > 1).select("family", "n_members").distinct()
    )
    endpoints = []
    for endpoint, other_endpoint in (("node", "other"), ("other", "node")):
        candidate_pairs = attach(
            candidate_pairs,
            sizes.toDF(endpoint, f"n_{endpoint}"),
            endpoint,
            spread_by=[other_endpoint],
            how="left",
        )
        endpoints.append(
            F.struct(
                F.coalesce(f"n_{endpoint}", F.lit(1)).alias("size"),
                F.col(endpoint).alias("family"),
            )
        )
    probe = F.least(*endpoints)
    target = F.greatest(*endpoints)
    directed_pairs = candidate_pairs.select(
        probe["family"], target["family"], target["size"]
    ).toDF("family", "host", "n_members")
    probes = attach(
        members.select("node", "family"),
        directed_pairs.distinct(),
        "family",
        spread_by=["node"],
    )
    unlinked = members.where(F.col("component") != F.col("family")).select(
        "node", "family", "n_members"
    )
    return checkpoint_rows(probes.select("node", "host", "n_members").union(unlinked))


def find_cluster_links(
    members: DataFrame,
    candidate_pairs: DataFrame,
    is_link: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return linked component pairs (`node`, `other`) within a cluster or between two candidate clusters.

    Args:
        members: Materialised DataFrame of `node`, `family`, `n_members` (cluster size), `content` and `component`.
            `component` is the cluster id for a hub and the nodes linked to it, and the node id otherwise.
        candidate_pairs: Materialised DataFrame of cluster pairs, as `node` and `other`.
        is_link: Predicate on two contents. A node's scan of a component chunk stops at the first match.
    """
    assignments = _assign_target_clusters(members, candidate_pairs)
    probe_counts = assignments.groupBy("host").agg(F.count("*").alias("n_guests"))
    probes = attach(assignments, probe_counts, "host", spread_by=["node"]).join(
        members.drop("n_members").hint("merge"), "node"
    )
    targets = attach(
        members.withColumnRenamed("family", "host"),
        probe_counts,
        "host",
        spread_by=["node"],
    )
    target_chunks = targets.groupBy(
        "host", "component", piece(), "n_members", "n_guests"
    ).agg(F.collect_list("content").alias("contents"))
    a = replicate_across_tiles(
        probes, _CHUNK_SIZE, F.xxhash64("node"), "guests", "members"
    ).alias("a")
    b = (
        replicate_across_tiles(
            target_chunks, _CHUNK_SIZE, F.col("piece"), "members", "guests"
        )
        .hint("merge")
        .alias("b")
    )
    same_tile = [
        F.col(f"a.{name}") == F.col(f"b.{name}")
        for name in ("host", "guests_tile", "members_tile")
    ]
    src = F.col("a.component")
    dst = F.col("b.component")
    target_cluster = F.col("a.host")
    should_compare = (src != dst) & (
        (F.col("a.family") != target_cluster) | (dst == target_cluster) | (dst < src)
    )
    has_link = F.when(
        should_compare,
        F.exists("b.contents", lambda content: is_link(F.col("a.content"), content)),
    )
    return (
        a.join(b, [*same_tile, has_link])
        .select(src.alias("node"), dst.alias("other"))
        .distinct()
    )
