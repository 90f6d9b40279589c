"""Holdout splitting and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.storage.workspace import stage_to_parquet


def is_held_out() -> Column:
    """Return whether `doc_id` is in the deterministic 25% holdout set used for evaluation. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def select_training_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Select `doc_id` and `label_column` (as `label`), excluding the holdout set."""
    return labels.where(~is_held_out()).select(
        "doc_id", F.col(label_column).alias("label")
    )


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return a materialised sample of `key`, `text` and `label` for at most `max_rows` labelled ids.

    Ids are sampled by hash, so the result does not depend on row order or partitioning. Null ids and
    labels other than 0 and 1 are dropped. Texts are deduplicated, keeping the maximum label, so that a
    heavily duplicated text cannot dominate. Null text is treated as empty, and `key` is the hash of the text.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("label").cast("int").isin(0, 1)
    )
    matched_labels = valid_labels.select("doc_id", F.col("label").cast("int")).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(
        max_rows
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(F.max("label").alias("label"))
    return stage_to_parquet(
        deduplicated.select(F.xxhash64("text").alias("key"), "text", "label"),
        "labelled-sample",
    )
