"""Queries that run each operator with its production settings on a directory of corpus tables.

Every query takes `(spark, data_dir)`, reads its input tables in full and returns a DataFrame.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgauge.llm.decontamination import find_leaked_items
from driftgauge.llm.host_reputation import is_junk_page, classify_urls
from driftgauge.llm.joins import attach, checkpoint_and_maybe_broadcast
from driftgauge.llm.labelled import is_held_out, select_training_labels
from driftgauge.llm.line_dedup import remove_duplicate_lines
from driftgauge.llm.near_dedup import find_near_duplicate_groups
from driftgauge.llm.packing import pack_documents
from driftgauge.llm.quality import fit_quality_model
from driftgauge.llm.sharding import assign_shards
from driftgauge.llm.tables import read_table
from driftgauge.llm.top_k import quantise, top_k
from driftgauge.llm.toxicity import fit_toxicity_model
from driftgauge.llm.urls import UrlRule
from driftgauge.llm.warc import read_archives, write_archives
from driftgauge.storage.workspace import scratch_path, stage_to_parquet

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
END_OF_DOCUMENT_ID = 0
N_SHARDS = 24

# Allow and block rules that take precedence over host reputation.
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def get_tokenizer_path() -> str:
    """Return the path to the 50,000-token byte-level BPE tokenizer in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `pages` to WARC and read them back, returning each page's record type, payload size and SHA-1.

    Revisit records take their payload from the response they reference.
    """
    archive_dir = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    summary_df = read_archives(spark, archive_dir).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
    records_df = stage_to_parquet(summary_df, "archived-records")
    responses_df = records_df.where(F.col("record_type") == "response")
    revisits_df = records_df.where(F.col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    payloads_df = responses_df.select(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    referenced_df = payloads_df.join(
        checkpoint_and_maybe_broadcast(revisits_df.select("refers_to").distinct()),
        "refers_to",
        "left_semi",
    ).distinct()
    return responses_df.unionByName(
        attach(
            revisits_df, referenced_df, "refers_to", spread_by=["page_id"], how="left"
        )
    )


def kd_tree_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition `documents` into 24 shards of equal byte size by length, line count and bytes per character.

    These dimensions depend only on the text, so exact duplicates share a shard unless there are too many to fit.
    Null is treated as empty text.
    """
    text = F.coalesce("text", F.lit(""))
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.length(text).alias("n_chars"),
        (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n")))).alias(
            "n_line_ends"
        ),
    )
    dimensions = [
        F.log1p("n_chars"),
        F.log1p("n_line_ends"),
        F.try_divide(F.col("size") - 8, "n_chars"),
    ]
    staged_df = stage_to_parquet(metadata_df, "document-metadata")
    sharded_df = assign_shards(
        staged_df,
        dimensions,
        F.col("size"),
        F.col("doc_id"),
        n_shards=N_SHARDS,
        group=F.col("text_crc32"),
    )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack `documents` into 1,024-token sequences, returning each piece's position and the CRC-32 of its token ids."""
    pieces_df = pack_documents(
        read_table(spark, data_dir, "documents"),
        get_tokenizer_path(),
        END_OF_DOCUMENT_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def _predict_with_threshold(
    docs_df: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the training split of `labels` and score all `documents`."""
    docs_df = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(
        docs_df, select_training_labels(read_table(spark, data_dir, "labels"), "toxic")
    )
    return _predict_with_threshold(
        docs_df, model.score(F.col("text")), TOXICITY_THRESHOLD
    )


def threshold_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five `embeddings` by inner product for every 50th id, quantising vectors to steps of 1/256."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise(F.col("embedding"), 256).alias("vector")
    )
    queries_df = vectors_df.where(F.col("vec_id") % 50 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return top_k(vectors_df, queries_df, k=5)


def fuzzy_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from `documents` that are exact or near duplicates of earlier lines in the corpus."""
    return remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each row of `pages` by `URL_RULES`, falling back to the reputation of its host and related hosts."""
    pages_df = read_table(spark, data_dir, "pages")
    return classify_urls(
        pages_df,
        pages_df.select("url", is_junk_page(F.col("html")).alias("is_bad")),
        URL_RULES,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model on the training split of `labels` and score all `documents`."""
    docs_df = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs_df,
        select_training_labels(read_table(spark, data_dir, "labels"), "quality"),
    )
    return _predict_with_threshold(
        docs_df, model.score(F.col("text")), QUALITY_THRESHOLD
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign `documents` to near-duplicate groups and flag the document to keep in each group."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag `documents` contaminated by `benchmark` items, with the matched item ids and minimum edit distance."""
    leaks = find_leaked_items(F.col("text"), read_table(spark, data_dir, "benchmark"))
    leaks_df = read_table(spark, data_dir, "documents").select(
        "doc_id", leaks.alias("leaks")
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.array_distinct("leaks.item_id").alias("item_ids"),
        F.array_min("leaks.distance").alias("edit_distance"),
    )
