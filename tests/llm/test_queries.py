"""Tests for the corpus queries on the sample tables."""

import zlib

import duckdb
import pandas as pd
import pytest

from driftgauge.llm import queries, sql
from tests.comparison import assert_same_rows


@pytest.fixture
def run(spark, medium_tables):
    return lambda query: query(spark, medium_tables).toArrow().to_pandas()


@pytest.fixture
def read(medium_tables):
    return lambda name: pd.read_parquet(f"{medium_tables}/{name}.parquet")


@pytest.mark.parametrize(
    "query", [queries.warc_round_trip, queries.threshold_top_k, queries.near_duplicates]
)
def test_query_matches_reference_sql(spark, medium_tables, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{medium_tables}/{name}.parquet").create_view(name)
        assert_same_rows(
            query(spark, medium_tables),
            connection.sql(sql.get_query_sql(query.__name__)).to_arrow_table(),
        )


def test_shards_are_balanced(run, read):
    result_pdf = run(queries.kd_tree_shards).merge(
        read("documents"), how="outer", validate="1:1"
    )
    assert result_pdf["size"].tolist() == [
        len(text.encode()) + 8 for text in result_pdf["text"]
    ]
    assert result_pdf["text_crc32"].tolist() == [
        zlib.crc32(text.encode()) for text in result_pdf["text"]
    ]
    sizes = result_pdf.groupby("shard")["size"].sum()
    assert (
        sizes.index.tolist() == list(range(24))
        and (sizes - sizes.mean()).abs().max() <= result_pdf["size"].max()
    )


def test_packing_has_little_padding(run, read):
    pieces_pdf = run(queries.harmonic_packing)
    per_document = pieces_pdf.groupby(["doc_id", "doc_tokens"], as_index=False)[
        "length"
    ].sum()
    assert len(per_document) == len(read("documents")) and per_document[
        "length"
    ].equals(per_document["doc_tokens"])
    assert (
        pieces_pdf["length"].sum() > 0.995 * 1024 * pieces_pdf["sequence_id"].nunique()
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_error_is_under_half_of_majority_class_baseline(
    run, read, query, label
):
    held_out_pdf = run(query).merge(read("labels")).query("held_out")
    assert (
        held_out_pdf["predicted"] != held_out_pdf[label]
    ).sum() < 0.5 * held_out_pdf[label].value_counts().min()


def test_flags_documents_containing_benchmark_items(run, read):
    result_pdf = run(queries.benchmark_leaks).merge(read("documents"))
    items_pdf = read("benchmark")
    expected = [
        [item.item_id for item in items_pdf.itertuples() if item.text in text]
        for text in result_pdf["text"]
    ]
    assert (
        result_pdf["item_ids"].map(list).tolist() == expected
        and result_pdf["contaminated"].any()
    )


def test_every_page_gets_a_verdict(run, read):
    result_pdf = run(queries.url_verdicts)
    assert sorted(result_pdf["page_id"]) == sorted(read("pages")["page_id"]) and set(
        result_pdf["verdict"]
    ) == {"allow", "block"}
