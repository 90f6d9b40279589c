"""Corpus-wide removal of exact and near-duplicate lines, using only DataFrame functions.

A line is *normalised* to its lowercased runs of letters and digits, joined by single spaces. Two normalised lines
are *linked* if their SimHash fingerprints are within a small Hamming distance and they pass an edit distance check.
Only the first occurrence in each connected component is kept. Candidate pairs share a blocking key: either a
pigeonhole key of their fingerprints or a key from `line_keys`. Lines with few words also get a character bigram
fingerprint, and a match on either fingerprint is sufficient. Tiny lines are compared by edit distance alone.

Long lines are shuffled as hashes, and their text is re-read only for the few that appear in a candidate pair. Short
lines often share a key and a similar fingerprint by chance, so they carry their text inline. This lets the join
filter out false positives before they are written to disk. Lines clustered around the same hub are treated as a
single candidate; see `families`.

The full set of blocking keys is larger than the corpus, so keys are processed in multiple passes, and each pass's
shuffle files are cleaned up before the next begins.
"""

import math
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.functions.arrays import evaluate_once
from driftgauge.llm.buckets import (
    generate_hub_pairs,
    find_large_buckets,
    generate_cross_component_pairs,
    generate_small_bucket_pairs,
    join_pair_contents,
    with_components,
)
from driftgauge.llm.components import connected_components
from driftgauge.llm.edit_bounds import edit_distance_upper_bound, within_edit_distance
from driftgauge.llm.families import find_cluster_links, piece
from driftgauge.llm.joins import (
    attach,
    checkpoint_and_maybe_broadcast,
    apply_bloom_filter,
)
from driftgauge.llm.line_keys import (
    TINY_LINE_CHARS,
    character_ngrams,
    deletion_keys,
    sample_keys,
    with_sample_hashes,
)
from driftgauge.llm.simhash import (
    FINGERPRINT_COLUMNS,
    hamming_distance,
    pigeonhole_keys,
    hash_tokens,
    with_simhash,
)
from driftgauge.storage.settings import session_setting
from driftgauge.storage.workspace import checkpoint_rows, stage_to_parquet, staged

# Matches words separated by single spaces. Java regex scans one Unicode category much faster than a union of them.
_PHRASE_PATTERN = r"[\p{L}\p{N}\p{M}](?: \p{L}+|\p{L}+| ?[\p{N}\p{M}])*+"
_DOCUMENT_KEYS = ["owner", "version"]
_LINE_KEYS = [*_DOCUMENT_KEYS, "line_no"]
_NGRAM_FINGERPRINT_COLUMNS = ("gram_simhash_0", "gram_simhash_1")
_SIGNATURE_COLUMNS = [
    "length",
    *FINGERPRINT_COLUMNS,
    *_NGRAM_FINGERPRINT_COLUMNS,
    "brief_text",
]
# With fewer long words than this, one changed word is a large fraction of a line, so character n-grams are used too.
_SHORT_LINE_WORDS = 8
_MAX_INLINE_TEXT_BYTES = 160
# Hot buckets are detected on a 1-in-N sample of lines. This affects how lines are compared, never whether they are.
_BUCKET_SAMPLING_STRIDE = 4
_MIN_SAMPLED_MEMBERS = 3
# Up to this length, computing the exact edit distance of a likely non-match is cheaper than bounding it.
_DIRECT_DISTANCE_MAX_CHARS = 2_000
_LINES_PER_PASS = 150_000
_MAX_PASSES = 12
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# The JVM does not JIT-compile methods over 8,000 bytes, and the generated code for a line's keys exceeds that.
# This limit lets Spark split the code up instead.
_HUGE_METHOD_LIMIT_CONF = ("spark.sql.codegen.hugeMethodLimit", "8000")


@dataclass(frozen=True)
class LineDedupSettings:
    """Thresholds for linking two lines that share a blocking key.

    Attributes:
        max_differing_bits: Maximum Hamming distance between the 105-bit fingerprints. One changed word flips about
            ten bits and very rarely reaches the default limit.
        min_similarity_percent: Minimum edit similarity. The edit distance may be at most
            `100 - min_similarity_percent` percent of the longer line's length.
    """

    max_differing_bits: int = 28
    min_similarity_percent: int = 80


def normalise_line(line: Column) -> Column:
    """Lowercase a line and join its words with single spaces."""
    return F.concat_ws(
        " ", F.regexp_extract_all(F.lower(line), F.lit(_PHRASE_PATTERN), 0)
    )


def _document_key() -> list[Column]:
    """Build a composite key of id and text hash, to distinguish rows that share an id. Null ids sort last."""
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))
    return [doc_id.alias("owner"), F.xxhash64("text").alias("version")]


def _explode_lines(texts: DataFrame, *keep: str) -> DataFrame:
    return texts.select(
        *_DOCUMENT_KEYS,
        *keep,
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )


def _fingerprint_lines(lines: DataFrame) -> DataFrame:
    """Replace each `line` with the hash (`node`), `length`, fingerprint and sample hashes of its normalised text.

    Lines with no words are dropped. Lines with few words keep their text in `short_text`.
    """
    non_empty = lines.withColumn(
        "line", evaluate_once(normalise_line(F.col("line")))
    ).where(F.col("line") != "")
    hashed = with_simhash(non_empty.withColumn("words", F.split("line", " ")), "words")
    sampled = with_sample_hashes(
        hashed.withColumn("voters", hash_tokens("words")),
        F.col("voters"),
        "word_samples",
    )
    short_text = F.when(F.size("voters") < _SHORT_LINE_WORDS, F.col("line"))
    enriched = sampled.withColumns(
        {
            "node": F.xxhash64("line"),
            "length": F.length("line"),
            "short_text": short_text,
        }
    )
    return enriched.drop("line", "words", "voters")


def _get_first_occurrences(occurrences: DataFrame) -> DataFrame:
    """Return the first occurrence of each line. The aggregation shuffles only positions, as sample arrays are large."""
    repeated = (
        occurrences.groupBy("node")
        .agg(
            F.min(F.struct(*_LINE_KEYS)).alias("first"),
            F.count("*").alias("n_occurrences"),
        )
        .where(F.col("n_occurrences") > 1)
        .select(
            "node",
            *(F.col("first")[name].alias(f"first_{name}") for name in _LINE_KEYS),
        )
    )
    first_position = F.struct(
        *(F.coalesce(f"first_{name}", name).alias(name) for name in _LINE_KEYS)
    )
    joined = attach(occurrences, repeated, "node", spread_by=_LINE_KEYS, how="left")
    return joined.where(F.struct(*_LINE_KEYS) == first_position).select(
        *occurrences.columns
    )


def _with_character_keys(lines: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Add an n-gram fingerprint, `gram_samples`, `deletion_keys` and, if it fits, `brief_text` to short lines."""
    text = F.col("short_text")
    # An edit changes few bigrams, which keeps the fingerprint stable. Longer n-grams keep the samples selective.
    short_lines = lines.where(text.isNotNull()).withColumn(
        "grams", character_ngrams(text, 2)
    )
    ngram_hashes = F.array_distinct(
        F.transform(character_ngrams(text, 4), lambda ngram: F.xxhash64(ngram))
    )
    hashed = with_simhash(short_lines, "grams", _NGRAM_FINGERPRINT_COLUMNS).drop(
        "grams"
    )
    sampled = with_sample_hashes(hashed, ngram_hashes, "gram_samples").withColumns(
        {
            "deletion_keys": deletion_keys(text, settings.min_similarity_percent),
            "brief_text": F.when(F.octet_length(text) <= _MAX_INLINE_TEXT_BYTES, text),
        }
    )
    return sampled.unionByName(
        lines.where(text.isNull()), allowMissingColumns=True
    ).drop("short_text")


def _blocking_key_groups() -> list[list[Column]]:
    """Return a line's blocking keys grouped by type, excluding deletion keys. Missing keys evaluate to null."""
    return [pigeonhole_keys(), sample_keys("word_samples"), sample_keys("gram_samples")]


def _explode_bucket_keys(
    key_groups: list[list[Column]],
    lines: DataFrame,
    *keep: str | Column,
    number: int = 0,
    n_passes: int = 1,
) -> DataFrame:
    """Return one row per line and blocking key (`bucket`) in pass `number`. Each bucket belongs to a single pass."""
    fixed_keys = [key for group in key_groups for key in group[number::n_passes]]
    keys = F.concat(F.array(*fixed_keys), F.coalesce("deletion_keys", F.array()))
    is_in_pass = (F.col("key_no") < len(fixed_keys)) | (
        F.pmod("bucket", n_passes) == number
    )
    keyed = lines.select(*keep, F.posexplode(keys).alias("key_no", "bucket"))
    return keyed.where(F.col("bucket").isNotNull() & is_in_pass).drop("key_no")


def _find_hot_bucket_members(lines: DataFrame) -> DataFrame:
    """Return all members of buckets large enough to get a hub, with the sampled bucket size in `n_spotted`."""
    key_groups = _blocking_key_groups()
    sampled = _explode_bucket_keys(
        key_groups, lines.where(F.pmod("node", _BUCKET_SAMPLING_STRIDE) == 0)
    )
    counts = sampled.groupBy("bucket").agg(F.count("*").alias("n_spotted"))
    hot_buckets = checkpoint_rows(
        counts.where(F.col("n_spotted") >= _MIN_SAMPLED_MEMBERS)
    )
    return attach(
        apply_bloom_filter(
            _explode_bucket_keys(key_groups, lines, "node"), hot_buckets, "bucket"
        ),
        hot_buckets,
        "bucket",
        spread_by=["node"],
    )


def _get_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("node", "other")).alias("node"))


def _filter_by_nodes(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    return lines.join(
        checkpoint_and_maybe_broadcast(nodes.distinct()), "node", "left_semi"
    )


def _fetch_line_texts(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up each line in its source document and return its `node` and normalised `text`."""
    positions = lines.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_set("line_no").alias("wanted")
    )
    source_docs = texts.join(checkpoint_and_maybe_broadcast(positions), _DOCUMENT_KEYS)
    requested_lines = _explode_lines(source_docs, "wanted").where(
        F.array_contains("wanted", F.col("line_no"))
    )
    normalised = requested_lines.select(
        evaluate_once(normalise_line(F.col("line"))).alias("text")
    )
    return normalised.select(F.xxhash64("text").alias("node"), "text").dropDuplicates(
        ["node"]
    )


def _max_edit_distance(settings: LineDedupSettings, a: Column, b: Column) -> Column:
    max_length = F.greatest(a["length"], b["length"]).cast("long")
    return F.floor(max_length * (100 - settings.min_similarity_percent) / 100).cast(
        "int"
    )


def _is_candidate_pair(settings: LineDedupSettings, a: Column, b: Column) -> Column:
    """Prefilter a pair by its signatures. Tiny lines skip the Hamming check, as their fingerprints are unreliable."""
    max_edits = _max_edit_distance(settings, a, b)
    n_bits = F.least(
        hamming_distance(a, b), hamming_distance(a, b, _NGRAM_FINGERPRINT_COLUMNS)
    )
    passes_hamming = (n_bits <= settings.max_differing_bits) | (
        F.least(a["length"], b["length"]) <= TINY_LINE_CHARS
    )
    passes_filters = passes_hamming & (F.abs(a["length"] - b["length"]) <= max_edits)
    distance = F.call_function(
        "levenshtein", a["brief_text"], b["brief_text"], max_edits
    )
    return F.when(passes_filters, F.coalesce(distance, F.lit(0)) >= 0).otherwise(False)


def _is_near_duplicate(settings: LineDedupSettings, a: Column, b: Column) -> Column:
    """Run the full near-duplicate check on two `content` structs from `_with_comparison_columns`.

    Tiny lines skip the key overlap check because similar ones always share a deletion key.
    """
    max_edits = _max_edit_distance(settings, a, b)
    max_length = F.greatest(a["length"], b["length"])
    same_hub = a["family"] == b["family"]
    # Triangle inequality: the distance between two lines is at least the difference of their distances to one hub.
    lower_bound = F.greatest(
        a["hub_distance"] - b["hub_bound"], b["hub_distance"] - a["hub_bound"]
    )
    passes_levenshtein = (
        F.call_function("levenshtein", a["text"], b["text"], max_edits) >= 0
    )
    return (
        F.when(same_hub & (lower_bound > max_edits), False)
        .when(~_is_candidate_pair(settings, a, b), False)
        .when(
            (max_length > TINY_LINE_CHARS) & ~F.arrays_overlap(a["keys"], b["keys"]),
            False,
        )
        .when(same_hub & (max_length <= _DIRECT_DISTANCE_MAX_CHARS), passes_levenshtein)
        .otherwise(within_edit_distance(a["text"], b["text"], max_edits))
    )


def _assign_hubs(
    hot_members: DataFrame, lines: DataFrame, settings: LineDedupSettings
) -> DataFrame:
    """Assign each `node` that resembles a hub to the hub (`other`) it shares the most buckets with.

    Also returns the pair's maximum edit distance (`budget`) and whether it passes the prefilter (`may_link`).
    """
    # A near-duplicate shares many buckets with its hub. A single collision is usually chance, so defer it to its pass.
    collisions = (
        generate_hub_pairs(hot_members, "n_spotted")
        .groupBy("node", "other")
        .count()
        .where(F.col("count") > 1)
    )
    best = (
        collisions.groupBy("node")
        .agg(F.max(F.struct("count", "other")).alias("best"))
        .select("node", "best.*")
    )
    a, b = F.col("a"), F.col("b")
    pairs = join_pair_contents(
        best, lines.select("node", F.struct(*_SIGNATURE_COLUMNS)), "a", "b"
    ).withColumns(
        {
            "budget": _max_edit_distance(settings, a, b),
            "may_link": _is_candidate_pair(settings, a, b),
        }
    )
    shares_passage = (F.col("count") > 2) & a["brief_text"].isNull()
    return checkpoint_rows(
        pairs.where(F.col("may_link") | shares_passage).drop("a", "b", "count")
    ).distinct()


def _build_hub_clusters(
    assignments: DataFrame, lines: DataFrame, texts: DataFrame
) -> DataFrame:
    """Build `families` cluster member rows, without `content`, for the assigned lines and their hubs.

    `hub_bound` is an upper bound on a member's edit distance to its hub. `hub_distance` is exact where not null.
    """
    a = F.col("a")
    b = F.col("b")
    max_edits = F.col("budget")
    is_similar = F.when(F.col("bound") <= max_edits, True).otherwise(
        within_edit_distance(a, b, max_edits)
    )
    use_exact_distance = ~F.col("is_linked") & (
        F.greatest(F.length(a), F.length(b)) <= _DIRECT_DISTANCE_MAX_CHARS
    )
    with staged(
        _fetch_line_texts(_filter_by_nodes(lines, _get_pair_nodes(assignments)), texts),
        "line-texts",
    ) as line_texts:
        compared = (
            join_pair_contents(assignments, line_texts, "a", "b")
            .withColumn("bound", edit_distance_upper_bound(a, b))
            .withColumn(
                "is_linked", F.when(F.col("may_link"), is_similar).otherwise(False)
            )
            .withColumn("hub_distance", F.when(use_exact_distance, F.levenshtein(a, b)))
            .select(
                "node",
                F.col("other").alias("family"),
                F.when(F.col("is_linked"), F.col("other"))
                .otherwise(F.col("node"))
                .alias("component"),
                F.coalesce("hub_distance", "bound").alias("hub_bound"),
                "hub_distance",
            )
        )
        assigned = stage_to_parquet(compared, "line-links")
    hubs = (
        assigned.select(F.col("family").alias("node"))
        .distinct()
        .join(assigned, "node", "left_anti")
    )
    hubs = hubs.withColumns(
        {"family": F.col("node"), "component": F.col("node"), "hub_bound": F.lit(0)}
    )
    members = checkpoint_rows(assigned.unionByName(hubs, allowMissingColumns=True))
    return checkpoint_rows(
        attach(
            members,
            members.groupBy("family").agg(F.count("*").alias("n_members")),
            "family",
            ["node"],
        )
    )


def _find_candidate_cluster_pairs(
    unclustered: DataFrame,
    clustered: DataFrame,
    large_buckets: DataFrame,
    settings: LineDedupSettings,
) -> DataFrame:
    """Return the clusters (`node`, `other`) of any two lines that share a bucket and pass `_is_candidate_pair`."""
    key_groups = _blocking_key_groups()

    def get_bucket_members(how: str, **pass_kwargs: int) -> DataFrame:
        singletons = _explode_bucket_keys(
            key_groups, unclustered, "node", *_SIGNATURE_COLUMNS, **pass_kwargs
        )
        keyed = _explode_bucket_keys(
            key_groups,
            clustered,
            "family",
            piece(),
            F.struct(*_SIGNATURE_COLUMNS).alias("outline"),
            **pass_kwargs,
        )
        shards = keyed.groupBy("bucket", "family", "piece").agg(
            F.collect_list("outline").alias("outlines")
        )
        combined = singletons.unionByName(
            shards.withColumnRenamed("family", "node").drop("piece"),
            allowMissingColumns=True,
        )
        return combined.join(large_buckets, "bucket", how)

    a, b = (
        F.struct(*(F.col(f"{side}.{name}") for name in _SIGNATURE_COLUMNS))
        for side in "ab"
    )
    signatures_a = F.coalesce("a.outlines", F.array(a))
    signatures_b = F.coalesce("b.outlines", F.array(b))
    has_candidate = F.exists(
        signatures_a,
        lambda x: F.exists(signatures_b, lambda y: _is_candidate_pair(settings, x, y)),
    )
    both_unclustered = F.col("a.outlines").isNull() & F.col("b.outlines").isNull()
    is_candidate = F.when(
        both_unclustered, _is_candidate_pair(settings, a, b)
    ).otherwise(has_candidate)

    n_passes = min(
        max(math.ceil((unclustered.count() + clustered.count()) / _LINES_PER_PASS), 1),
        _MAX_PASSES,
    )
    passes = (
        get_bucket_members("left_anti", number=pass_no, n_passes=n_passes)
        for pass_no in range(n_passes)
    )
    with ExitStack() as tables:
        pair_dfs = [
            tables.enter_context(
                staged(generate_small_bucket_pairs(members, is_candidate), "line-pairs")
            )
            for members in passes
        ]
        if not large_buckets.isEmpty():
            large_bucket_members = checkpoint_rows(
                get_bucket_members("left_semi")
            ).withColumn("component", F.col("node"))
            pair_dfs.append(
                tables.enter_context(
                    staged(
                        generate_cross_component_pairs(
                            large_bucket_members, is_candidate
                        ),
                        "line-pairs",
                    )
                )
            )
        return checkpoint_rows(reduce(DataFrame.union, pair_dfs).distinct())


def _with_comparison_columns(lines: DataFrame, texts: DataFrame) -> DataFrame:
    """Convert lines to `families` cluster member rows, with the `content` struct that `_is_near_duplicate` reads."""
    keys = F.array_compact(
        F.array(*(key for group in _blocking_key_groups() for key in group))
    ).alias("keys")
    members = lines.select(
        "node",
        F.coalesce("family", "node").alias("family"),
        F.coalesce("n_members", F.lit(1)).alias("n_members"),
        F.coalesce("component", "node").alias("component"),
        F.struct(
            *_SIGNATURE_COLUMNS, keys, "family", "hub_bound", "hub_distance"
        ).alias("content"),
    )
    with_text = members.dropDuplicates(["node"]).join(
        _fetch_line_texts(lines, texts).hint("merge"), "node"
    )
    return with_text.withColumn(
        "content", F.col("content").withField("text", F.col("text"))
    ).drop("text")


def _find_duplicate_links(
    unclustered: DataFrame,
    clustered: DataFrame,
    large_buckets: DataFrame,
    texts: DataFrame,
    settings: LineDedupSettings,
) -> DataFrame:
    """Find enough links among the staged unclustered and clustered lines to connect every duplicate group."""
    candidates = _find_candidate_cluster_pairs(
        unclustered, clustered, large_buckets, settings
    )
    lines = clustered.unionByName(
        _filter_by_nodes(unclustered, _get_pair_nodes(candidates)),
        allowMissingColumns=True,
    )
    with staged(_with_comparison_columns(lines, texts), "line-texts") as members:
        links = find_cluster_links(
            members, candidates, partial(_is_near_duplicate, settings)
        )
        return stage_to_parquet(
            links.union(clustered.select("node", "component")), "line-links"
        )


def _find_lines_to_remove(texts: DataFrame, settings: LineDedupSettings) -> DataFrame:
    """Return the line numbers to drop (`removed`) for each affected document, checkpointed for joining."""
    with session_setting(
        texts.sparkSession, _SHUFFLE_CLEANUP_KEY, "true"
    ), ExitStack() as tables:
        with ExitStack() as clustering_tables:
            with staged(
                _fingerprint_lines(_explode_lines(texts)), "line-occurrences"
            ) as occurrences:
                positions = tables.enter_context(
                    staged(occurrences.select("node", *_LINE_KEYS), "line-places")
                )
                distinct_lines = _with_character_keys(
                    _get_first_occurrences(occurrences), settings
                )
                lines = clustering_tables.enter_context(
                    staged(distinct_lines, "distinct-lines")
                )
            with staged(_find_hot_bucket_members(lines), "line-buckets") as hot_members:
                clusters = _build_hub_clusters(
                    _assign_hubs(hot_members, lines, settings), lines, texts
                )
                large_buckets = find_large_buckets(
                    with_components(
                        hot_members, clusters.selectExpr("node", "family AS component")
                    )
                )
            clusters = checkpoint_and_maybe_broadcast(clusters)
            clustered = tables.enter_context(
                staged(lines.join(clusters, "node"), "related-lines")
            )
            unclustered = tables.enter_context(
                staged(lines.join(clusters, "node", "left_anti"), "lone-lines")
            )
        grouped = with_components(
            positions,
            connected_components(
                _find_duplicate_links(
                    unclustered, clustered, large_buckets, texts, settings
                )
            ),
        )
        first_occurrences = (
            grouped.groupBy("component")
            .agg(
                F.min(F.struct(*_LINE_KEYS)).alias("first"),
                F.count("*").alias("n_occurrences"),
            )
            .where(F.col("n_occurrences") > 1)
            .select(
                "component",
                *(F.col("first")[name].alias(f"first_{name}") for name in _LINE_KEYS),
            )
        )
        return checkpoint_and_maybe_broadcast(
            attach(grouped, first_occurrences, "component", spread_by=_LINE_KEYS)
            .where(
                F.struct(*_LINE_KEYS)
                != F.struct(
                    *(F.col(f"first_{name}").alias(name) for name in _LINE_KEYS)
                )
            )
            .groupBy(*_DOCUMENT_KEYS)
            .agg(F.collect_set("line_no").alias("removed"))
        )


def remove_duplicate_lines(
    docs: DataFrame, settings: LineDedupSettings = LineDedupSettings()
) -> DataFrame:
    """Return every row of `docs` with duplicate lines removed from `text` and counted in `n_lines_removed`.

    Text is split on line feeds, and each duplicate group keeps its first occurrence by `doc_id`, then line number.
    Lines with no letters or digits are always kept. Null text stays null, and text with all its lines removed becomes
    empty. Rows with the same id and text are treated as one document and get the same result. Null ids sort last.
    Other columns pass through unchanged, except that an existing `n_lines_removed` is overwritten. Empty input
    returns no rows.
    """
    with session_setting(docs.sparkSession, *_HUGE_METHOD_LIMIT_CONF):
        lines_to_remove = _find_lines_to_remove(
            docs.select(*_document_key(), "text"), settings
        )
    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduplicated_text = F.array_join(
        F.transform(kept_line_numbers, lambda line_no: F.get("lines", line_no)), "\n"
    )
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(
        deduplicated_text
    )
    row = (
        F.col("row")
        .withField("text", text)
        .withField("n_lines_removed", F.coalesce(F.array_size("removed"), F.lit(0)))
    )
    return (
        docs.select(*_document_key(), F.struct("*").alias("row"))
        .join(lines_to_remove, _DOCUMENT_KEYS, "left")
        .withColumn(
            "lines", F.when(F.col("removed").isNotNull(), F.split("row.text", "\n"))
        )
        .select(F.inline(F.array(row)))
    )
