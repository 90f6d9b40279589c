"""Column expressions for blocking keys that match similar lines regardless of where the edits occur.

A few changed words affect every block of a fingerprint, however long the line is. A MinHash *sample* depends on only
three of a line's features: the first or last three under a random permutation shared by all lines (Broder, 1997).
The probability that a sample is unchanged therefore depends on the fraction of features that changed rather than
their count: about 0.4 if 15% were replaced.

The features are a line's long words, plus its character n-grams if it has few words. Tiny lines have too few n-grams
as well, so their keys are their deletion neighbourhood (Bocek, Hunt and Stiller, 2007), which has no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TINY_LINE_CHARS = 19

_N_PERMUTATIONS = 12
_SAMPLE_SIZE = 3


def character_ngrams(line: Column, size: int) -> Column:
    """Return a line's n-grams of `size` characters, padding with spaces so each character is in `size` n-grams."""
    padding = F.lit(" " * (size - 1))
    return F.regexp_extract_all(
        F.concat(padding, line, padding), F.lit(f"(?=(.{{{size}}}))."), 1
    )


def deletion_keys(line: Column, min_similarity_percent: int) -> Column:
    """Return the hashed deletion neighbourhood of a line, or an empty array if it is longer than `TINY_LINE_CHARS`.

    Any two tiny lines that meet `min_similarity_percent` share a key: they have that percentage of the longer line's
    characters in common, so at most the remaining percentage has to be deleted from each.
    """

    def generate_deletions(text: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(text) + 1),
            lambda pos: F.overlay(text, F.lit(""), pos, 1),
        )

    def expand_variants(texts: Column, _: Column) -> Column:
        return F.array_distinct(F.flatten(F.transform(texts, generate_deletions)))

    n_deletions = F.floor(F.length(line) * (100 - min_similarity_percent) / 100).cast(
        "int"
    )
    variants = F.aggregate(
        F.array_repeat(F.lit(0), n_deletions), F.array(line), expand_variants
    )
    keys = F.transform(variants, lambda text: F.xxhash64(text))
    return F.when(F.length(line) <= TINY_LINE_CHARS, keys).otherwise(F.array())


def with_sample_hashes(df: DataFrame, hashes: Column, output_col: str) -> DataFrame:
    """Add an array column with one hash per MinHash sample, computed from an array of distinct feature hashes.

    One to three features produce a single sample. An empty or null array produces none.
    """

    def permute(seed: int) -> Column:
        return F.sort_array(
            F.transform("_hashes", lambda x: F.xxhash64(x, F.lit(seed)))
        )

    permutations = {f"_order_{seed}": permute(seed) for seed in range(_N_PERMUTATIONS)}
    sample_hashes = [
        F.hash(F.slice(name, start, _SAMPLE_SIZE))
        for name in permutations
        for start in (1, -_SAMPLE_SIZE)
    ]
    n_features = F.array_size("_hashes")
    samples = F.when(n_features > _SAMPLE_SIZE, F.array(*sample_hashes)).when(
        n_features > 0, F.array(sample_hashes[0])
    )
    permuted = df.withColumn("_hashes", hashes).withColumns(permutations)
    return permuted.select(*df.columns, samples.otherwise(F.array()).alias(output_col))


def sample_keys(samples_col: str) -> list[Column]:
    """Return one blocking key per sample index, null if missing. Only samples at the same index can share a key."""
    return [
        F.lit(index << 32).cast("long") + F.get(samples_col, index)
        for index in range(2 * _N_PERMUTATIONS)
    ]
