"""Hash set membership predicates for filtering rows without a join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.functions.arrays import array_literal

_MAX_BITMAP_WORDS = 1 << 18
_HASHES_PER_BUCKET = 16


def bitmap_might_contain(value: Column, hashes_df: DataFrame) -> Column:
    """Test membership in a materialized column of hashes, using a Bloom-style bitmap of at most 2 MiB.

    False positives are possible, but false negatives are not. Unlike a join, applying this predicate
    to the file name lets Spark prune files without opening them.
    """
    n_words = min(4 * hashes_df.count() + 64, _MAX_BITMAP_WORDS)

    def get_index_and_mask(hash_col: Column) -> tuple[Column, Column]:
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), hash_col.bitwiseAND(63).cast("int")
        )
        return F.pmod(F.shiftright(hash_col, 6), n_words).cast("int"), bit_mask

    word_index, bit_mask = get_index_and_mask(hashes_df[0])
    words = dict(hashes_df.groupBy(word_index).agg(F.bit_or(bit_mask)).collect())
    word_index, bit_mask = get_index_and_mask(value)
    return (
        F.get(
            array_literal((words.get(index, 0) for index in range(n_words)), "long"),
            word_index,
        ).bitwiseAND(bit_mask)
        != 0
    )


def is_among(value: Column, hashes: Sequence[int]) -> Column:
    """Test membership like `isin`, but with a single bucketed array literal instead of one expression per hash."""
    buckets = [[] for _ in range(len(hashes) // _HASHES_PER_BUCKET + 1)]
    for hash_value in hashes:
        buckets[hash_value % len(buckets)].append(hash_value)
    bucket = F.get(
        array_literal(buckets, "array<long>"), F.pmod(value, len(buckets)).cast("int")
    )
    return F.array_contains(bucket, value)
