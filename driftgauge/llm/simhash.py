"""Column expressions for SimHash fingerprints of token arrays and their pigeonhole blocking keys.

Each of a fingerprint's 105 bits is the majority vote of that bit across the token hashes (Charikar, 2002). The
bits are divided into five blocks and each pair of blocks forms a key, so fingerprints that differ in at most three
blocks share a key (Manku, Jain and Das Sarma, 2007). This covers all pairs within a Hamming distance of three.

Lines have few tokens, so if every token contributed to every bit, changing one would flip bits in nearly all
blocks. The projection is therefore sparse: each token is hashed to a single block and leaves the others
unaffected. A block with no assigned tokens falls back to all tokens, so that a key rarely depends on just one.
"""

from collections.abc import Sequence
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.functions.arrays import array_literal

FINGERPRINT_COLUMNS = ("simhash_0", "simhash_1")

N_BLOCKS = 5
# Each token is assigned to the block whose range contains its hash.
BLOCK_BOUNDARIES = [
    -(2**63) + block * (2**64 // N_BLOCKS) for block in range(N_BLOCKS + 1)
]
# Shorter tokens are mostly stop words, so they are not assigned to a block.
MIN_TOKEN_BYTES = 4

# A long packs seven 9-bit lanes. Each block uses three bits per lane, so one long holds three blocks.
_LANE_BITS = 9
_LANE_MASK = sum(1 << lane for lane in range(0, 63, _LANE_BITS))
_LANE_HALF = 1 << (_LANE_BITS - 1)


def _block_bit_offsets(block: int) -> range:
    return range(3 * (block % 3), 3 * (block % 3) + 3)


def block_mask(block: int, part: int) -> int:
    """Return the bitmask of a block within one of the fingerprint's two parts."""
    return (
        sum(_LANE_MASK << offset for offset in _block_bit_offsets(block))
        if block // 3 == part
        else 0
    )


def _majority_bits(hashes: Column, initial_counts: Column, block: int) -> Column:
    """Return the block's bits that are set in more than half of the hashes.

    A single addition updates the counters in all lanes. `initial_counts` biases them so that a lane's top bit is
    set once it reaches a majority. Falls back to counting each bit separately if the lanes would overflow.
    """

    def compute_lane_majority(offset: int) -> Column:
        def add_votes(acc: Column, token_hash: Column) -> Column:
            return acc + (
                F.shiftright(token_hash, offset) if offset else token_hash
            ).bitwiseAND(_LANE_MASK)

        return F.shiftright(
            F.aggregate(hashes, initial_counts, add_votes), _LANE_BITS - 1 - offset
        ).bitwiseAND(_LANE_MASK << offset)

    def set_bit_if_majority(acc: Column, bit: Column) -> Column:
        n_votes = F.size(
            F.filter(hashes, lambda token_hash: token_hash.bitwiseAND(bit) != 0)
        )
        return F.when(2 * n_votes > F.size(hashes), acc + bit).otherwise(acc)

    bits = array_literal(
        (1 << bit for bit in range(63) if block_mask(block, block // 3) >> bit & 1),
        "long",
    )
    per_bit_majority = F.aggregate(bits, F.lit(0).cast("long"), set_bit_if_majority)
    return F.when(
        initial_counts > 0, sum(map(compute_lane_majority, _block_bit_offsets(block)))
    ).otherwise(per_bit_majority)


def hash_tokens(tokens: Column | str) -> Column:
    """Return the distinct hashes of tokens long enough to distinguish lines (at least `MIN_TOKEN_BYTES`)."""
    eligible_tokens = F.filter(
        tokens, lambda token: F.octet_length(token) >= MIN_TOKEN_BYTES
    )
    return F.array_distinct(
        F.transform(eligible_tokens, lambda token: F.xxhash64(token))
    )


def with_simhash(
    df: DataFrame,
    tokens: Column | str,
    fingerprint_cols: Sequence[str] = FINGERPRINT_COLUMNS,
) -> DataFrame:
    """Add SimHash fingerprint columns computed from a non-empty token array. Each distinct token counts once."""
    blocks = range(N_BLOCKS)
    # Sorting the boundaries together with the hashes delimits the slice of hashes assigned to each block.
    boundary_positions = {
        f"_at_{i}": F.array_position("_sorted", boundary).cast("int")
        for i, boundary in enumerate(BLOCK_BOUNDARIES)
    }
    hash_counts = [
        F.col(f"_at_{block + 1}") - F.col(f"_at_{block}") - 1 for block in blocks
    ]

    def to_hash_or_boundary(token: Column) -> Column:
        return F.when(
            F.octet_length(token) >= MIN_TOKEN_BYTES, F.xxhash64(token)
        ).otherwise(BLOCK_BOUNDARIES[0])

    def get_block_hashes(block: int) -> Column:
        assigned_hashes = F.slice(
            "_sorted", F.col(f"_at_{block}") + 1, hash_counts[block]
        )
        return F.when(hash_counts[block] > 0, assigned_hashes).otherwise(F.col("_all"))

    def get_initial_counts(block: int) -> Column:
        return (
            F.greatest(
                _LANE_HALF - 1 - F.shiftright(F.size(f"_voters_{block}"), 1), F.lit(0)
            )
            * _LANE_MASK
        )

    block_bits = [
        _majority_bits(F.col(f"_voters_{block}"), F.col(f"_start_{block}"), block)
        for block in blocks
    ]
    hashes_with_boundaries = F.array_union(
        F.transform(tokens, to_hash_or_boundary), F.lit(BLOCK_BOUNDARIES)
    )
    all_hashes = F.array_distinct(F.transform(tokens, lambda token: F.xxhash64(token)))
    return (
        df.withColumn("_sorted", F.sort_array(hashes_with_boundaries))
        .withColumns(boundary_positions)
        .withColumn("_all", F.when(F.least(*hash_counts) == 0, all_hashes))
        .withColumns({f"_voters_{block}": get_block_hashes(block) for block in blocks})
        .withColumns({f"_start_{block}": get_initial_counts(block) for block in blocks})
        .select(
            *df.columns,
            *(
                sum(part).alias(name)
                for part, name in zip(batched(block_bits, 3), fingerprint_cols)
            ),
        )
    )


def pigeonhole_keys() -> list[Column]:
    """Return one blocking key per pair of fingerprint blocks, hashing the 42 bits that must match."""

    def build_key(key_index: int, blocks: tuple[int, int]) -> Column:
        masks = (
            sum(block_mask(block, part) for block in blocks)
            for part in range(len(FINGERPRINT_COLUMNS))
        )
        return F.xxhash64(
            F.lit(key_index),
            *(
                F.col(name).bitwiseAND(mask)
                for name, mask in zip(FINGERPRINT_COLUMNS, masks)
            ),
        )

    return [
        build_key(key_index, blocks)
        for key_index, blocks in enumerate(combinations(range(N_BLOCKS), 2))
    ]


def hamming_distance(
    left: Column, right: Column, fingerprint_cols: Sequence[str] = FINGERPRINT_COLUMNS
) -> Column:
    """Return the Hamming distance between the fingerprints in two struct columns."""
    return sum(
        F.bit_count(left[name].bitwiseXOR(right[name])) for name in fingerprint_cols
    )
