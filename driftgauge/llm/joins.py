"""Many-to-one joins between corpus rows and lookup tables that grow with the corpus.

A table is broadcast only after its size has been checked. Larger tables use a shuffle join, with hot
keys salted to mitigate skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.storage.workspace import checkpoint_rows

# Session config for the broadcast threshold. A broadcast this size is cheap compared with shuffling the corpus text.
MAX_BROADCAST_BYTES_KEY = "spark.driftgauge.llm.maxBroadcastBytes"
_DEFAULT_BROADCAST_BYTES = 32 << 20

_ROW_OVERHEAD_BYTES = 24
_ROWS_PER_SALT = 20_000
# Only the most frequent keys are salted. Any other key holds too small a fraction of the rows to cause skew.
_MAX_SALTED_KEYS = 10_000
_BLOOM_FILTER_SLOTS = 1 << 19


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialised table's estimated size is within the broadcast threshold.

    Supports numeric, numeric array, string and binary columns.
    """
    row_bytes = F.lit(_ROW_OVERHEAD_BYTES + 8 * len(table.columns))
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
        elif dtype.startswith("array"):
            row_bytes += _ROW_OVERHEAD_BYTES + 8 * F.coalesce(
                F.array_size(name), F.lit(0)
            ).cast("long")
    max_bytes = int(
        table.sparkSession.conf.get(
            MAX_BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES)
        )
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def checkpoint_and_maybe_broadcast(table: DataFrame) -> DataFrame:
    """Checkpoint a flat table, and mark it for broadcast if it is small. For joins without hot keys."""
    table = checkpoint_rows(table)
    return F.broadcast(table) if fits_broadcast(table) else table


def apply_bloom_filter(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Filter `df` to rows whose key may be in `table`, without shuffling it. False positives are possible.

    The keys are broadcast as a fixed-size Bloom filter, so a larger table only raises the false positive rate.
    """
    key_hash = F.xxhash64(key)
    slot = F.pmod(key_hash, F.lit(_BLOOM_FILTER_SLOTS))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (48, 56)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = table.groupBy(slot.alias("_slot")).agg(F.bit_or(mask).alias("_bits"))
    return df.join(
        F.broadcast(bloom_filter),
        [slot == F.col("_slot"), F.col("_bits").bitwiseAND(mask) == mask],
        "left_semi",
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting hot keys with a hash of the `spread_by` columns.

    Key frequencies are counted in a separate pass over `df`, or over `keys_from`, a cheaper table with the same keys.
    """
    keys = df if keys_from is None else keys_from
    salt_counts = keys.groupBy(key).agg(
        F.ceil(F.count("*") / _ROWS_PER_SALT).alias("_n_salts")
    )
    top_keys = (
        salt_counts.where(F.col("_n_salts") > 1)
        .orderBy(F.desc("_n_salts"), key)
        .limit(_MAX_SALTED_KEYS)
    )
    hot_keys = F.broadcast(checkpoint_rows(top_keys).withColumnRenamed(key, "_hot_key"))

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        joined = side.join(hot_keys, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
        return joined.select(*side.columns, salt.alias("_salt"))

    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted = with_salt(df, F.pmod(F.xxhash64(*spread_by), n_salts))
    replicated = with_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [key, "_salt"], how).drop("_salt")


def attach(
    df: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Checkpoint a flat table and join `df` to it, using a broadcast join if it is small or `salted_join` otherwise."""
    table = checkpoint_rows(table)
    if fits_broadcast(table):
        return df.join(F.broadcast(table), key, how)
    return salted_join(df, table, key, spread_by, how)
