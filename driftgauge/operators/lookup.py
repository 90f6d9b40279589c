"""Many-to-one joins that handle large lookup tables and skewed join keys."""

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgauge.functions.hash_sets import bitmap_might_contain
from driftgauge.storage.workspace import checkpoint_with_metrics

_CODES_ALLOWANCE = 12
_MAX_CODES_BYTES = 128 << 20


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def hash_salt(*columns: str) -> Column:
    """Hash non-key columns into 1,024 salt buckets, for use as `slice_by` in joins with a few hot keys."""
    return F.pmod(F.xxhash64(*columns), 1024)


@dataclass(frozen=True)
class LookupTable:
    """A checkpointed table with one row per join key and a measured size.

    File, site and channel tables grow with the sensor network, and Spark's size estimates are
    unreliable after parsing or aggregation. A lookup table is measured when it is checkpointed,
    and is broadcast only if it fits within `spark.sql.autoBroadcastJoinThreshold`.
    """

    table: DataFrame
    keys: tuple[str, ...]
    fits_broadcast: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], is_codes: bool = False) -> Self:
        """Checkpoint `df` and estimate its in-memory size from the JSON length of its rows.

        Set `is_codes` for a table of one integer code per file that is joined to the raw lines. The lines are
        hundreds of times larger, so it is worth broadcasting at a multiple of the threshold, up to 128 MiB.
        """
        row_bytes = F.octet_length(
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": False})
        )
        checkpointed_df, metrics = checkpoint_with_metrics(df, n_bytes=F.sum(row_bytes))
        threshold = _get_broadcast_threshold(df.sparkSession)
        if is_codes:
            threshold = max(
                threshold, min(_CODES_ALLOWANCE * threshold, _MAX_CODES_BYTES)
            )
        return cls(checkpointed_df, tuple(keys), (metrics["n_bytes"] or 0) <= threshold)

    def where(self, condition: Column) -> Self:
        """Filter the lookup table. Filtering cannot increase its size, so it is not measured again."""
        return replace(self, table=self.table.where(condition))

    def attach(
        self, df: DataFrame, how: str = "inner", slice_by: Column | None = None
    ) -> DataFrame:
        """Join `df` to the lookup table on its keys.

        If the keys may be skewed, `slice_by` must be a salt that splits each key's rows into manageable
        buckets. A lookup table too large to broadcast is then replicated for each salt value that occurs,
        and the join shuffles by key and salt. Finding the salt values takes an extra pass over two columns
        of `df`, so it should be a plain scan or checkpointed.
        """
        keys = list(self.keys)
        if self.fits_broadcast:
            return df.join(F.broadcast(self.table), keys, how)
        if slice_by is None:
            return df.join(self.table.hint("merge"), keys, how)
        salted_df = df.withColumn("_slice", slice_by)
        salted_lookup_df = (
            salted_df.select(*keys, "_slice")
            .distinct()
            .join(self.table.hint("merge"), keys)
        )
        return salted_df.join(
            salted_lookup_df.hint("merge"), [*keys, "_slice"], how
        ).drop("_slice")

    def may_match(self) -> Column:
        """Check whether a row's keys might be in the lookup table.

        There are no false negatives, and false positives are rare as long as the lookup table is sparse.
        """
        return bitmap_might_contain(
            F.xxhash64(*self.keys), self.table.select(F.xxhash64(*self.keys))
        )

    def attach_sparse(self, df: DataFrame, slice_by: Column | None = None) -> DataFrame:
        """Left join a materialised `df` in which few rows match. Rows that cannot match bypass the shuffle."""
        if self.fits_broadcast:
            return self.attach(df, "left")
        may_match = self.may_match()
        joined_df = self.attach(df.where(may_match), "left", slice_by)
        return joined_df.unionByName(df.where(~may_match), allowMissingColumns=True)

    def attach_shared(
        self, df: DataFrame, columns: Sequence[str | Column], slice_by: Column
    ) -> DataFrame:
        """Inner join only the given low-cardinality lookup columns to `df`.

        A lookup table too large to broadcast is dictionary-encoded into its distinct values and one code per key.
        Both can be broadcast at a much larger scale than the full table, which avoids shuffling `df`.
        """
        projected = replace(
            self,
            table=self.table.select(*self.keys, F.struct(*columns).alias("_shared")),
        )
        lookups = [projected]
        if not self.fits_broadcast:
            dictionary_df = (
                projected.table.select("_shared")
                .distinct()
                .withColumn("_id", F.monotonically_increasing_id())
            )
            dictionary = LookupTable.of(dictionary_df, ["_shared"])
            if dictionary.fits_broadcast:
                codes = LookupTable.of(
                    dictionary.attach(projected.table).drop("_shared"),
                    self.keys,
                    is_codes=True,
                )
                lookups = [codes, replace(dictionary, keys=("_id",))]
        joined_df = reduce(
            lambda acc, lookup: lookup.attach(acc, slice_by=slice_by), lookups, df
        )
        return joined_df.select(*df.columns, "_shared.*")
