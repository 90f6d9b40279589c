"""Compute exact medians for groups of any size.

Spark's `median` holds all of a group's distinct values in the memory of one task, and MLlib's
`Imputer` is approximate. Here a mergeable quantile sketch first finds bounds around each group's median.
Values are then clamped to those bounds, which preserves the middle values and leaves only a small
fraction of the distinct values to count, shuffle and rank.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgauge.operators.lookup import LookupTable

# Groups up to this size are ranked directly, without clamping.
SMALL_GROUP_MAX_SIZE = 20_000

# The sketch's rank error is at most n / _PERCENTILE_ACCURACY. The bounds extend five times as far, which
# leaves a margin of at least eight ranks on each side for groups larger than SMALL_GROUP_MAX_SIZE.
_PERCENTILE_ACCURACY = 10_000
_MEDIAN_BRACKET_QUANTILES = [
    0.5 - 5 / _PERCENTILE_ACCURACY,
    0.5 + 5 / _PERCENTILE_ACCURACY,
]


def _narrow_large_groups(df: DataFrame, keys: list[str], slice_by: Column) -> DataFrame:
    large_groups = LookupTable.of(
        df.groupBy(*keys)
        .count()
        .where(F.col("count") > SMALL_GROUP_MAX_SIZE)
        .drop("count"),
        keys,
    )
    if large_groups.table.isEmpty():
        return df
    bounds = F.percentile_approx(
        "value", _MEDIAN_BRACKET_QUANTILES, _PERCENTILE_ACCURACY
    ).alias("bracket")
    group_bounds = LookupTable.of(
        large_groups.attach(df, slice_by=slice_by).groupBy(*keys).agg(bounds), keys
    )
    clamped_value = F.least(
        F.greatest("value", F.get("bracket", 0)), F.get("bracket", 1)
    )
    return group_bounds.attach(df, "left", slice_by).withColumn("value", clamped_value)


def compute_exact_medians(
    df: DataFrame,
    keys: Sequence[str],
    slice_by: Column,
    max_group_size: int | None = None,
) -> DataFrame:
    """Compute `n_values`, `median` and `middle` for each group that has a non-null `value`.

    For an even count, the median is the mean of the two middle values. `middle` holds the three values
    starting at rank `n_values div 2`, for use by `leave_one_out_median`. `df` is read more than once and
    should be checkpointed. See `LookupTable.attach` for `slice_by`. Passing a `max_group_size` of at most
    `SMALL_GROUP_MAX_SIZE` skips the sketch.
    """
    keys = list(keys)
    df = df.where(F.col("value").isNotNull())
    if max_group_size is None or max_group_size > SMALL_GROUP_MAX_SIZE:
        df = _narrow_large_groups(df, keys, slice_by)

    cumulative_window = Window.partitionBy(*keys).orderBy("value")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_df = (
        df.groupBy(*keys, "value")
        .count()
        .withColumns(
            {
                "last_rank": F.sum("count").over(cumulative_window),
                "n_values": F.sum("count").over(group_window),
            }
        )
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("last_rank") >= rank, F.col("value")))

    middle_rank = F.shiftright("n_values", 1)
    middle_values = F.col("middle")
    is_odd = F.col("n_values") % 2 == 1
    return (
        ranked_df.groupBy(*keys, "n_values")
        .agg(
            F.array(
                *(get_value_at_rank(middle_rank + offset) for offset in range(3))
            ).alias("middle")
        )
        .withColumn(
            "median",
            F.when(is_odd, middle_values[1]).otherwise(
                (middle_values[0] + middle_values[1]) / 2
            ),
        )
    )


def leave_one_out_median(value: Column) -> Column:
    """Return the group median excluding one occurrence of `value`. Requires the `compute_exact_medians` columns.

    Removing a value shifts all greater values down one rank, so the group does not need to be sorted again.
    """
    middle_values = F.col("middle")
    n_values = F.col("n_values")

    def get_remaining_value(index: int) -> Column:
        return F.when(middle_values[index] < value, middle_values[index]).otherwise(
            middle_values[index + 1]
        )

    return (
        F.when(value.isNull(), F.col("median"))
        .when(n_values % 2 == 0, get_remaining_value(0))
        .when(n_values > 1, (get_remaining_value(0) + get_remaining_value(1)) / 2)
    )
