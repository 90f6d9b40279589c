"""Detect faults in well-formed lines: clock resets, stuck sensors and spikes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftgauge.config import DAMPED_RANGE_THRESHOLD, MIN_READINGS_FOR_RANGE
from driftgauge.functions.times import MICROS_PER_DAY
from driftgauge.operators.catalog import height_at
from driftgauge.operators.lines import line_block_id
from driftgauge.operators.lookup import LookupTable
from driftgauge.operators.rollup import temp_range
from driftgauge.operators.series import with_neighbours

SPIKE_THRESHOLD_DEGREES = 20.0
RESET_THRESHOLD_DAYS = 30

TIME_ORDER = ["instant", "line_no"]


def find_clock_resets(samples_df: DataFrame) -> DataFrame:
    """Find clock resets in materialised samples with `file_id`, `line_no` and `instant` columns.

    A reset is a sample dated over 30 days before both the previous sample (`before`) and the file's first sample.
    Late or resent lines also go back in time, but stay within the file's time range. From a reset onwards, a
    file's samples are considered *affected* if they are dated before `plausible_from`.
    """
    first_micros = F.unix_micros(F.min_by("instant", "line_no"))
    plausible_from = F.timestamp_micros(
        first_micros - RESET_THRESHOLD_DAYS * MICROS_PER_DAY
    ).alias("plausible_from")
    cutoffs = LookupTable.of(
        samples_df.groupBy("file_id").agg(plausible_from), ["file_id"]
    )
    # When ordering by line number, line blocks already form runs of bounded size.
    runs_df = samples_df.select(
        "file_id", "line_no", "instant", line_block_id().alias("run")
    )
    days_back = (F.unix_micros("before") - F.unix_micros("instant")) / MICROS_PER_DAY
    jumps_df = with_neighbours(
        runs_df,
        ["file_id"],
        ["line_no"],
        "instant",
        keep=days_back > RESET_THRESHOLD_DAYS,
    )
    resets_df = cutoffs.attach(jumps_df, slice_by=line_block_id()).where(
        F.col("instant") < F.col("plausible_from")
    )
    return resets_df.withColumn("days_back", days_back)


def find_stuck_days(channel_days_df: DataFrame, catalog: LookupTable) -> DataFrame:
    """Return channel days, with catalog columns, on which a sensor is constant while a lower one fluctuates.

    The model interprets a constant sensor as buried, but snow cannot bury a sensor above an exposed one.
    """
    # Channels of equal height tie in the ordering, because array_position returns the first match.
    by_height = Window.partitionBy("file_id", "date").orderBy(
        F.array_position("channel_heights", height_at())
    )
    is_constant_or_exposed = (temp_range() == 0) | (
        temp_range() > DAMPED_RANGE_THRESHOLD
    )
    return (
        catalog.attach(
            channel_days_df.where(
                (F.col("n_readings") >= MIN_READINGS_FOR_RANGE) & is_constant_or_exposed
            )
        )
        .where(height_at().isNotNull())
        .withColumn(
            "range_below",
            F.max(temp_range()).over(
                by_height.rangeBetween(Window.unboundedPreceding, -1)
            ),
        )
        .where((temp_range() == 0) & (F.col("range_below") > DAMPED_RANGE_THRESHOLD))
    )


def find_spikes(runs_df: DataFrame) -> DataFrame:
    """Return readings over 20 degrees above, or below, both of their neighbours (`before` and `after`).

    The input must already be split into runs by `TIME_ORDER`.
    """
    deltas = F.col("temp") - F.col("before"), F.col("temp") - F.col("after")
    is_spike = (
        (deltas[0] > SPIKE_THRESHOLD_DEGREES) & (deltas[1] > SPIKE_THRESHOLD_DEGREES)
    ) | (
        (deltas[0] < -SPIKE_THRESHOLD_DEGREES) & (deltas[1] < -SPIKE_THRESHOLD_DEGREES)
    )
    return with_neighbours(
        runs_df, ["file_id", "level"], TIME_ORDER, "temp", keep=is_spike
    )
