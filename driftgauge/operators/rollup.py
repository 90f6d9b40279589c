"""Daily rollup: the single pass over raw lines that most jobs share.

Its rows, *channel days*, are keyed by `file_id`, `date` and `level`. They hold only numeric values and
are aggregated before the shuffle, so a file of any size produces at most one row per channel and
calendar day. That bound makes it safe to partition downstream windows by file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.config import LOCAL_TIMEZONE, Preset
from driftgauge.operators.catalog import SensorData
from driftgauge.operators.lines import (
    explode_channel_cells,
    may_have_faults,
    parse_lines,
    samples,
    explode_suspect_cells,
)
from driftgauge.storage.workspace import checkpoint_rows

CHANNEL_DAY_KEYS = ["file_id", "date", "level"]
FAULT_COUNT_COLUMNS = ["n_overlong", "n_bad_times", "n_bad_cells"]


def _parse_dated_lines(
    sensors: SensorData, zone: str | None, *file_columns: Column
) -> DataFrame:
    lines = parse_lines(sensors, *file_columns, zone=zone or "UTC")
    return lines.withColumn("date", F.col("local_day" if zone else "written_day"))


def _fault_count_aggregates() -> list[Column]:
    flags = ["is_overlong", "is_bad_time", "is_bad_cell"]
    return [
        F.count_if(flag).alias(name) for flag, name in zip(flags, FAULT_COUNT_COLUMNS)
    ]


def channel_days(
    sensors: SensorData,
    zone: str | None = LOCAL_TIMEZONE,
    wanted_dates: Column | None = None,
    gradients: bool = True,
) -> DataFrame:
    """Compute mergeable statistics and fault counts per file, day and channel.

    Dates are local to `zone`, or taken as written if it is `None`. Lines without a timestamp are grouped
    under a null date, because their faults still count against the file. The same applies to lines
    outside `wanted_dates` (an array column in the catalog), of which only the potentially faulty ones are
    parsed. Disable `gradients` to skip computing them when the rollup is materialized and unused columns
    cannot be pruned.
    """
    if wanted_dates is None:
        lines = _parse_dated_lines(sensors, zone)
    else:
        lines = (
            _parse_dated_lines(sensors, zone, wanted_dates.alias("wanted_dates"))
            .withColumn(
                "date",
                F.when(F.array_contains("wanted_dates", F.col("date")), F.col("date")),
            )
            .where(F.col("date").isNotNull() | may_have_faults())
        )
    needs_gradient = F.lit(gradients) & F.col("date").isNotNull()
    return (
        explode_channel_cells(lines)
        .withColumn("gradient", F.when(needs_gradient, F.col("gradient")))
        .groupBy(*CHANNEL_DAY_KEYS)
        .agg(
            F.count("*").alias("n_lines"),
            *_fault_count_aggregates(),
            F.count("temp").alias("n_readings"),
            F.sum("temp").alias("sum_temp"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
            (F.var_pop("temp") * F.count("temp")).alias("squared_deviations"),
            F.count("gradient").alias("n_gradients"),
            F.sum("gradient").alias("sum_gradient"),
        )
    )


def aggregate_daily_faults(sensors: SensorData, preset: Preset) -> DataFrame:
    """Count faults per file and day, at level 0. This is the minimal rollup that screening needs."""
    lines = _parse_dated_lines(sensors, preset.zone)
    cells = (
        explode_suspect_cells(lines)
        if preset.strict
        else lines.withColumn("is_bad_cell", F.lit(False))
    )
    return cells.groupBy("file_id", "date").agg(
        F.lit(0).alias("level"), *_fault_count_aggregates()
    )


def aggregate_daily_faults_by_preset(
    sensors: SensorData, written_preset: Preset, local_preset: Preset
) -> dict[Preset, DataFrame]:
    """Compute `aggregate_daily_faults` for a written-day preset and a local-day preset in a single pass."""
    cells = explode_suspect_cells(parse_lines(sensors, zone=local_preset.zone))
    partial_counts = checkpoint_rows(
        cells.groupBy("file_id", "written_day", "local_day").agg(
            *_fault_count_aggregates()
        )
    )
    aggregates = [
        F.lit(0).alias("level"),
        *(F.sum(name).alias(name) for name in FAULT_COUNT_COLUMNS),
    ]
    day_by_preset = {
        written_preset: F.col("written_day"),
        local_preset: F.col("local_day"),
    }
    return {
        preset: partial_counts.groupBy("file_id", day.alias("date")).agg(*aggregates)
        for preset, day in day_by_preset.items()
    }


def has_faults() -> Column:
    """Return whether a channel day has any faulty line or cell."""
    return F.greatest(*FAULT_COUNT_COLUMNS) > 0


def mean_temp() -> Column:
    """Return the mean of a channel day's readings."""
    return F.try_divide("sum_temp", "n_readings")


def var_temp() -> Column:
    """Return the sample variance of a channel day's readings, or null if there are fewer than two."""
    return F.try_divide("squared_deviations", F.col("n_readings") - 1)


def temp_range() -> Column:
    """Return a channel day's maximum reading minus its minimum."""
    return F.col("max_temp") - F.col("min_temp")


def mean_gradient() -> Column:
    """Return a channel day's mean per-sample temperature difference to the channel above."""
    return F.try_divide("sum_gradient", "n_gradients")


def merge_channel_days(
    parts: DataFrame, *more: Column, keys: Sequence[str] = CHANNEL_DAY_KEYS
) -> DataFrame:
    """Merge partial channel-day aggregates. `more` supplies additional aggregate expressions."""
    # The total sum of squared deviations is the within-group sum plus the between-group sum.
    raw_between_ss = F.sum(mean_temp() * F.col("sum_temp")) - F.try_divide(
        F.sum("sum_temp") ** 2, F.sum("n_readings")
    )
    between_ss = F.when(
        F.min(mean_temp()) < F.max(mean_temp()), F.greatest(raw_between_ss, F.lit(0.0))
    ).otherwise(0.0)
    additive_columns = [
        "n_lines",
        *FAULT_COUNT_COLUMNS,
        "n_readings",
        "sum_temp",
        "n_gradients",
        "sum_gradient",
    ]
    return parts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in additive_columns),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        (F.sum("squared_deviations") + between_ss).alias("squared_deviations"),
        *more,
    )


def aggregate_daily_readings(
    sensors: SensorData, zone: str = LOCAL_TIMEZONE, min_readings: int = 1
) -> DataFrame:
    """Return dated channel days with at least `min_readings` readings, from both clean and faulty files."""
    is_eligible = F.col("date").isNotNull() & (F.col("n_readings") >= min_readings)
    return channel_days(sensors, zone).where(is_eligible)


def count_daily_samples(sensors: SensorData, zone: str = LOCAL_TIMEZONE) -> DataFrame:
    """Compute `n_samples` per `file_id` and local `date` without parsing temperatures."""
    samples_by_day = samples(sensors, zone=zone).groupBy(
        "file_id", F.col("local_day").alias("date")
    )
    return samples_by_day.agg(F.count("*").alias("n_samples"))
