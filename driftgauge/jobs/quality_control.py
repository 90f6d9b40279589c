"""Reading-level quality control: quarantine faulty readings without dropping their channel or file.

Samples are stored and shuffled as whole rows, with arrays of their faulty levels. They are only exploded
into individual readings within a task.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.operators.catalog import SensorData, channel_at, has_channels
from driftgauge.operators.faults import (
    TIME_ORDER,
    find_clock_resets,
    find_spikes,
    find_stuck_days,
)
from driftgauge.operators.lines import line_block_id, temperatures_by_level, samples
from driftgauge.operators.lookup import LookupTable
from driftgauge.operators.rollup import CHANNEL_DAY_KEYS
from driftgauge.operators.series import cut_into_runs, n_tasks_for
from driftgauge.storage.sinks import overwrite_table
from driftgauge.storage.workspace import checkpoint_rows, stage_to_parquet

# Sentinel values that digital thermometers report after a power loss and when disconnected, respectively.
FAULT_CODES = (85.0, -127.0)
QC_FLAGS = ("reset", "fault_code", "repeat", "stuck", "spike", "accepted")

_LINE_KEYS = ["file_id", "line_no"]


def _explode_readings(profiles_df: DataFrame) -> DataFrame:
    exploded_df = profiles_df.select(
        *profiles_df.drop("temps").columns,
        F.posexplode_outer("temps").alias("level", "temp"),
    )
    return exploded_df.where(F.col("temp").isNotNull())


def _build_level_lookup(
    faults_df: DataFrame, keys: list[str], output_col: str
) -> LookupTable:
    return LookupTable.of(
        faults_df.groupBy(*keys).agg(F.collect_set("level").alias(output_col)), keys
    )


def _find_duplicate_levels(profiles_df: DataFrame) -> LookupTable:
    """Find the levels at which each line duplicates an earlier one. Only samples sharing an instant are exploded."""
    instant_keys = ["file_id", "instant"]
    duplicate_instants = LookupTable.of(
        profiles_df.groupBy(*instant_keys)
        .count()
        .where(F.col("count") > 1)
        .drop("count"),
        instant_keys,
    )
    keys = [*instant_keys, "level", "temp"]
    candidates_df = _explode_readings(
        checkpoint_rows(
            duplicate_instants.attach(
                profiles_df.where(duplicate_instants.may_match()),
                slice_by=line_block_id(),
            )
        )
    )
    first_occurrences = LookupTable.of(
        candidates_df.groupBy(*keys).agg(F.min("line_no").alias("first_line")), keys
    )
    duplicates_df = first_occurrences.attach(
        candidates_df, slice_by=line_block_id()
    ).where(F.col("first_line") < F.col("line_no"))
    return _build_level_lookup(duplicates_df, _LINE_KEYS, "repeated_levels")


def _screening_flag() -> Column:
    """Return the first flag preceding "spike" in `QC_FLAGS` that applies to a screened reading, or null."""
    return (
        F.when(F.col("is_reset"), "reset")
        .when(F.col("temp").isin(*FAULT_CODES), "fault_code")
        .when(F.array_contains("repeated_levels", F.col("level")), "repeat")
        .when(F.array_contains("stuck_levels", F.col("level")), "stuck")
    )


def annotate_samples(sensors: SensorData) -> DataFrame:
    """Return every sample with its `temps`, `is_reset`, and arrays of its repeated, stuck and spike levels.

    A *reset* reading is affected by a clock reset (see `find_clock_resets`), a *repeat* duplicates the channel,
    instant and value of a reading on an earlier line, and a *stuck* reading falls on a day from `find_stuck_days`.
    These checks run on all readings. Spike detection then runs once on the readings that remain unflagged.
    """
    date = F.col("local_day").alias("date")
    parsed_df = samples(sensors.where(has_channels())).select(
        "file_id", *TIME_ORDER, date, temperatures_by_level().alias("temps")
    )
    profiles_df = stage_to_parquet(parsed_df, "profiles")

    resets_df = (
        find_clock_resets(profiles_df)
        .groupBy("file_id", "plausible_from")
        .agg(F.min("line_no").alias("reset_line"))
    )
    is_reset = (F.col("line_no") >= F.col("reset_line")) & (
        F.col("instant") < F.col("plausible_from")
    )
    daily_aggs = [
        F.count("*").alias("n_readings"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
    ]
    stuck_days_df = find_stuck_days(
        _explode_readings(profiles_df).groupBy(*CHANNEL_DAY_KEYS).agg(*daily_aggs),
        sensors.catalog,
    )
    fault_lookups = [
        LookupTable.of(resets_df, ["file_id"]),
        _find_duplicate_levels(profiles_df),
        _build_level_lookup(stuck_days_df, ["file_id", "date"], "stuck_levels"),
    ]
    # Few samples have faults, so pre-filter the candidates and let the rest bypass the joins.
    is_candidate = reduce(
        operator.or_, (lookup.may_match() for lookup in fault_lookups)
    )
    candidates_df = profiles_df.where(is_candidate)
    for lookup in fault_lookups:
        candidates_df = lookup.attach(
            candidates_df if lookup.fits_broadcast else checkpoint_rows(candidates_df),
            "left",
            line_block_id(),
        )
    annotated_df = candidates_df.withColumn("is_reset", is_reset).drop(
        "reset_line", "plausible_from"
    )
    screened_df = stage_to_parquet(
        annotated_df.unionByName(
            profiles_df.where(~is_candidate), allowMissingColumns=True
        ),
        "screened-samples",
    )

    run_readings_df = _explode_readings(
        cut_into_runs(screened_df.drop("date"), "file_id", TIME_ORDER)
    )
    unflagged_df = run_readings_df.where(_screening_flag().isNull()).select(
        "file_id", "run", *TIME_ORDER, "level", "temp"
    )
    return _build_level_lookup(
        find_spikes(unflagged_df), _LINE_KEYS, "spike_levels"
    ).attach_sparse(screened_df)


def flag_readings(annotated_df: DataFrame) -> DataFrame:
    """Explode the output of `annotate_samples` into readings, each with the first matching flag in `QC_FLAGS`."""
    flag = (
        _screening_flag()
        .when(F.array_contains("spike_levels", F.col("level")), "spike")
        .otherwise("accepted")
    )
    return _explode_readings(annotated_df).withColumn("flag", flag)


def run_quality_control(
    sensors: SensorData, quarantine_path: str, statistics_path: str
) -> DataFrame:
    """Overwrite the quarantine and daily statistics tables, and return the statistics.

    Rejected readings are quarantined, and temperature statistics use only accepted readings. The statistics
    table has one row per file, local day and channel with at least one reading, including counts per flag.
    """
    annotated_df = annotate_samples(sensors)
    is_accepted = F.col("flag") == "accepted"
    channel = channel_at().alias("channel")
    quarantine_df = sensors.catalog.attach(
        flag_readings(annotated_df).where(~is_accepted), slice_by=line_block_id()
    )
    overwrite_table(
        quarantine_df.select(
            "source_file", "line_no", channel, "instant", "temp", "flag"
        ),
        quarantine_path,
    )

    # Repartition by file and month so that one shuffle serves both the metadata join and the aggregation.
    partition_keys = ["file_id", "month"]
    with_month_df = annotated_df.withColumn("month", F.trunc("date", "month"))
    file_months_df = sensors.catalog.attach(
        with_month_df.select(*partition_keys).distinct()
    )
    metadata_df = file_months_df.select(*partition_keys, "source_file", "channel_names")
    enriched_df = with_month_df.repartition(
        n_tasks_for(sensors.lines), *partition_keys
    ).join(metadata_df.hint("merge"), partition_keys)
    accepted_temp = F.when(is_accepted, F.col("temp"))
    agg_funcs = {"mean": F.avg, "min": F.min, "max": F.max, "var": F.var_samp}
    # Sort for reproducible results: floating-point rounding in the variance depends on row order.
    daily_stats_df = (
        flag_readings(enriched_df.sortWithinPartitions(*_LINE_KEYS))
        .groupBy(*partition_keys, "source_file", "date", channel)
        .agg(
            F.count("*").alias("n_readings"),
            *(
                F.count_if(F.col("flag") == flag).alias(f"n_{flag}")
                for flag in QC_FLAGS
            ),
            *(
                agg_func(accepted_temp).alias(f"{name}_temp")
                for name, agg_func in agg_funcs.items()
            ),
        )
    )
    return overwrite_table(daily_stats_df.drop(*partition_keys), statistics_path)
