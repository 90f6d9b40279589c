"""Validate files against a preset and report rejection reasons. A faulty file never fails a job."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgauge.config import Preset
from driftgauge.operators.catalog import (
    SensorData,
    has_all_heights,
    has_channels,
    has_header,
    has_time_column,
)
from driftgauge.operators.lines import parse_lines, explode_suspect_cells
from driftgauge.operators.lookup import LookupTable
from driftgauge.operators.rollup import FAULT_COUNT_COLUMNS, has_faults


def file_rejection_reason(
    strict: bool, any_overlong: Column, any_bad_time: Column, any_bad_cell: Column
) -> Column:
    """Return the first reason to reject a catalog row's file, or null if there is none.

    A file is *readable* if it passes the non-strict checks, and *clean* if it also passes the strict ones.
    """
    is_strict = F.lit(strict)
    return (
        F.when(~has_header() | any_overlong, "unreadable")
        .when(~has_time_column(), "missing_timestamp")
        .when(is_strict & any_bad_time, "bad_timestamp")
        .when(~has_channels(), "no_channels")
        .when(is_strict & any_bad_cell, "non_numeric_channel")
        .when(is_strict & ~has_all_heights(), "bad_height")
    )


def header_is_usable(strict: bool) -> Column:
    """Return whether a catalog row's file passes the header checks."""
    return file_rejection_reason(
        strict, F.lit(False), F.lit(False), F.lit(False)
    ).isNull()


def filter_usable_channel_days(
    days: DataFrame, catalog: LookupTable, preset: Preset
) -> DataFrame:
    """Return the dated channel days of the files that a preset accepts, joined to their catalog columns.

    Adds `is_dropped` to flag channels with a bad cell anywhere in their file. `days` must cover every
    line of the files it contains. The result is partitioned by file.
    """
    file_window = Window.partitionBy("file_id")
    channel_window = Window.partitionBy("file_id", "level")
    flagged_days = days.withColumns(
        {
            f"file_{name}": F.max(name).over(file_window) > 0
            for name in FAULT_COUNT_COLUMNS
        }
    ).withColumn(
        "is_dropped",
        (
            F.lit(False)
            if preset.strict
            else F.max("n_bad_cells").over(channel_window) > 0
        ),
    )
    rejection_reason = file_rejection_reason(
        preset.strict, *(F.col(f"file_{name}") for name in FAULT_COUNT_COLUMNS)
    )
    return catalog.attach(flagged_days).where(
        rejection_reason.isNull() & F.col("date").isNotNull()
    )


def filter_clean_files(sensors: SensorData) -> SensorData:
    """Keep only clean files for sample-level processing. Requires a separate pass over the lines."""
    candidates = sensors.where(header_is_usable(strict=True))
    is_faulty = F.col("is_overlong") | F.col("is_bad_time") | F.col("is_bad_cell")
    cells_by_file = explode_suspect_cells(parse_lines(candidates)).groupBy("file_id")
    faulty_files = cells_by_file.agg(F.bool_or(is_faulty).alias("is_faulty")).where(
        "is_faulty"
    )
    clean_files = candidates.catalog.table.join(faulty_files, "file_id", "left_anti")
    return replace(sensors, catalog=LookupTable.of(clean_files, ["file_id"]))


def audit_files(
    days: DataFrame, catalog: LookupTable, preset: Preset, *extra_columns: str
) -> DataFrame:
    """Return the status of each file in a labelled catalog: `ok`, or the first reason the job skips it.

    `days` must be the output of `channel_days` or `aggregate_daily_faults` and cover at least the
    labelled files. `extra_columns` names additional catalog columns to keep.
    """
    is_first_channel_of_day = F.col("date").isNotNull() & (F.col("level") == 0)
    n_labels = F.size(F.filter("labels", lambda label: label["date"] == F.col("date")))
    file_stats = (
        catalog.attach(days.where(is_first_channel_of_day | has_faults()))
        .groupBy("file_id")
        .agg(
            *(F.max(name).alias(name) for name in FAULT_COUNT_COLUMNS),
            F.count_if(is_first_channel_of_day).alias("n_days"),
            F.sum(F.when(is_first_channel_of_day, n_labels)).alias("n_matches"),
        )
    )
    status = F.coalesce(
        F.when(F.col("site_key").isNull() & ~F.col("is_auxiliary"), "no_site_id"),
        F.when(F.col("labels").isNull(), "no_truth"),
        file_rejection_reason(
            preset.strict, *(F.col(name) > 0 for name in FAULT_COUNT_COLUMNS)
        ),
        F.when(F.col("n_matches") > 0, "ok").otherwise("no_matching_dates"),
    )
    is_ok = F.col("status") == "ok"
    return (
        catalog.table.join(file_stats, "file_id", "left")
        .withColumn("status", status)
        .select(
            "source_file",
            "site_id",
            "status",
            F.when(is_ok, F.col("n_matches")).otherwise(0).alias("n_training_rows"),
            F.when(is_ok, F.col("n_days")).otherwise(0).alias("n_scored_days"),
            *extra_columns,
        )
    )
