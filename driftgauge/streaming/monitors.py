"""Streaming aggregations keyed by file, site or label. Each also works in batch mode.

Lines are parsed using only their layout and aggregated by `file_id`. Names are joined after aggregation.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgauge.functions.cells import is_non_blank
from driftgauge.functions.times import MICROS_PER_HOUR
from driftgauge.operators.catalog import SensorData, channel_at, height_at
from driftgauge.operators.lines import (
    explode_channel_cells,
    is_first_cell,
    parse_lines,
    extract_readings,
    samples,
    explode_suspect_cells,
)
from driftgauge.operators.rollup import FAULT_COUNT_COLUMNS, mean_temp
from driftgauge.operators.screening import file_rejection_reason
from driftgauge.operators.sheet import DEPTH_COLUMN
from driftgauge.operators.training import has_site_labels, labels_for_date
from driftgauge.storage.aggregate_table import BatchId
from driftgauge.streaming.runner import LiveTable, start
from driftgauge.streaming.unlisted import REPLAY, PendingLineBuffer

LATE_AFTER_HOURS = 48

_HEALTH_COUNT_COLUMNS = [
    "n_lines",
    "n_samples",
    "n_bad_times",
    "n_bad_cells",
    "n_overlong",
    "n_late",
]
_LABEL_KEYS = ["source_file", "slot", "channel", "date", DEPTH_COLUMN]
_LOAD_COUNT_COLUMNS = ["n_lines", "n_replayed", "n_samples", "n_readings"]


def file_health(sensors: SensorData) -> DataFrame:
    """Count lines, faults and late samples per file, and flag whether the file is clean so far."""
    once_per_line = is_first_cell()
    delay_micros = F.unix_micros("received_at") - F.unix_micros("instant")
    counts_df = (
        explode_suspect_cells(
            parse_lines(sensors).withColumn(
                "is_late", delay_micros > LATE_AFTER_HOURS * MICROS_PER_HOUR
            )
        )
        .groupBy("file_id")
        .agg(
            F.count_if(once_per_line).alias("n_lines"),
            F.count_if(once_per_line & F.col("is_sample")).alias("n_samples"),
            F.count_if(once_per_line & F.col("is_bad_time")).alias("n_bad_times"),
            F.count_if("is_bad_cell").alias("n_bad_cells"),
            F.count_if(once_per_line & F.col("is_overlong")).alias("n_overlong"),
            F.count_if(once_per_line & F.col("is_late")).alias("n_late"),
            F.max("instant").alias("last_sample_at"),
        )
    )
    is_clean = file_rejection_reason(
        True, *(F.col(name) > 0 for name in FAULT_COUNT_COLUMNS)
    ).isNull()
    return sensors.catalog.attach(counts_df).select(
        "source_file",
        *_HEALTH_COUNT_COLUMNS,
        "last_sample_at",
        is_clean.alias("is_clean"),
    )


def _merge_health_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy("source_file").agg(
        *(F.sum(name).alias(name) for name in _HEALTH_COUNT_COLUMNS),
        F.max("last_sample_at").alias("last_sample_at"),
        F.bool_and("is_clean").alias("is_clean"),
    )


def _get_latest_per_site(rows: DataFrame) -> DataFrame:
    latest_reading = F.max(F.struct("instant", "source_file", "line_no", "temp")).alias(
        "newest"
    )
    fields = (
        f"newest.{name}" for name in ("instant", "temp", "source_file", "line_no")
    )
    return (
        rows.groupBy("site_key", "channel", "height_m")
        .agg(latest_reading)
        .select("site_key", "channel", "height_m", *fields)
    )


def latest_profile(sensors: SensorData) -> DataFrame:
    """Return the latest reading per site and channel, breaking ties by greatest file name, then `line_no`."""
    per_file_df = (
        extract_readings(samples(sensors.where(F.col("site_key").isNotNull())))
        .groupBy("file_id", "level")
        .agg(F.max(F.struct("instant", "line_no", "temp")).alias("newest"))
    )
    channel_columns = [channel_at().alias("channel"), height_at().alias("height_m")]
    return _get_latest_per_site(
        sensors.catalog.attach(per_file_df).select(
            "site_key", "source_file", *channel_columns, "newest.*"
        )
    )


def labelled_days(sensors: SensorData) -> DataFrame:
    """Aggregate `build_labelled_sensors` output per file, label and channel. Unlabelled days are not parsed."""
    samples_df = samples(
        sensors.where(has_site_labels()), F.col("labels.date").alias("label_dates")
    )
    daily_df = (
        extract_readings(
            samples_df.where(F.array_contains("label_dates", F.col("local_day")))
        )
        .groupBy("file_id", "level", F.col("local_day").alias("date"))
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("temp").alias("mean_temp"),
            F.min("temp").alias("min_temp"),
            F.max("temp").alias("max_temp"),
        )
    )
    return (
        sensors.catalog.attach(daily_df)
        .withColumn("label", F.explode(labels_for_date()))
        .withColumns(
            {
                "slot": F.col("label.slot"),
                "channel": channel_at(),
                DEPTH_COLUMN: F.col("label")[DEPTH_COLUMN],
            }
        )
        .select(*_LABEL_KEYS, "n_readings", "mean_temp", "min_temp", "max_temp")
    )


def _merge_labelled_day_aggregates(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_LABEL_KEYS).agg(
        F.sum("n_readings").alias("n_readings"),
        (F.sum(F.col("n_readings") * F.col("mean_temp")) / F.sum("n_readings")).alias(
            "mean_temp"
        ),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    )


def _aggregate_load_counts(sensors: SensorData, step: BatchId) -> DataFrame:
    """Count a batch's lines, samples and readings per listed file. `source_file` is null for non-sensor files."""
    line_counts_df = (
        sensors.lines.where(is_non_blank(F.col("line_text")))
        .groupBy("file_id")
        .agg(F.count("*").alias("n_lines"))
    )
    sample_stats_df = (
        explode_channel_cells(samples(sensors))
        .groupBy("file_id")
        .agg(
            F.count_if(is_first_cell()).alias("n_samples"),
            F.count("temp").alias("n_readings"),
            F.sum("temp").alias("sum_temp"),
        )
    )
    is_replayed = F.lit(step.source == REPLAY) & F.col("source_file").isNotNull()
    return (
        sensors.catalog.attach(
            line_counts_df.join(sample_stats_df, "file_id", "left"), "left"
        )
        .withColumn("n_replayed", F.when(is_replayed, F.col("n_lines")))
        .select("file_id", "source_file", *_LOAD_COUNT_COLUMNS, "sum_temp")
    )


def _merge_load_counts(parts: DataFrame) -> DataFrame:
    return parts.groupBy("file_id", "source_file").agg(
        *(F.sum(name).alias(name) for name in [*_LOAD_COUNT_COLUMNS, "sum_temp"])
    )


def start_file_health(
    sensors: SensorData, output_dir: str, trigger_interval: str | None = None
) -> LiveTable:
    """Start a stream that maintains `file_health`, to show which files will be rejected before the model runs."""
    return start(
        sensors,
        output_dir,
        lambda batch, _: file_health(batch),
        _merge_health_aggregates,
        trigger_interval,
    )


def start_latest_profile(
    sensors: SensorData, output_dir: str, trigger_interval: str | None = None
) -> LiveTable:
    """Start a stream that maintains `latest_profile`."""

    def drop_tiebreaker(rows: DataFrame) -> DataFrame:
        return rows.drop("line_no")

    return start(
        sensors,
        output_dir,
        lambda batch, _: latest_profile(batch),
        _get_latest_per_site,
        trigger_interval,
        drop_tiebreaker,
    )


def start_labelled_days(
    sensors: SensorData, output_dir: str, trigger_interval: str | None = None
) -> LiveTable:
    """Start a stream that maintains `labelled_days`."""
    return start(
        sensors,
        output_dir,
        lambda batch, _: labelled_days(batch),
        _merge_labelled_day_aggregates,
        trigger_interval,
    )


def start_load_ledger(
    list_files: Callable[[], SensorData],
    output_dir: str,
    trigger_interval: str | None = None,
) -> LiveTable:
    """Start a stream that counts every non-blank line by `file_id`, calling `list_files` for each micro-batch.

    `status` is "loaded" for a sensor file, "ignored" for any other listed file, and "held" until a file is listed.
    """
    sensors = list_files()
    buffer = PendingLineBuffer(sensors.catalog.table.sparkSession, output_dir)

    def build_ledger(loaded_df: DataFrame) -> DataFrame:
        pending_by_file = (
            buffer.waiting().where(is_non_blank(F.col("line_text"))).groupBy("file_id")
        )
        return (
            loaded_df.withColumn(
                "status",
                F.when(F.col("source_file").isNull(), "ignored").otherwise("loaded"),
            )
            .unionByName(
                pending_by_file.agg(
                    F.count("*").alias("n_lines"), F.lit("held").alias("status")
                ),
                allowMissingColumns=True,
            )
            .fillna(0, _LOAD_COUNT_COLUMNS)
            .select(
                "file_id",
                "source_file",
                "status",
                *_LOAD_COUNT_COLUMNS,
                mean_temp().alias("mean_temp"),
            )
        )

    return start(
        sensors,
        output_dir,
        _aggregate_load_counts,
        _merge_load_counts,
        trigger_interval,
        build_ledger,
        list_files,
    )
