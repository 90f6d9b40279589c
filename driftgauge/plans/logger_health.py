"""Plans for logger health: outages, spikes, fault codes and reporting coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgauge.config import LOCAL_TIMEZONE
from driftgauge.functions.times import MICROS_PER_SECOND, local_day
from driftgauge.jobs.quality_control import run_quality_control
from driftgauge.operators.catalog import channel_at, has_channels
from driftgauge.operators.clipping import sigma_clip
from driftgauge.operators.faults import (
    TIME_ORDER,
    find_clock_resets,
    find_spikes,
    find_stuck_days,
)
from driftgauge.operators.lines import line_block_id, temperatures_by_level, samples
from driftgauge.operators.lookup import LookupTable
from driftgauge.operators.medians import compute_exact_medians
from driftgauge.operators.rollup import aggregate_daily_readings
from driftgauge.operators.series import cut_into_runs, with_neighbours
from driftgauge.plans.common import load_sensors
from driftgauge.storage.workspace import scratch_path, stage_to_parquet

OUTAGE_FACTOR = 3

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8 percent.
_SKETCH_BITS = 14


def logger_outages(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Find gaps over three times a file's median sampling interval, and count the full days missing in each."""
    sensors = load_sensors(spark, data_dir)
    zone = sensors.settings.zone_named(zone)
    runs = cut_into_runs(
        samples(sensors).select("file_id", *TIME_ORDER), "file_id", TIME_ORDER
    )
    gaps = with_neighbours(
        runs, ["file_id"], TIME_ORDER, "instant", keep=F.col("after") > F.col("instant")
    ).withColumn("value", F.unix_micros("after") - F.unix_micros("instant"))

    median_gaps = compute_exact_medians(gaps, ["file_id"], slice_by=F.col("run"))
    median_gaps = sensors.catalog.attach(median_gaps).select(
        "file_id", "source_file", "median"
    )
    days_apart = F.datediff(
        local_day(F.col("after"), zone), local_day(F.col("instant"), zone)
    )
    return (
        LookupTable.of(median_gaps, ["file_id"])
        .attach(gaps, slice_by=F.col("run"))
        .where(F.col("value") > OUTAGE_FACTOR * F.col("median"))
        .select(
            "source_file",
            F.col("instant").alias("silent_from"),
            F.col("after").alias("silent_to"),
            (F.col("value") / MICROS_PER_SECOND).alias("gap_seconds"),
            (F.col("median") / MICROS_PER_SECOND).alias("usual_seconds"),
            F.greatest(days_apart - 1, F.lit(0)).alias("n_lost_days"),
        )
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings more than 20 degrees above, or below, both the previous and the next reading."""
    sensors = load_sensors(spark, data_dir).where(has_channels())
    # Shuffle whole samples first, then explode them into channels.
    profiles = samples(sensors).select(
        "file_id", *TIME_ORDER, temperatures_by_level().alias("temps")
    )
    series = (
        cut_into_runs(profiles, "file_id", TIME_ORDER)
        .select(
            "file_id",
            "run",
            *TIME_ORDER,
            F.posexplode_outer("temps").alias("level", "temp"),
        )
        .where(F.col("temp").isNotNull())
    )
    return sensors.catalog.attach(find_spikes(series), slice_by=line_block_id()).select(
        "source_file",
        channel_at().alias("channel"),
        "line_no",
        "instant",
        "temp",
        F.col("before").alias("temp_before"),
        F.col("after").alias("temp_after"),
    )


def clock_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clock resets: samples dated over 30 days before both the preceding and the first sample in the file."""
    sensors = load_sensors(spark, data_dir)
    resets = find_clock_resets(
        stage_to_parquet(samples(sensors).select("file_id", *TIME_ORDER), "times")
    )
    return sensors.catalog.attach(resets, slice_by=line_block_id()).select(
        "source_file",
        "line_no",
        "instant",
        F.col("before").alias("instant_before"),
        "days_back",
    )


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channels that stay constant all day while a lower one varies. A model would treat them as snow-covered."""
    sensors = load_sensors(spark, data_dir)
    return (
        find_stuck_days(aggregate_daily_readings(sensors), sensors.catalog)
        .groupBy("source_file", channel_at().alias("channel"))
        .agg(
            F.count("*").alias("n_days"),
            F.min("date").alias("first_day"),
            F.max("date").alias("last_day"),
        )
    )


def quality_control_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag every reading, quarantine the faulty ones, and publish daily statistics of the rest."""
    output_root = output_dir or scratch_path(spark, "quality-control")
    return run_quality_control(
        load_sensors(spark, data_dir),
        f"{output_root}/flagged_readings",
        f"{output_root}/daily_statistics",
    )


def sigma_clipped_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's temperature statistics after sigma clipping outliers such as fault codes."""
    sensors = load_sensors(spark, data_dir)
    return sensors.catalog.attach(sigma_clip(sensors)).select(
        "source_file",
        channel_at().alias("channel"),
        "n_readings",
        F.col("n_passes").alias("n_rounds"),
        "n_kept",
        "mean_temp",
        "sd_temp",
        "min_temp",
        "max_temp",
    )


def approx_reporting_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of reporting sites and samples per day, per month and overall.

    HyperLogLog sketches are built once, at daily grain, then merged for the monthly and overall counts.
    """
    sensors = load_sensors(spark, data_dir).where(F.col("site_key").isNotNull())
    # Join site keys to a narrow timestamp projection, in case they are too large to broadcast.
    timestamps = samples(sensors).select(
        "file_id", "instant", "local_day", line_block_id().alias("block")
    )
    site_keys = LookupTable.of(
        sensors.catalog.table.select("file_id", "site_key"), ["file_id"]
    )
    daily_sketches = (
        site_keys.attach(
            (
                timestamps
                if site_keys.fits_broadcast
                else stage_to_parquet(timestamps, "times")
            ),
            slice_by=F.col("block"),
        )
        .groupBy("local_day")
        .agg(
            F.count("*").alias("n_samples"),
            F.hll_sketch_agg("site_key", _SKETCH_BITS).alias("sites"),
            F.hll_sketch_agg(F.xxhash64("site_key", "instant"), _SKETCH_BITS).alias(
                "site_instants"
            ),
        )
    )
    day = F.col("local_day").cast("string")
    periods = F.map_from_arrays(
        F.lit(["day", "month", "all"]),
        F.array(day, F.substring(day, 1, 7), F.lit("all")),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period"))
        .groupBy("grain", "period")
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.hll_sketch_estimate(F.hll_union_agg("sites")).alias("approx_sites"),
            F.hll_sketch_estimate(F.hll_union_agg("site_instants")).alias(
                "approx_site_instants"
            ),
        )
    )
