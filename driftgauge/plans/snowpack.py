"""Snowpack analyses derived directly from temperatures, without labels or a model.

Snow insulates, so a buried sensor has a small daily range, while an exposed one tracks the air temperature.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftgauge.config import DAMPED_RANGE_THRESHOLD, EXTENDED, MIN_READINGS_FOR_RANGE
from driftgauge.operators.catalog import channel_at, height_at
from driftgauge.operators.features import build_usable_channel_days
from driftgauge.operators.lines import temperatures_by_level, extract_readings, samples
from driftgauge.operators.rollup import (
    mean_gradient,
    aggregate_daily_readings,
    temp_range,
)
from driftgauge.operators.series import n_tasks_for
from driftgauge.operators.sheet import DEPTH_COLUMN
from driftgauge.operators.training import labels_for_date
from driftgauge.plans.common import TOLERANCE, load_labelled, load_sensors
from driftgauge.storage.workspace import checkpoint_rows


def damped_range_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily depth as the height where the temperature range reaches half that of the top sensor.

    The measured depth is included for comparison.
    """
    sensors = load_labelled(spark, data_dir)
    above_ground = sensors.catalog.attach(
        aggregate_daily_readings(sensors, min_readings=MIN_READINGS_FOR_RANGE)
    ).where(height_at() >= 0)
    ranges_by_level = F.sort_array(
        F.collect_list(F.struct("level", temp_range().alias("range")))
    )
    daily_profiles = above_ground.groupBy("file_id", "date").agg(
        ranges_by_level.alias("swings")
    )

    ranges = F.col("swings")
    exposed_index = F.col("exposed")
    is_exposed = F.transform(
        ranges, lambda channel: channel["range"] >= F.col("air_range") / 2
    )
    height_below = F.get("channel_heights", F.get(ranges, exposed_index - 1)["level"])
    estimated_depth = F.when(exposed_index == 0, 0.0).otherwise(
        100 * (height_at() + height_below) / 2
    )
    measured_total = F.aggregate(
        labels_for_date(), F.lit(0.0), lambda acc, label: acc + label[DEPTH_COLUMN]
    )
    return (
        sensors.catalog.attach(daily_profiles.where(F.size(ranges) >= 2))
        .withColumn("air_range", F.element_at(ranges, -1)["range"])
        .withColumn("exposed", (F.array_position(is_exposed, True) - 1).cast("int"))
        .withColumn("level", F.get(ranges, exposed_index)["level"])
        .select(
            "source_file",
            "date",
            F.size(ranges).alias("n_channels"),
            "air_range",
            channel_at().alias("exposed_channel"),
            estimated_depth.alias("estimated_depth_cm"),
            F.try_divide(measured_total, F.size(labels_for_date())).alias(
                "measured_depth_cm"
            ),
        )
    )


def steepest_gradient_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's steepest gradient between adjacent sensors, an indicator of the snow surface height."""
    abs_gradient = F.abs(mean_gradient())
    day_window = Window.partitionBy("file_id", "date")
    is_steepest = F.col("steepest") - abs_gradient <= TOLERANCE
    return (
        build_usable_channel_days(load_sensors(spark, data_dir), EXTENDED)
        .where(F.col("n_gradients") > 0)
        .withColumns(
            {
                "n_layers": F.count("*").over(day_window),
                "steepest": F.max(abs_gradient).over(day_window),
            }
        )
        .withColumn(
            "chosen_level", F.min(F.when(is_steepest, F.col("level"))).over(day_window)
        )
        .where(F.col("level") == F.col("chosen_level"))
        .select(
            "source_file",
            "date",
            F.col("n_layers").cast("int"),
            channel_at().alias("lower_channel"),
            channel_at(1).alias("upper_channel"),
            mean_gradient().alias("mean_gradient"),
            ((height_at() + height_at(1)) / 2).alias("mid_height_m"),
        )
    )


def sensor_burial_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's burial periods: runs of consecutive days with a damped temperature range."""
    sensors = load_sensors(spark, data_dir)
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    channel_window = Window.partitionBy("file_id", "level").orderBy("date")
    burial_periods = (
        aggregate_daily_readings(sensors, min_readings=MIN_READINGS_FOR_RANGE)
        .where(temp_range() <= DAMPED_RANGE_THRESHOLD)
        .withColumn("spell", F.unix_date("date") - F.row_number().over(channel_window))
        .groupBy("file_id", "level", "spell")
        .agg(
            F.min("date").alias("start_day"),
            F.max("date").alias("end_day"),
            F.count("*").cast("int").alias("n_days"),
            (F.sum("sum_temp") / F.sum("n_readings")).alias("mean_temp"),
        )
    )
    return sensors.catalog.attach(burial_periods).select(
        "source_file",
        channel_at().alias("channel"),
        "start_day",
        "end_day",
        "n_days",
        "mean_temp",
    )


def _is_nearer_first_centroid(x: Column, centroids: tuple[float, float]) -> Column:
    return F.abs(x - centroids[0]) <= F.abs(x - centroids[1])


def burial_regime_clusters(
    spark: SparkSession, data_dir: str, max_passes: int = 50
) -> DataFrame:
    """Cluster all channel days into damped and exposed regimes without a fixed threshold.

    Runs k-means (k=2) on log1p of the daily range, with initial centroids 0 and 2. MLlib's k-means
    does not accept initial centroids. Each iteration is one small aggregation over the distinct ranges.
    """
    sensors = load_sensors(spark, data_dir)
    daily_stats = aggregate_daily_readings(sensors, min_readings=MIN_READINGS_FOR_RANGE)
    points = checkpoint_rows(
        daily_stats.select(
            "file_id", "level", "date", temp_range().alias("daily_range")
        )
    )
    range_counts = checkpoint_rows(points.groupBy("daily_range").count())
    log_range = F.log1p("daily_range")

    centroids, n_damped = (0.0, 2.0), -1
    for _ in range(max_passes):
        is_damped = _is_nearer_first_centroid(log_range, centroids)
        weights = [
            F.when(in_cluster, F.col("count")) for in_cluster in (is_damped, ~is_damped)
        ]
        new_centroids = [
            F.coalesce(F.sum(log_range * w) / F.sum(w), F.lit(c))
            for w, c in zip(weights, centroids)
        ]
        prev_n_damped = n_damped
        n_damped, *centroids = range_counts.agg(
            F.sum(weights[0]), *new_centroids
        ).first()
        # A single threshold separates the clusters, so an unchanged count means no point was reassigned.
        if n_damped == prev_n_damped:
            break

    return sensors.catalog.attach(points).select(
        "source_file",
        channel_at().alias("channel"),
        "date",
        "daily_range",
        F.when(is_damped, "damped").otherwise("exposed").alias("regime"),
        F.when(is_damped, centroids[0]).otherwise(centroids[1]).alias("centre"),
    )


def site_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily profile per site, deduplicating readings across overlapping downloads and copies.

    Keeps the last received reading per channel and timestamp, breaking ties by greatest file name and
    line number. Samples are shuffled once, by site and day, before being exploded into readings.
    """
    sensors = load_sensors(spark, data_dir).where(F.col("site_key").isNotNull())
    partition_keys = ["site_key", "date"]
    sort_keys = ["received_at", "source_file", "line_no"]
    deduplicated = (
        samples(sensors, "site_key", "source_file")
        .withColumnRenamed("local_day", "date")
        .select(
            *partition_keys,
            *sort_keys,
            "instant",
            "channel_names",
            temperatures_by_level().alias("temps"),
        )
        .repartition(n_tasks_for(sensors.lines), *partition_keys)
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy(*partition_keys).orderBy(*sort_keys)
            ),
        )
        .select("*", F.posexplode_outer("temps").alias("level", "temp"))
        .where(F.col("temp").isNotNull())
        .groupBy(*partition_keys, channel_at().alias("channel"), "instant")
        .agg(
            F.max_by("temp", "rank").alias("kept"),
            F.count("*").alias("n_copies"),
            (F.min("temp") != F.max("temp")).alias("is_conflict"),
        )
    )
    return deduplicated.groupBy("site_key", "date", "channel").agg(
        F.count("*").alias("n_readings"),
        F.sum(F.col("n_copies") - 1).alias("n_dropped"),
        F.count_if("is_conflict").alias("n_conflicts"),
        F.avg("kept").alias("mean_temp"),
        F.min("kept").alias("min_temp"),
        F.max("kept").alias("max_temp"),
    )


def approx_temperature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide temperature extremes and quantiles per height and month using mergeable sketches."""
    quantiles = F.col("quantiles")
    return (
        extract_readings(samples(load_sensors(spark, data_dir)))
        .where(height_at().isNotNull())
        .groupBy(
            height_at().alias("height_m"), F.trunc("local_day", "month").alias("month")
        )
        .agg(
            F.count("*").alias("n_readings"),
            F.min("temp").alias("min_temp"),
            F.percentile_approx("temp", [0.01, 0.5, 0.99], 10_000).alias("quantiles"),
            F.max("temp").alias("max_temp"),
        )
        .withColumns({"p01": quantiles[0], "p50": quantiles[1], "p99": quantiles[2]})
        .select(
            "height_m",
            "month",
            "n_readings",
            "min_temp",
            "p01",
            "p50",
            "p99",
            "max_temp",
        )
    )
