"""Iterative sigma clipping of readings, applied to all channels at once."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftgauge.operators.catalog import SensorData
from driftgauge.operators.lines import line_block_id, extract_readings, samples
from driftgauge.operators.lookup import LookupTable
from driftgauge.storage.workspace import checkpoint_rows, checkpoint_with_metrics

_CHANNEL_KEYS = ["file_id", "level"]
_TOLERANCE = 1e-9


def _compute_channel_stats(readings_df: DataFrame) -> DataFrame:
    return readings_df.groupBy(*_CHANNEL_KEYS).agg(
        F.count("*").alias("n_kept"),
        F.avg("temp").alias("mean_temp"),
        F.stddev_samp("temp").alias("sd_temp"),
        F.min("temp").alias("min_temp"),
        F.max("temp").alias("max_temp"),
        F.coalesce(F.max("n_readings"), F.count("*")).alias("n_readings"),
    )


def sigma_clip(
    sensors: SensorData, n_sigmas: float = 3.0, max_passes: int = 5
) -> DataFrame:
    """Compute per-channel statistics after iteratively removing outliers from the remaining readings.

    `n_passes` counts the passes that removed at least one reading. Readings are parsed once and packed
    into bounded-size arrays. A channel's minimum and maximum show whether any outliers remain, so each
    pass explodes only the channels that have not converged.
    """

    def is_outlier(temp: Column) -> Column:
        deviation = F.abs(temp - F.col("mean_temp"))
        return F.coalesce(
            deviation > n_sigmas * F.col("sd_temp") + _TOLERANCE, F.lit(False)
        )

    has_outliers = is_outlier(F.col("min_temp")) | is_outlier(F.col("max_temp"))
    is_inlier = F.col("temp").between(
        F.col("min_temp"), F.col("max_temp")
    ) & ~is_outlier(F.col("temp"))
    blocks = extract_readings(samples(sensors)).groupBy(
        *_CHANNEL_KEYS, line_block_id(14).alias("block")
    )
    packed_df = checkpoint_rows(blocks.agg(F.collect_list("temp").alias("temps")))

    inliers_df = packed_df.select(
        *_CHANNEL_KEYS,
        F.explode("temps").alias("temp"),
        F.lit(None).alias("n_readings")
    )
    result_dfs = []
    for n_passes in range(max_passes + 1):
        needs_clipping = has_outliers & F.lit(n_passes < max_passes)
        stats_df, metrics = checkpoint_with_metrics(
            _compute_channel_stats(inliers_df), n_changing=F.count_if(needs_clipping)
        )
        result_dfs.append(
            stats_df.where(~needs_clipping).withColumn("n_passes", F.lit(n_passes))
        )
        if not metrics["n_changing"]:
            break
        unconverged = LookupTable.of(stats_df.where(needs_clipping), _CHANNEL_KEYS)
        exploded_df = unconverged.attach(packed_df, slice_by=F.col("block")).withColumn(
            "temp", F.explode("temps")
        )
        inliers_df = exploded_df.where(is_inlier)
    return reduce(DataFrame.union, result_dfs)
