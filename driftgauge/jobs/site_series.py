"""Build a daily depth series for each site from per-file predictions and manual measurements."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftgauge.functions.depths import clip_at_zero, deterministic_mean
from driftgauge.models.forest import PREDICTION_COLUMN
from driftgauge.operators.sheet import DEPTH_COLUMN

MAX_INTERPOLATED_DAYS = 7


def _interpolate(start: Column, end: Column, fraction: Column) -> Column:
    return start + (end - start) * fraction


def _interpolate_gaps(daily: DataFrame) -> DataFrame:
    """Fill short date gaps with rows that have `n_files` = 0 and a linearly interpolated `model_cm`."""
    by_date = Window.partitionBy("site_key").orderBy("date")
    gap = F.col("gap")
    step = F.col("step")
    n_missing = F.when(gap - 1 <= MAX_INTERPOLATED_DAYS, gap - 1).otherwise(0)
    model_cm = F.when(
        step > 0, _interpolate(F.col("model_cm"), F.col("next_cm"), step / gap)
    ).otherwise(F.col("model_cm"))
    return (
        daily.withColumns(
            {
                "gap": F.datediff(F.lead("date").over(by_date), "date"),
                "next_cm": F.lead("model_cm").over(by_date),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), n_missing)))
        .select(
            "site_key",
            F.date_add("date", step).alias("date"),
            F.when(step > 0, 0).otherwise(F.col("n_files")).alias("n_files"),
            model_cm.alias("model_cm"),
        )
    )


def build_site_depth_series(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the mean predicted depth per `site_key` and `date`, bias-corrected using the labels.

    Gaps of up to a week are interpolated. A labelled day is an *anchor*, where `offset_cm` is the measured depth minus
    the modelled depth. Offsets are linearly interpolated between anchors; outside their range, the nearest one is used.
    `depth_cm` is the modelled depth plus the offset, floored at 0. All windows are partitioned by site.
    """
    key_columns = ["site_key", "date"]
    modelled = predictions.groupBy(*key_columns).agg(
        F.count("*").alias("n_files"),
        deterministic_mean(F.col(PREDICTION_COLUMN)).alias("model_cm"),
    )
    measured = labels.groupBy(*key_columns).agg(
        deterministic_mean(F.col(DEPTH_COLUMN)).alias("measured_cm")
    )

    residual = F.col("measured_cm") - F.col("model_cm")
    anchor = F.when(residual.isNotNull(), F.struct("date", residual.alias("offset")))
    nearest_anchors = {
        name: F.last(anchor, ignorenulls=True).over(
            Window.partitionBy("site_key").orderBy(order)
        )
        for name, order in {"earlier": F.asc("date"), "later": F.desc("date")}.items()
    }
    fraction = F.try_divide(
        F.datediff("date", "earlier.date"), F.datediff("later.date", "earlier.date")
    )
    offsets = F.col("earlier.offset"), F.col("later.offset")
    return (
        _interpolate_gaps(modelled)
        .join(measured, key_columns, "left")
        .withColumns(nearest_anchors)
        .withColumn(
            "offset_cm",
            F.coalesce(_interpolate(*offsets, fraction), *offsets, F.lit(0.0)),
        )
        .withColumn("depth_cm", clip_at_zero(F.col("model_cm") + F.col("offset_cm")))
        .drop(*nearest_anchors)
    )
