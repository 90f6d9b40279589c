"""Plans for manual measurements: labels, data quality and coverage by the sensor files."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftgauge.functions.cells import is_missing, to_number
from driftgauge.functions.depths import clip_at_zero, mean_absolute_error, r_squared
from driftgauge.operators.lookup import LookupTable, hash_salt
from driftgauge.operators.medians import compute_exact_medians
from driftgauge.operators.rollup import count_daily_samples
from driftgauge.operators.sheet import DEPTH_COLUMN
from driftgauge.operators.totals import with_totals
from driftgauge.operators.training import has_site_labels
from driftgauge.plans.common import load_labelled, load_sensors, load_sheet
from driftgauge.storage.workspace import checkpoint_with_metrics

# A label is flagged as disputed if it differs from the monitor's recorded depth by more than this.
DISPUTE_THRESHOLD_CM = 50
# A difference this close to a multiple of 100 cm may be a mistyped hundreds digit.
TYPO_TOLERANCE_CM = 20


def depth_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheet's labels: one dated depth per site key and slot."""
    return load_sheet(spark, data_dir).labels()


def sheet_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet row's status and label count, plus lost or conflicting values for duplicate site keys."""
    sheet = load_sheet(spark, data_dir)
    depths = F.zip_with(
        "actual_cells",
        sheet.slot_dates,
        lambda cell, date: F.when(date.isNotNull(), to_number(cell)),
    )
    first_rows = sheet.first_rows().select(
        "site_key", F.col("row_no").alias("first_row_no"), depths.alias("first_numbers")
    )
    rows = LookupTable.of(first_rows, ["site_key"]).attach(
        sheet.rows.withColumn("numbers", depths),
        "left",
        slice_by=F.shiftright("row_no", 14),
    )
    n_depths = F.size(F.array_compact("numbers"))
    status = (
        F.when(F.col("site_key").isNull(), "no_key")
        .when(F.col("row_no") != F.col("first_row_no"), "repeated_key")
        .when(n_depths == 0, "no_labels")
        .otherwise("ok")
    )

    def count_flags_if_duplicate(flags: Column) -> Column:
        n_true = F.size(F.filter(flags, lambda flag: flag))
        return F.when(F.col("status") == "repeated_key", n_true).otherwise(0)

    conflict_flags = F.zip_with(
        "numbers", "first_numbers", lambda current, first: current != first
    )
    lost_flags = F.zip_with(
        "numbers",
        "first_numbers",
        lambda current, first: current.isNotNull() & first.isNull(),
    )
    return rows.withColumn("status", status).select(
        "row_no",
        "site_key",
        "first_row_no",
        "status",
        F.when(F.col("status") == "ok", n_depths).otherwise(0).alias("n_labels"),
        count_flags_if_duplicate(conflict_flags).alias("n_conflicts"),
        count_flags_if_duplicate(lost_flags).alias("n_lost"),
    )


def slot_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each slot's date, measurement completeness and snow depth statistics."""
    sheet = load_sheet(spark, data_dir)
    depth = F.col(DEPTH_COLUMN)
    cells, metrics = checkpoint_with_metrics(
        sheet.cells(), n_sites=F.count_if(F.col("slot") == 1)
    )
    counts = {
        "n_numbers": F.count(depth),
        "n_missing": F.count_if(is_missing(F.col("actual_text"))),
        "n_other": F.count_if(depth.isNull() & ~is_missing(F.col("actual_text"))),
        "n_snow_free": F.count_if(depth == 0),
    }
    slot_stats = cells.groupBy("slot").agg(
        *(count.alias(name) for name, count in counts.items()),
        F.avg(depth).alias("mean_cm"),
        F.max(depth).alias("max_cm"),
    )
    medians = compute_exact_medians(
        cells.withColumn("value", depth),
        ["slot"],
        slice_by=hash_salt("site_key"),
        max_group_size=metrics["n_sites"],
    )
    return (
        sheet.slots()
        .join(slot_stats, "slot", "left")
        .join(medians, "slot", "left")
        .fillna(0, list(counts))
        .select(
            "slot",
            "date",
            *counts,
            "mean_cm",
            F.col("median").alias("median_cm"),
            "max_cm",
        )
    )


def recorded_depth_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the monitors' recorded depths against the labels: overall, per slot and per site."""
    actual = F.col(DEPTH_COLUMN)
    recorded = F.col("recorded_cm")
    scopes = F.map_from_arrays(
        F.lit(["all", "slot", "site"]),
        F.array(F.lit("all"), F.col("slot").cast("string"), "site_key"),
    )
    return (
        load_sheet(spark, data_dir)
        .labels("recorded_cm")
        .where(recorded.isNotNull())
        .select(actual, recorded, F.explode(scopes).alias("scope", "scope_key"))
        .groupBy("scope", "scope_key")
        .agg(
            F.count("*").alias("n_pairs"),
            mean_absolute_error(actual, recorded).alias("mae_cm"),
            F.avg(recorded - actual).alias("bias_cm"),
            F.when(F.count("*") > 1, r_squared(actual, recorded)).alias("r2"),
        )
    )


def recorded_vs_actual_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recorded and measured depths for a scatter plot, with the endpoints of the identity line."""
    actual = F.col(DEPTH_COLUMN)
    recorded = F.col("recorded_cm")
    points = load_sheet(spark, data_dir).labels("recorded_cm").drop("site_id")
    return with_totals(
        points.withColumn("floored_cm", clip_at_zero(recorded)),
        axis_min=F.min(F.when(recorded.isNotNull(), F.least(actual, recorded))),
        axis_max=F.max(F.when(recorded.isNotNull(), F.greatest(actual, recorded))),
    )


def suspect_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels more than 50 cm from the monitor's recorded depth, and identify which value is likely wrong.

    `nearby_cm` is the mean of the site's previous and next undisputed labels. `suspect` names the value further
    from it: "label", "monitor", or "unknown" if inconclusive. `suggested_cm` is set only for a suspect label that
    is off by roughly a multiple of 100 cm, suggesting a mistyped hundreds digit, and is never negative.
    """
    label = F.col(DEPTH_COLUMN)
    recorded = F.col("recorded_cm")
    nearby = F.col("nearby_cm")
    is_disputed = F.coalesce(
        F.abs(label - recorded) > DISPUTE_THRESHOLD_CM, F.lit(False)
    )
    previous_label, next_label = (
        F.last(F.when(~is_disputed, label), ignorenulls=True).over(
            Window.partitionBy("site_key").orderBy(*order)
        )
        for order in ([F.asc("date"), F.asc("slot")], [F.desc("date"), F.desc("slot")])
    )
    excess_deviation = F.abs(label - nearby) - F.abs(recorded - nearby)
    corrected = label - 100 * F.round((label - recorded) / 100)
    is_typo = (
        (excess_deviation > 0)
        & (F.abs(corrected - recorded) <= TYPO_TOLERANCE_CM)
        & (corrected >= 0)
    )
    return (
        load_sheet(spark, data_dir)
        .labels("recorded_cm")
        .drop("site_id")
        .withColumn(
            "nearby_cm",
            F.coalesce((previous_label + next_label) / 2, previous_label, next_label),
        )
        .where(is_disputed)
        .withColumn(
            "suspect",
            F.when(excess_deviation > 0, "label")
            .when(excess_deviation < 0, "monitor")
            .otherwise("unknown"),
        )
        .withColumn("suggested_cm", F.when(is_typo, corrected))
    )


def site_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage per site, flagging missing files, missing measurements and non-overlapping dates."""
    has_key = F.col("site_key").isNotNull()
    sensors = load_sensors(spark, data_dir).where(has_key)
    sheet = load_sheet(spark, data_dir)
    sampled_days = sensors.catalog.attach(count_daily_samples(sensors)).select(
        "site_key", "date"
    )
    sources = {
        "files": sensors.catalog.table.select("site_key"),
        "sheet_rows": sheet.rows.where(has_key).select("site_key"),
        "labels": sheet.labels().select("site_key", "date"),
        "samples": sampled_days,
    }
    # Union all four sources and count them in one aggregation to avoid joining on a possibly skewed site key.
    combined_rows = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (rows.withColumn("kind", F.lit(kind)) for kind, rows in sources.items()),
    )
    site_days = combined_rows.groupBy("site_key", "date").agg(
        *(F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in sources)
    )
    has_samples = F.col("n_samples") > 0
    status = (
        F.when(F.col("n_files") == 0, "no_files")
        .when(F.col("n_sheet_rows") == 0, "not_in_sheet")
        .when(F.col("n_labels") == 0, "no_labels")
        .when(F.col("n_matched_labels") == 0, "no_overlap")
        .otherwise("matched")
    )
    return (
        site_days.groupBy("site_key")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_files", "n_sheet_rows", "n_labels")
            ),
            F.sum(F.when(has_samples, F.col("n_labels")).otherwise(0)).alias(
                "n_matched_labels"
            ),
            F.min(F.when(has_samples, F.col("date"))).alias("first_day"),
            F.max(F.when(has_samples, F.col("date"))).alias("last_day"),
        )
        .withColumn("status", status)
    )


def label_nearest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each label's offset to a file's nearest sampled day, showing what an exact date match misses."""
    sensors = load_labelled(spark, data_dir).where(has_site_labels())
    labels = sensors.catalog.table.select("file_id", "source_file", F.inline("labels"))
    sampled_days = count_daily_samples(sensors).select(
        "file_id", "date", F.struct("date", "n_samples").alias("day")
    )

    # Bidirectional as-of join: union the labels with the file's sampled days, then forward- and backward-fill.
    def find_nearest_day(order: Column) -> Column:
        return F.last("day", ignorenulls=True).over(
            Window.partitionBy("file_id").orderBy(order)
        )

    later_is_closer = F.datediff("later.date", "date") < F.datediff(
        "date", "earlier.date"
    )
    nearest = F.when(F.col("earlier").isNull() | later_is_closer, F.col("later"))
    return (
        labels.unionByName(sampled_days, allowMissingColumns=True)
        .withColumns(
            {
                "earlier": find_nearest_day(F.asc("date")),
                "later": find_nearest_day(F.desc("date")),
            }
        )
        .where(F.col("slot").isNotNull())
        .withColumn("nearest", nearest.otherwise(F.col("earlier")))
        .select(
            "source_file",
            "slot",
            "date",
            DEPTH_COLUMN,
            F.col("nearest.date").alias("nearest_day"),
            F.datediff("nearest.date", "date").alias("offset_days"),
            F.coalesce("nearest.n_samples", F.lit(0)).alias("n_samples"),
        )
    )
