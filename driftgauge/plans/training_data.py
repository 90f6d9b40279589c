"""Training and scoring datasets for the models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgauge.config import BASIC, EXTENDED, Preset
from driftgauge.jobs.snow_depth import JobData
from driftgauge.models.fill import MedianImputer, compute_training_medians
from driftgauge.operators.features import (
    align_to_vocabulary,
    explode_features,
    build_long_features,
)
from driftgauge.operators.lookup import LookupTable, hash_salt
from driftgauge.operators.medians import leave_one_out_median
from driftgauge.operators.rollup import (
    channel_days,
    aggregate_daily_faults,
    aggregate_daily_faults_by_preset,
)
from driftgauge.operators.screening import audit_files, filter_usable_channel_days
from driftgauge.operators.sheet import DEPTH_COLUMN
from driftgauge.operators.totals import with_position
from driftgauge.operators.training import (
    MIN_ROWS_TO_VALIDATE,
    ROW_COLUMNS,
    ROW_KEY,
    has_site_labels,
    join_labels,
    preview_training_rows,
    select_scoring_channel_days,
    scoring_days,
)
from driftgauge.plans.common import TOLERANCE, load_labelled, load_training_set
from driftgauge.sources import tables


def training_set_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic training set in long format, with all layouts aligned to one feature vocabulary."""
    training_df = load_training_set(spark, data_dir, BASIC).rows
    return align_to_vocabulary(training_df, *ROW_COLUMNS)


def training_set_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extended training set in long format, including the auxiliary plot."""
    training_df = load_training_set(spark, data_dir).rows
    return align_to_vocabulary(
        training_df, "site_id", *ROW_KEY, "is_auxiliary", DEPTH_COLUMN
    )


def training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training and scoring counts per preset, and whether there is enough data to fit and validate."""
    sensors = load_labelled(spark, data_dir, with_auxiliary=True).where(
        has_site_labels()
    )
    is_sensor = ~F.col("is_auxiliary")
    daily_faults = aggregate_daily_faults_by_preset(sensors, BASIC, EXTENDED)

    def summarise(preset: Preset) -> DataFrame:
        preset_sensors = sensors if preset.uses_auxiliary else sensors.where(is_sensor)
        audit = audit_files(
            daily_faults[preset], preset_sensors.catalog, preset, "is_auxiliary"
        )
        return audit.where(F.col("status") == "ok").select(
            F.lit(preset.name).alias("preset"),
            F.sum("n_training_rows").alias("n_training_rows"),
            F.sum(F.when(~is_sensor, F.col("n_training_rows"))).alias(
                "n_auxiliary_rows"
            ),
            F.count_if(is_sensor).alias("n_files"),
            F.count_distinct(F.when(is_sensor, F.col("site_id"))).alias("n_sites"),
            F.sum(F.when(is_sensor, F.col("n_scored_days"))).alias("n_scored_days"),
        )

    can_fit = F.col("n_files") > 0
    can_validate = can_fit & (F.col("n_training_rows") >= MIN_ROWS_TO_VALIDATE)
    summaries = summarise(BASIC).union(summarise(EXTENDED)).fillna(0)
    return summaries.withColumns({"can_fit": can_fit, "can_validate": can_validate})


def training_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 training rows of the basic job without parsing any temperatures."""
    sensors = load_labelled(spark, data_dir).where(has_site_labels())
    daily_faults = aggregate_daily_faults(sensors, BASIC)
    return preview_training_rows(
        join_labels(filter_usable_channel_days(daily_faults, sensors.catalog, BASIC))
    )


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model's features with the exact training medians used to impute missing values."""
    training = load_training_set(spark, data_dir)
    medians = compute_training_medians(training.rows, training.n_rows).select(
        "feature", "median"
    )
    counts = (
        explode_features(training.rows)
        .groupBy("feature")
        .agg(F.count("value").alias("n_observed"))
    )
    return counts.join(
        with_position(medians, "feature", "index"), "feature", "left"
    ).select(
        "feature",
        "n_observed",
        (training.n_rows - F.col("n_observed")).alias("n_missing"),
        F.col("median").alias("median_value"),
        (F.col("n_observed") > 0).alias("is_kept"),
        F.col("index").cast("int").alias("feature_index"),
    )


def leave_one_out_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputation medians for every leave-one-out fold, ranking each feature only once."""
    training = load_training_set(spark, data_dir)
    medians = LookupTable.of(
        compute_training_medians(training.rows, training.n_rows), ["feature"]
    )
    feature_values = align_to_vocabulary(training.rows, *ROW_KEY)
    n_others = F.coalesce("n_values", F.lit(0)) - F.col("value").isNotNull().cast(
        "long"
    )
    return medians.attach(
        feature_values, "left", slice_by=hash_salt("source_file")
    ).select(
        *ROW_KEY,
        "feature",
        n_others.alias("n_others"),
        leave_one_out_median(F.col("value")).alias("fold_median"),
    )


def scoring_set_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the basic job's scoring features for every day of each file that contributes a training row.

    `site_id` is itself a feature, and is the only one for a file whose channels were all dropped.
    """
    sensors = load_labelled(spark, data_dir).where(has_site_labels())
    scoring_df = scoring_days(channel_days(sensors, BASIC.zone), sensors.catalog, BASIC)
    return explode_features(scoring_df, "site_id", "source_file", "date")


def _filled(imputer: MedianImputer) -> list[Column]:
    return [
        imputer.values().alias("features"),
        (len(imputer.features) - imputer.n_known()).alias("n_filled"),
    ]


def imputed_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forest's imputed extended training matrix, for evaluating other models on the same input."""
    training = load_training_set(spark, data_dir)
    return training.rows.select(
        *ROW_COLUMNS, *_filled(MedianImputer.fit(training.rows, training.n_rows))
    )


def imputed_scoring_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature vector and the number of imputed values for each scoring day."""
    data = JobData.prepare(tables.read_inputs(spark, data_dir), EXTENDED)
    imputer = MedianImputer.fit(data.training.rows, data.training.n_rows)
    return data.scoring_days().select(
        "site_id", "source_file", "date", *_filled(imputer)
    )


def feature_depth_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's correlation with the measured depth, over rows where the feature is not null."""
    value = F.col("value")
    depth = F.when(value.isNotNull(), F.col(DEPTH_COLUMN))
    both_vary = (F.max(value) - F.min(value) >= TOLERANCE) & (
        F.max(depth) - F.min(depth) >= TOLERANCE
    )
    covariance = F.when(both_vary, F.covar_pop(value, depth))
    return (
        explode_features(load_training_set(spark, data_dir).rows, DEPTH_COLUMN)
        .groupBy("feature")
        .agg(
            F.count(value).alias("n_rows"),
            F.try_divide(covariance, F.stddev_pop(value) * F.stddev_pop(depth)).alias(
                "correlation"
            ),
            F.try_divide(covariance, F.var_pop(value)).alias("slope_cm"),
        )
    )


def scoring_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the scoring days on which each feature is imputed or outside its training range.

    A random forest cannot extrapolate beyond that range.
    """
    data = JobData.prepare(tables.read_inputs(spark, data_dir), EXTENDED)
    value = F.col("value")
    observed = (
        explode_features(data.training.rows).where(value.isNotNull()).groupBy("feature")
    )
    training_ranges = LookupTable.of(
        observed.agg(F.min(value).alias("train_min"), F.max(value).alias("train_max")),
        ["feature"],
    )
    scoring_df = select_scoring_channel_days(
        data.channel_days, data.sensors.catalog, EXTENDED
    )
    n_days = F.lit(scoring_df.where(F.col("level") == 0).count()).cast("long")
    counts = (
        training_ranges.attach(
            build_long_features(scoring_df, EXTENDED), slice_by=hash_salt("source_file")
        )
        .groupBy("feature")
        .agg(
            F.count(value).alias("n_own"),
            F.count_if(F.col("train_min") - value > TOLERANCE).alias("n_below"),
            F.count_if(value - F.col("train_max") > TOLERANCE).alias("n_above"),
        )
    )
    return (
        training_ranges.table.join(counts, "feature", "left")
        .fillna(0, ["n_own", "n_below", "n_above"])
        .select(
            "feature",
            "train_min",
            "train_max",
            n_days.alias("n_days"),
            (n_days - F.col("n_own")).alias("n_filled"),
            "n_below",
            "n_above",
        )
    )
