"""Reconcile the job, report and stream outputs for the same landing tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftgauge.config import DEFAULT_FOREST, EXTENDED, ForestSettings
from driftgauge.functions.names import site_key_from_file_name
from driftgauge.jobs.snow_depth import OutputPaths, run_depth_job
from driftgauge.operators.lookup import LookupTable, hash_salt
from driftgauge.plans import ingest, measurements, streams
from driftgauge.sources import tables
from driftgauge.storage.workspace import checkpoint_rows, scratch_path


def stored_settings_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Run the extended job, audit, label report and daily stream using only the stored settings.

    Returns the status and counts for each sensor file, to validate a network landed with custom settings.
    Raises `RuntimeError` if the audit written by the job does not match the audit report.
    """
    base_dir = output_dir or scratch_path(spark, "reconciliation")
    inputs = tables.read_inputs(spark, data_dir)
    job = run_depth_job(
        inputs,
        OutputPaths.under(f"{base_dir}/job"),
        EXTENDED,
        forest,
        with_validation=False,
    )
    audit = checkpoint_rows(ingest.ingest_audit_extended(spark, data_dir))
    if not audit.exceptAll(job.audit).isEmpty():
        raise RuntimeError(
            "the job's audit differs from the report; did the tables change meanwhile?"
        )

    label_counts = (
        measurements.depth_labels(spark, data_dir)
        .groupBy("site_key")
        .agg(F.count("*").alias("n_labels"))
    )
    keyed_audit = audit.withColumn(
        "site_key", site_key_from_file_name(F.col("source_file"))
    )
    streamed_features = streams.stream_daily_features(
        spark, data_dir, f"{base_dir}/daily_features"
    )
    per_file_counts = [
        LookupTable.of(label_counts, ["site_key"]).attach(
            keyed_audit, "left", slice_by=hash_salt("source_file")
        ),
        job.predictions.groupBy("source_file").agg(
            F.count("*").alias("n_predicted_days")
        ),
        streamed_features.groupBy("source_file").agg(
            F.count_distinct("date").alias("n_streamed_days")
        ),
    ]
    count_columns = [
        "n_labels",
        "n_training_rows",
        "n_scored_days",
        "n_predicted_days",
        "n_streamed_days",
    ]
    joined = reduce(
        lambda left, right: left.join(right, "source_file", "left"), per_file_counts
    )
    return joined.select("source_file", "status", *count_columns).fillna(
        0, count_columns
    )
