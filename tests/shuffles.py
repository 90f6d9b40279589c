"""Helpers for measuring the shuffle write rows and bytes of a Spark action."""

from collections.abc import Callable

from pyspark.sql import SparkSession


def _run_and_get_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    action()
    context.listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
        if tracker.getStageInfo(stage_id)
    }
    return [context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def max_shuffle_write_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the maximum number of shuffle rows written by any one stage."""
    return max(
        stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, action)
    )


def total_shuffle_write_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total shuffle bytes written across all its stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, action)
    )
