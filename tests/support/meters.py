"""Capture Spark job metrics for a block of code."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class JobMetrics:
    """Counts of jobs, completed tasks, rows read from files, and rows shuffled."""

    jobs: int = 0
    tasks: int = 0
    rows_read: int = 0
    rows_shuffled: int = 0


@contextmanager
def metered(spark: SparkSession) -> Iterator[JobMetrics]:
    """Track the Spark jobs run in the block. The yielded `JobMetrics` is populated when the block exits."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    metrics = JobMetrics()
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    vars(metrics).update(vars(get_job_metrics(spark, group_id)))


def get_job_metrics(spark: SparkSession, group_id: str) -> JobMetrics:
    """Aggregate the metrics of a job group. A streaming query uses its run ID as the group ID."""
    sc, metrics = spark.sparkContext, JobMetrics()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = tracker.getJobIdsForGroup(group_id)
    metrics.jobs = len(jobs)
    # Spark evicts skipped stages from its status store early. They ran no tasks, so they can be ignored.
    for stage in filter(
        tracker.getStageInfo,
        {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds},
    ):
        stage_metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage)
        metrics.tasks += stage_metrics.numCompleteTasks()
        metrics.rows_read += stage_metrics.inputRecords()
        metrics.rows_shuffled += stage_metrics.shuffleWriteRecords()
    return metrics
