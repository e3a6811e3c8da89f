"""Measure the resource usage of a code block's Spark jobs using the in-memory status store."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class ResourceUsage:
    read_rows: int = 0
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    written_rows: int = 0
    fetched_bytes: int = 0


@contextmanager
def usage_of(spark: SparkSession) -> Iterator[ResourceUsage]:
    """Sum the metrics of all stages run inside the block. The yielded object is populated on exit."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_job_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    tracker = spark.sparkContext.statusTracker()
    usage = ResourceUsage()
    prior_job_ids = get_job_ids()
    yield usage
    for stage_id in {
        stage_id
        for job_id in get_job_ids() - prior_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            usage.read_rows += stage.inputRecords()
            usage.shuffled_bytes += stage.shuffleWriteBytes()
            usage.shuffled_rows += stage.shuffleWriteRecords()
            usage.written_rows += stage.outputRecords()
            usage.fetched_bytes += stage.resultSize()
