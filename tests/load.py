"""Helpers for measuring Spark workload using the status tracker and query plans."""

import io
import re
import uuid
from contextlib import contextmanager, redirect_stdout


@contextmanager
def stage_sizes(spark):
    """Yield a list that is populated on exit with the task count of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    task_counts = []
    sc.setJobGroup(job_group, job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    task_counts += [
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    ]


def get_allocated_bytes(spark) -> int:
    """Return the cumulative heap bytes allocated by all JVM threads of a local session."""
    java_lang = spark._jvm.java.lang
    method = java_lang.Class.forName("com.sun.management.ThreadMXBean").getMethod(
        "getTotalThreadAllocatedBytes", None
    )
    return method.invoke(java_lang.management.ManagementFactory.getThreadMXBean(), None)


def get_plan_text(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_hash_shuffles(df) -> list[tuple[list[str], int]]:
    """Return the key columns and partition count of each hash shuffle in the physical plan."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\)", get_plan_text(df))
    return [
        (re.findall(r"(\w+)#", keys), int(num_partitions))
        for keys, num_partitions in matches
    ]
