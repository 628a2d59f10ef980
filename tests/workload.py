"""Collect Spark stage metrics for a block of code."""

from contextlib import contextmanager


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with metrics for each stage run in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids():
        jvm_context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    jobs_before, stage_metrics = get_job_ids(), []
    yield stage_metrics
    stage_ids = {
        stage
        for job in get_job_ids() - jobs_before
        for stage in tracker.getJobInfo(job).stageIds
    }
    # In a long-running session, skipped stages are evicted from the status store immediately.
    executed_stages = [
        info
        for info in map(tracker.getStageInfo, stage_ids)
        if info and info.numCompletedTasks
    ]
    stage_metrics += [
        jvm_context.statusStore().lastStageAttempt(info.stageId)
        for info in executed_stages
    ]
