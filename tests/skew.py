"""Test helper for measuring shuffle skew across a job's tasks."""

NUM_TASKS = 16


def measure_max_shuffle_rows_per_task(spark, build_df, job_group):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    build_df().write.format("noop").mode("append").save()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    row_counts = []
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = store.taskList(stage, 0, 1000)
        row_counts += [
            tasks.apply(n).taskMetrics().get().shuffleReadMetrics().recordsRead()
            for n in range(tasks.size())
        ]
    return max(row_counts)
