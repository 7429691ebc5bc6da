"""Test that results are unchanged when a running job loses its shuffle files."""

from collections import Counter
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

import corpus_pipeline
from claimloom.llm import queries


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[set[int]]:
    """Simulate losing the only worker once per job. Yield a set filled with retried stage IDs on exit."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    stop_event = Event()
    affected_job_ids = set()
    retried_stage_ids = set()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.005):
            if new_job_ids := set(tracker.getActiveJobsIds()) - affected_job_ids:
                context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                affected_job_ids.update(new_job_ids)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield retried_stage_ids
        finally:
            stop_event.set()
    future.result()
    for job in filter(None, map(tracker.getJobInfo, affected_job_ids)):
        stages = filter(None, map(tracker.getStageInfo, job.stageIds))
        retried_stage_ids.update(
            stage.stageId for stage in stages if stage.currentAttemptId
        )


@pytest.mark.parametrize(
    "job",
    [
        queries.top_inner_products,
        queries.html_extraction,
        queries.line_dedup,
        corpus_pipeline.run,
    ],
)
def test_shuffle_file_loss_does_not_change_results(spark, sample_data, setting, job):
    # Use more tasks than cores so that some have not yet fetched their shuffle input when it is lost.
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.shuffle.partitions", "9")
    data_dir = str(sample_data / "sf0.001")
    baseline = Counter(map(repr, job(spark, data_dir).collect()))
    with losing_shuffle_files(spark) as retried_stage_ids:
        recovered = Counter(map(repr, job(spark, data_dir).collect()))
    assert recovered == baseline
    assert retried_stage_ids
