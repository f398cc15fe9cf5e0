"""Tests for recovery from lost shuffle output and cleanup of unused shuffle files."""

import threading
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.testing.utils import eventually

import corpus_pipeline
from stationcast.llm import queries
from stationcast.llm.frames import SHUFFLE_CLEANUP_CONF, materialize_with_cleanup


def get_spark_env(spark):
    return spark._jvm.org.apache.spark.SparkEnv.get()


@contextmanager
def losing_shuffle_output(spark):
    """Unregister all shuffle output once per job to simulate losing the only executor."""
    spark_env = get_spark_env(spark)
    status_tracker = spark.sparkContext.statusTracker()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_shuffle_loss():
        while not stop_event.wait(0.01):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                affected_job_ids.update(new_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_shuffle_loss)
        try:
            yield affected_job_ids
        finally:
            stop_event.set()
        future.result()


def count_retried_stages(spark, job_ids: set[int]) -> int:
    status_tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job in filter(None, map(status_tracker.getJobInfo, job_ids))
        for stage_id in job.stageIds
    }
    stage_infos = filter(None, map(status_tracker.getStageInfo, stage_ids))
    return sum(stage.currentAttemptId > 0 for stage in stage_infos)


def test_results_are_unchanged_after_repeated_shuffle_loss(spark, small_data):
    jobs = (
        corpus_pipeline.run,
        queries.document_likelihoods,
        queries.pseudonymised_documents,
    )

    def run_jobs() -> list[Counter]:
        return [Counter(job(spark, small_data).collect()) for job in jobs]

    with losing_shuffle_output(spark) as affected_job_ids:
        recovered_results = run_jobs()
    assert count_retried_stages(spark, affected_job_ids) > 0
    assert recovered_results == run_jobs()


def test_materialize_cleans_up_shuffle_files(spark):
    def list_shuffle_files() -> set[str]:
        block_files = (
            get_spark_env(spark).blockManager().diskBlockManager().getAllFiles()
        )
        return {
            path
            for path in block_files.mkString("\n").split("\n")
            if "/shuffle_" in path
        }

    files_before = list_shuffle_files()
    materialized_df = materialize_with_cleanup(
        spark.range(1000).repartition(4, "id"), "numbers"
    )
    eventually(timeout=10)(lambda: list_shuffle_files() <= files_before)()
    assert (
        len(materialized_df.collect()) == 1000
        and spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None
    )


def test_materialize_preserves_session_cleanup_setting(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_CLEANUP_CONF, False)
    materialize_with_cleanup(session.range(10), "numbers")
    assert session.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
