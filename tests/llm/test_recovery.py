"""Test that query results are unchanged after losing the workers that hold shuffle files."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest

from lauter.llm import corpus_queries
from tests.support.frames import assert_rows_equal, settings, collect_tuples

# Use more tasks than cores so that a stage has both completed and pending tasks when the worker is lost.
MULTI_WAVE_SETTINGS = {
    "spark.sql.shuffle.partitions": "6",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@contextmanager
def losing_shuffle_files(spark):
    """Simulate losing all shuffle files by reporting their worker as removed to the scheduler, at most once per job.

    Yields the set of affected job IDs.
    """
    context = spark._jsc.sc()
    status_tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    affected_jobs, stop_event = set(), Event()

    def inject_worker_loss():
        while not stop_event.wait(0.02):
            active_jobs = status_tracker.getActiveJobsIds()
            if active_jobs and affected_jobs.isdisjoint(active_jobs):
                affected_jobs.update(active_jobs)
                context.dagScheduler().workerRemoved("worker", host, "lost for a test")

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_worker_loss)
        try:
            yield affected_jobs
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize(
    "query",
    [
        corpus_queries.token_record_round_trip,
        corpus_queries.packed_pieces,
        corpus_queries.repeated_window_removal,
        corpus_queries.language_model_scores,
        corpus_queries.near_duplicate_components,
        corpus_queries.repeated_string_removal,
        corpus_queries.secret_spans,
    ],
)
def test_shuffle_file_loss_does_not_change_results(spark, corpus, query):
    expected = collect_tuples(query(spark, corpus))

    with settings(MULTI_WAVE_SETTINGS), losing_shuffle_files(spark) as affected_jobs:
        actual = collect_tuples(query(spark, corpus))

    assert affected_jobs
    assert_rows_equal(actual, expected)
