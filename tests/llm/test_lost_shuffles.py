"""Operators that assign row or block IDs must return the same result when Spark recomputes a stage."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from tests.llm.corpora import documents, replace_random_words, generate_text
from tests.support import assert_rows, collect_rows
from tillgate.llm.ngram_scores import score_documents
from tillgate.llm.repeated_spans import remove_repeats
from tillgate.session import scoped_conf

OPERATORS = {
    "backoff scores": lambda docs: score_documents(docs, block_bytes=4000),
    "repeated passages": lambda docs: remove_repeats(docs, bucket_copies=8),
}


@contextmanager
def losing_shuffles(spark):
    """Simulate executor loss by unregistering all shuffle output once per job."""
    sc = spark.sparkContext
    stop_event = threading.Event()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    executor_id = sc._jsc.sc().env().executorId()

    def inject_shuffle_loss():
        affected_job_ids = set()
        while not stop_event.wait(0.02):
            if (
                new_job_ids := set(sc.statusTracker().getActiveJobsIds())
                - affected_job_ids
            ):
                map_output_tracker.removeOutputsOnExecutor(executor_id)
                affected_job_ids |= new_job_ids
        return affected_job_ids

    # Use more tasks than cores so that some have not yet fetched their shuffle input when it is lost.
    conf = {
        "spark.sql.shuffle.partitions": str(
            2 * sc._jvm.Runtime.getRuntime().availableProcessors()
        )
    }
    with scoped_conf(spark, conf), ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_shuffle_loss)
        try:
            yield
        finally:
            stop_event.set()
    assert injection_future.result()


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_shuffle_output_loss(spark, many_tasks, name):
    docs = documents(
        spark,
        [
            (n, replace_random_words(generate_text(n % 3, 150), n % 4, n))
            for n in range(60)
        ],
    )
    expected = collect_rows(OPERATORS[name](docs))
    with losing_shuffles(spark):
        assert_rows(OPERATORS[name](docs), expected)
