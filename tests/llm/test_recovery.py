"""Tests that operators with shuffles return the same rows when a worker is lost mid-job."""

import random
import threading
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from pilotlight.llm.mixing import compute_corpus_stats, allocate_document_words
from pilotlight.llm.near_dedup import near_duplicate_classes
from pilotlight.llm.queries import build_standard_mix
from pilotlight.llm.substring_dedup import remove_repeated_passages
from pilotlight.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import to_multiset, documents, generate_text

INITIAL_BACKOFF_SECONDS = 0.25


@contextmanager
def losing_shuffle_files(spark, times=3):
    """Simulate worker loss so that the scheduler unregisters all shuffle output on this host.

    Spark aborts a stage after four consecutive failures, so keep ``times`` below that limit.
    """
    sc = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    host = sc.env().blockManager().blockManagerId().host()

    def simulate_worker_loss():
        for attempt in range(times):
            if not stop_event.wait(INITIAL_BACKOFF_SECONDS * 2**attempt):
                sc.dagScheduler().workerRemoved("worker", host, "lost on purpose")

    thread = threading.Thread(target=simulate_worker_loss)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def mixed_words(docs):
    corpus_stats = compute_corpus_stats(docs)
    return allocate_document_words(corpus_stats, build_standard_mix(corpus_stats))


@pytest.mark.parametrize(
    "operator",
    [
        near_duplicate_classes,
        remove_repeated_passages,
        remove_repeated_bytes,
        mixed_words,
    ],
)
def test_shuffle_file_loss_does_not_change_results(spark, operator):
    rng = random.Random(3)
    originals = [generate_text(rng, 120) for _ in range(30)]
    texts = [
        *originals,
        *originals[:5],
        *(f"{text} postscript" for text in originals[:10]),
    ]
    docs = documents(
        spark, [(n, text, "north", "abc"[n % 3]) for n, text in enumerate(texts)]
    )

    def run_operator():
        return to_multiset(operator(docs).select(F.to_json(F.struct("*"))).collect())

    baseline = run_operator()
    with losing_shuffle_files(spark):
        assert run_operator() == baseline
    assert baseline.total() == len(texts)
