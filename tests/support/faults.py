"""Fault injection for simulating cluster failures in a local Spark session."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Spark aborts a stage after four consecutive failures, so allow time to recover after each injected failure.
RECOVERY_SECONDS = 1.5


@contextmanager
def simulate_shuffle_file_loss(spark: SparkSession) -> Iterator[None]:
    """Repeatedly notify the scheduler, as jobs start, that the worker holding all shuffle files was lost.

    Tasks that fetch those files fail, and Spark recomputes the upstream stages, as it does after executor loss.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    scheduler = jvm_context.dagScheduler()
    host = jvm_context.env().blockManager().blockManagerId().host()

    def inject_failures(job_count: int) -> int:
        failure_count = 0
        while not stop_event.wait(0.005):
            if scheduler.numTotalJobs() > job_count:
                scheduler.workerRemoved("worker", host, "lost for the test")
                stop_event.wait(RECOVERY_SECONDS)
                job_count = scheduler.numTotalJobs()
                failure_count = failure_count + 1
        return failure_count

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures, scheduler.numTotalJobs())
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0
