"""Spark session configuration and helpers for concurrent actions and timeouts."""

from __future__ import annotations

import contextvars
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Spark recurses once per UNION branch; the default JVM stack overflows at about 1,000 branches.
JVM_STACK_SIZE_OPTION = "-Xss8m"
SETTINGS = {
    "spark.driver.extraJavaOptions": JVM_STACK_SIZE_OPTION,
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Retries and streams rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
MAX_CONCURRENT_ACTIONS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("barloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local Spark session tuned for small datasets.

    By default every sort allocates a 64 MB page regardless of row count, and the JVM spends most
    of a short job growing its heap. Small pages and a fixed young generation avoid that.
    """
    local_settings = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.buffer.pageSize": "2m",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": f"{JVM_STACK_SIZE_OPTION} -Xmn512m -XX:+UseParallelGC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(f"local[{cores}]", {**local_settings, **(settings or {})})


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Each action inherits the caller's job group and scratch scope. The first failure is raised
    after all actions have finished.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def time_limit(spark: SparkSession, seconds: float) -> Iterator[None]:
    """Cancel the Spark jobs that this thread starts in the block once ``seconds`` have passed."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    done = threading.Event()

    def cancel_on_timeout() -> None:
        timeout = seconds
        while not done.wait(timeout):
            sc.cancelJobsWithTag(tag)
            timeout = 1.0

    sc.addJobTag(tag)
    threading.Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        done.set()
        sc.removeJobTag(tag)
