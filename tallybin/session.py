"""SparkSession setup and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from functools import cache
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# None of these settings affect results, so an externally configured session also works.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.ui.explainMode": "simple",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_ACTIONS = 8


def start_session(
    name: str = "tallybin", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. The cluster sets the master and checkpoint directory."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**RECOMMENDED_CONF, **(conf or {})})
        .getOrCreate()
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable,
    items: Iterable,
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Apply `func` to each item in a thread pool and return the results in input order.

    The Spark jobs run concurrently and inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def scheduler_pool(spark: SparkSession, name: str) -> Iterator[None]:
    """Run this thread's Spark jobs in the named pool. The fair scheduler gives each pool an equal share of cores."""
    sc = spark.sparkContext
    property_key = "spark.scheduler.pool"
    previous_pool = sc.getLocalProperty(property_key)
    sc.setLocalProperty(property_key, name)
    try:
        yield
    finally:
        sc.setLocalProperty(property_key, previous_pool)


def memoize(func: Callable) -> Callable:
    """Return a thread-safe wrapper that caches the result of `func`. Other threads block during the first call."""
    lock, cached_func = Lock(), cache(func)

    def wrapper():
        with lock:
            return cached_func()

    return wrapper
