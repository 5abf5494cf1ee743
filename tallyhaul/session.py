"""Helpers for creating and configuring a SparkSession and running jobs concurrently."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets a task write all ten period extracts at once instead of sorting its rows by extract.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # Loops and streams reuse more plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few years of monthly partitions is faster on the driver than in a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression costs milliseconds each.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

MAX_CONCURRENT_STEPS = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, using cluster defaults for memory and shuffle partitions."""
    builder = SparkSession.builder.appName("tallyhaul").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` to the session config and restore the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_session_conf(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind `df` to a cloned session with `settings` applied, so other threads are unaffected."""
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(cloned_session._jsparkSession, df._jdf.logicalPlan()),
        cloned_session,
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in a thread pool so small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        wrapped_steps = map(inheritable_thread_target(spark), steps)
        futures = [pool.submit(copy_context().run, step) for step in wrapped_steps]
        return [future.result() for future in futures]
