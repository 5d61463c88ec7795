"""Spark session setup and concurrent execution of independent Spark jobs."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single feature matrix build nearly fills the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_CONCURRENT_JOBS = 8


def get_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Cluster sizing is left to `spark-submit`."""
    builder = SparkSession.builder.appName("wardlight").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides that do not affect concurrent jobs in the original session."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **conf}.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.catalog.setCurrentCatalog(spark.catalog.currentCatalog())
    session.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    return session


def compute_num_tasks(
    spark: SparkSession, total_size: int, max_per_task: int
) -> int | None:
    """Return the task count that keeps each task within `max_per_task`, or None if a single task is enough.

    The count is rounded up to a multiple of the default parallelism, so tasks run in full waves. The session's own
    shuffle partition count is fixed, so relying on it would let partition size grow with the data.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return (
        num_cores * math.ceil(total_size / (num_cores * max_per_task))
        if total_size > max_per_task
        else None
    )


def with_shuffle_partitions(df: DataFrame, min_partitions: int | None) -> DataFrame:
    """Return the DataFrame bound to a session with at least `min_partitions` shuffle partitions.

    Unlike calling `repartition` before an aggregation, this preserves map-side partial aggregation.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if not min_partitions or min_partitions <= int(df.sparkSession.conf.get(conf_key)):
        return df
    return _with_session_settings(df, {conf_key: str(min_partitions)})


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Return the DataFrame bound to a session that deletes shuffle files after each action, without waiting for GC."""
    return _with_session_settings(
        df, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _with_session_settings(df: DataFrame, conf: Mapping[str, str]) -> DataFrame:
    spark = df.sparkSession
    view_name = f"wardlight_{uuid.uuid4().hex}"
    database = spark.conf.get("spark.sql.globalTempDatabase")
    df.createGlobalTempView(view_name)
    try:
        return clone_session(spark, conf).table(f"{database}.{view_name}")
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession,
    jobs: Iterable[Callable[[], Result]],
    limit: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in submission order.

    The jobs inherit the caller's job group and tags. If a job fails, any that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(limit)
    try:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
