"""Limit concurrent model fits to what the executors can cache in memory."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from statistics import median_low

from pyspark.sql import SparkSession

from wardlight.session import MAX_CONCURRENT_JOBS

# Leave headroom for running tasks and for partitions distributed unevenly across executors.
_MEMORY_FRACTION = 0.75


def cache_bytes(spark: SparkSession) -> float:
    """Estimate the current executors' cache capacity. On a cluster the driver is listed too, but caches nothing."""
    executors = spark.sparkContext._jsc.sc().statusTracker().getExecutorInfos()
    storage_bytes = [executor.totalOnHeapStorageMemory() for executor in executors] or [
        0
    ]
    return _MEMORY_FRACTION * median_low(storage_bytes) * max(1, len(storage_bytes) - 1)


class MemoryLimiter:
    """Stops concurrent fits from evicting each other's cached rows, which Spark ML reads at every tree level.

    A fit that exceeds the capacity by itself runs alone.
    """

    def __init__(self) -> None:
        self._taken: list[int] = []
        self._freed = threading.Condition()

    @contextmanager
    def taking(self, size_bytes: int, capacity_bytes: float) -> Iterator[None]:
        def can_acquire() -> bool:
            return not self._taken or (
                len(self._taken) < MAX_CONCURRENT_JOBS
                and sum(self._taken) + size_bytes <= capacity_bytes
            )

        with self._freed:
            self._freed.wait_for(can_acquire)
            self._taken.append(size_bytes)
        try:
            yield
        finally:
            with self._freed:
                self._taken.remove(size_bytes)
                self._freed.notify_all()
