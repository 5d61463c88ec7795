"""Replace an output folder without exposing partial results or losing the previous output.

New output is written under `_staging` in the same parent folder and moved into place only once it is complete.
The previous output is kept there as a backup. Nothing is deleted: a retention job can clean up `_staging`
while no job is running. Each location assumes a single writer.
"""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from wardlight.sources import files

# Object stores move a folder file by file, so a staged success marker could arrive before all of the data.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


def get_staging_path(path: str) -> str:
    parent, separator, name = str(path).rstrip("/").rpartition("/")
    return f"{parent}{separator}_staging/{name}"


def new_attempt_path(path: str) -> str:
    return files.join(get_staging_path(path), str(time.time_ns()))


@contextmanager
def publishing(
    spark: SparkSession, path: str, partition: str | None = None
) -> Iterator[str]:
    """Yield a staging folder to write to, and move it to `path` if the block succeeds.

    Raises `FileExistsError` if `path` contains anything but part files, metadata files or `partition` folders.
    """
    allowed_prefixes = ("part-", "_", ".", *([f"{partition}="] if partition else []))
    unexpected_entries = [
        name
        for name in files.list_names(spark, path)
        if not name.startswith(allowed_prefixes)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, so it is not an earlier output that could be replaced"
        )
    attempt_path = new_attempt_path(path)
    yield files.join(attempt_path, "new")
    if files.exists(spark, path):
        files.move(spark, path, files.join(attempt_path, "replaced"))
    files.move(spark, files.join(attempt_path, "new"), path)
    files.mark_complete(spark, path)
    files.mark_complete(spark, attempt_path)


def find_published_path(spark: SparkSession, path: str) -> str | None:
    """Locate the latest complete output, if any: `path` itself, or its backup if a replacement was interrupted."""
    if files.is_complete(spark, path):
        return path
    for name in reversed(files.list_names(spark, get_staging_path(path))):
        attempt_path = files.join(get_staging_path(path), name)
        if files.is_complete(spark, attempt_path):
            break
        if files.is_complete(spark, files.join(attempt_path, "replaced")):
            return files.join(attempt_path, "replaced")
    return None
