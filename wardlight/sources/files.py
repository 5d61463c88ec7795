"""Hadoop FileSystem helpers that work on local, HDFS and object store paths."""

from __future__ import annotations

import json
import re

from pyspark.sql import SparkSession

# The success marker is written last, so a directory without it is partial output from an interrupted job.
COMPLETE = "_SUCCESS"


def join(root: str, *parts: str) -> str:
    return "/".join([str(root).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves the same way on every node."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_catalog_location(spark: SparkSession, path: str) -> str:
    """Qualify a path like `qualify_path`, but without percent-encoding, as Spark's catalog expects for a location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not (fs.exists(hadoop_path) or fs.mkdirs(hadoop_path)):
        raise OSError(f"could not create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to `target`, which must not already exist."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not (
        fs.mkdirs(fs.makeQualified(target_path).getParent())
        and fs.rename(source_path, target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, join(folder, COMPLETE))


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _resolve_hadoop_path(spark, join(folder, COMPLETE))
    fs.createNewFile(hadoop_path)


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a new JSON file. Fails rather than overwriting an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(content, indent=2, default=str).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
