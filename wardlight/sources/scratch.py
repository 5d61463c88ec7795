"""Materialize intermediate results in the cluster's shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wardlight.session import with_shuffle_cleanup
from wardlight.sources import files


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without it."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wardlight-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under `wardlight-<application id>` in the checkpoint directory.

    All scratch tables of a run share that parent folder, so a retention job can delete it after the application ends.
    """
    return files.join(
        get_shared_folder(spark),
        f"wardlight-{spark.sparkContext.applicationId}",
        uuid.uuid4().hex,
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(
    frame: DataFrame, partition: str | None = None, large: bool = False
) -> DataFrame:
    """Like `checkpoint`, but write Parquet, which is compact, has size statistics and supports column pruning.

    With `large`, use zstd compression and clean up upstream shuffle files as soon as the write finishes.
    """
    spark = frame.sparkSession
    path = new_scratch_folder(frame.sparkSession)
    writer = (
        with_shuffle_cleanup(frame).write.option("compression", "zstd")
        if large
        else frame.write
    )
    writer.parquet(path, partitionBy=partition)
    return spark.read.schema(frame.schema).parquet(path)
