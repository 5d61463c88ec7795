"""A journal of a stream's micro-batches, compacted so the number of folders to read grows logarithmically."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlight.sources import files
from wardlight.sources.tables import write_table

# Number of consecutive segments at one level that are compacted into a single segment at the next level.
FAN_IN = 32


class BatchJournal:
    """Stores each batch in `<root>/batch=<n>` and compacted segments, sorted by `order`, in `<root>/batches=<first>-<last>`.

    The journal's folders are determined by the batch ID alone, so replaying a batch creates no duplicates.
    Each row is rewritten once per compaction level. Folders covered by a complete segment may be deleted.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, order: Sequence[str]
    ):
        self._spark = spark
        self._root = root
        self._schema = schema
        self._order = order

    def add(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch, compact any segments that end with it, and return the batch's stored rows."""
        written_df = write_table(rows, self._path(batch_id, 1))
        size = FAN_IN
        while (batch_id + 1) % size == 0:
            first = batch_id + 1 - size
            if not files.is_complete(self._spark, self._path(first, size)):
                segment_df = self._read(self._folders(first, size)).repartitionByRange(
                    *self._order
                )
                write_table(
                    segment_df.sortWithinPartitions(*self._order),
                    self._path(first, size),
                )
            size *= FAN_IN
        return written_df

    def through(self, batch_id: int) -> DataFrame:
        """Read all stored batches up to and including `batch_id`."""
        paths, end, size = [], batch_id + 1, 1
        while end:
            if end % (size * FAN_IN):
                end -= size
                paths += self._folders(end, size)
            else:
                size *= FAN_IN
        return self._read(paths)

    def _folders(self, first: int, size: int) -> list[str]:
        """Return a segment's path, or the paths of its child segments if it has not been compacted."""
        if size == 1 or files.is_complete(self._spark, self._path(first, size)):
            return [self._path(first, size)]
        child_size = size // FAN_IN
        return [
            path
            for start in range(first, first + size, child_size)
            for path in self._folders(start, child_size)
        ]

    def _path(self, first: int, size: int) -> str:
        return files.join(
            self._root,
            f"batch={first}" if size == 1 else f"batches={first}-{first + size - 1}",
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)
