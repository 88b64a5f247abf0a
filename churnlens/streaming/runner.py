"""Run a Structured Streaming query over a table's files until it has read everything.

The source is Spark's file stream source over a folder of Parquet files
(new files are picked up as they land); each micro-batch goes to a handler
through `foreachBatch`.  Progress is checkpointed in the shared folder, so a
stopped query resumes from its last committed batch.  Handlers make their
effects idempotent per batch id (see `BatchLog`): a batch replayed after a
failure finds its id already committed and does nothing, so nothing is lost
or counted twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from churnlens.sources import store


def read_stream(spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table `path`: a folder of files, or one file.

    A batch takes all files that have arrived, or at most `files_per_batch`.
    Jobs correct stored results in every batch, so catching up in many small
    ones would read and write those results again for each.

    A single file is streamed from its folder through a file-name filter,
    since the file source watches folders.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    return reader.parquet(path).select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def run_until_done(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                   name: str) -> None:
    """Process every available input through `handler`, then stop."""
    query = (stream.writeStream.queryName(name).foreachBatch(handler)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


class BatchLog:
    """Which micro-batches of a stream have had their effects committed."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.root, self.name = spark, root, f"{name}_batches"

    def done(self, batch_id: int) -> bool:
        try:
            log = self.spark.read.parquet(os.path.join(self.root, self.name, "_commits"))
        except AnalysisException:
            return False
        return not log.where(F.col("version").startswith(f"{batch_id:012d}-")).isEmpty()

    def version(self, batch_id: int) -> str:
        # Batch id first so versions sort in batch order; a fresh suffix so a
        # replay after a failure never collides with a partial earlier write.
        return f"{batch_id:012d}-{store.new_version()}"

    def commit(self, version: str) -> None:
        store.commit(self.spark, self.root, self.name, version)

    def versions(self) -> list[str]:
        return store.committed_versions(self.spark, self.root, self.name)
