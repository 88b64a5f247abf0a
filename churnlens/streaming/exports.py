"""Ingest CSV export lines continuously as they arrive.

Lines of a file may arrive in any order and in different micro-batches, so
a data line can arrive before its file's header.  Each batch:

1. adds the headers it carries (line 1 of a file) to the headers table;
2. joins its data lines, plus lines still waiting from earlier batches, to
   the known headers and parses them exactly as the batch loader does, each once;
3. appends good records and quarantined lines, and keeps the lines whose
   header has not arrived yet as the new waiting set.

Everything a batch writes shares one version that `BatchLog` commits last,
so a replayed batch never adds a row twice.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.schemas import EXPORT_LINES, SUBSCRIPTIONS
from churnlens.sources import csv_lines, store
from churnlens.streaming.runner import BatchLog, read_stream, run_until_done


def stream_export_ingest(spark: SparkSession, lines_path: str, root: str,
                         name: str = "stream_export_ingest") -> DataFrame:
    """Parse customer export lines as they stream in; return all good records so far."""
    log = BatchLog(spark, root, name)
    records, quarantine, headers_t, waiting_t = (f"{name}_records", f"{name}_quarantine", f"{name}_headers",
                                                 f"{name}_waiting")

    def committed(table: str) -> DataFrame | None:
        return store.read_versions(spark, root, table, log.versions())

    def latest_committed(table: str) -> DataFrame | None:
        vs = log.versions()
        return store.read_versions(spark, root, table, vs[-1:]) if vs else None

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.done(batch_id):
            return
        v = log.version(batch_id)
        lines = csv_lines.subscription_export_lines(batch).select("line_id", "file_name", "line_no", "line")
        new_heads = lines.where(F.col("line_no") == 1).select("file_name",
                                                                csv_lines.strip_cr(F.col("line")).alias("header"))
        store.write_version(new_heads, root, headers_t, v)
        known = committed(headers_t)
        heads = new_heads if known is None else known.unionByName(new_heads)
        heads = heads.dropDuplicates(["file_name"])
        waiting = latest_committed(waiting_t)
        body = lines.where(F.col("line_no") > 1)
        if waiting is not None:
            body = body.unionByName(waiting)
        still = body.join(heads.select("file_name"), "file_name", "left_anti")
        checked = csv_lines.check_export_lines(body, SUBSCRIPTIONS, heads).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good, bad = csv_lines.split_checked(checked, SUBSCRIPTIONS)
            store.write_version(good, root, records, v)
            store.write_version(bad, root, quarantine, v)
        finally:
            checked.unpersist()
        store.write_version(still, root, waiting_t, v)
        log.commit(v)

    stream = read_stream(spark, lines_path, EXPORT_LINES)
    run_until_done(stream, handle, os.path.join(root, "_checkpoints", name), name)
    out = committed(records)
    if out is None:
        good, _ = csv_lines.parse_subscription_exports(spark.createDataFrame([], EXPORT_LINES))
        return good
    return out
