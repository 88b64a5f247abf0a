"""Versioned tables: results replace earlier ones only once they are complete.

A table named `name` under `root` is a set of immutable versions,
`root/name/v=<version>/`, plus a commit log `root/name/_commits/`.  A job
writes a new version in full first and only then appends its version to the
commit log, so a reader (which takes the latest committed version) never
sees a half-written result, and a job lost midway leaves the previous
result in place.  Nothing is ever deleted.
"""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def new_version() -> str:
    # Sortable by time; the random suffix keeps concurrent writers apart.
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{time.time_ns() % 1_000_000_000:09d}-" + uuid.uuid4().hex[:8]


def _commits(root: str, name: str) -> str:
    return os.path.join(root, name, "_commits")


def version_path(root: str, name: str, version: str) -> str:
    return os.path.join(root, name, f"v={version}")


def write_version(df: DataFrame, root: str, name: str, version: str,
                  partition_by: list[str] | None = None) -> str:
    """Write `df` as version `version` of `name` without committing it; returns its path."""
    path = version_path(root, name, version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def commit(spark: SparkSession, root: str, name: str, version: str) -> None:
    """Make `version` of `name` visible to readers (one small appended file)."""
    spark.createDataFrame([(version, name)], "version string, name string") \
        .write.mode("append").parquet(_commits(root, name))


def publish(df: DataFrame, root: str, name: str, version: str | None = None,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as a new version of table `name`, commit it, and return the written table."""
    spark = df.sparkSession
    version = version or new_version()
    path = write_version(df, root, name, version, partition_by)
    commit(spark, root, name, version)
    return spark.read.parquet(path)


def read_versions(spark: SparkSession, root: str, name: str, versions: list[str]) -> DataFrame | None:
    """Union of the given versions of `name`, or None when there are none."""
    if not versions:
        return None
    return spark.read.parquet(*[version_path(root, name, v) for v in versions])


def latest_version(spark: SparkSession, root: str, name: str) -> str | None:
    try:
        row = spark.read.parquet(_commits(root, name)).agg(F.max("version").alias("v")).first()
    except AnalysisException:
        return None
    return row["v"] if row else None


def read_latest(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The latest committed version of table `name`, or None if it has none."""
    v = latest_version(spark, root, name)
    return None if v is None else spark.read.parquet(version_path(root, name, v))


def committed_versions(spark: SparkSession, root: str, name: str) -> list[str]:
    try:
        rows = spark.read.parquet(_commits(root, name)).select("version").distinct().collect()
    except AnalysisException:
        return []
    return sorted(r["version"] for r in rows)


def read_all(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """Union of every committed version of an append-only table, or None if it has none."""
    return read_versions(spark, root, name, committed_versions(spark, root, name))


def append_new(df: DataFrame, root: str, name: str, key: str) -> DataFrame:
    """Append the rows of `df` whose `key` the table does not hold yet; return the whole table.

    The anti-join against stored keys is a shuffle join on `key`; a rerun with
    nothing new appends nothing.
    """
    spark = df.sparkSession
    existing = read_all(spark, root, name)
    fresh = df if existing is None else df.join(existing.select(key), key, "left_anti")
    version = new_version()
    write_version(fresh, root, name, version)
    commit(spark, root, name, version)
    return read_all(spark, root, name)


def publish_parts(df: DataFrame, root: str, name: str) -> None:
    """Replace those parts of table `name` (its column `part`) that `df` has rows of; files of other parts stay as they are.

    All parts written by one call become visible together.
    """
    version = new_version()
    path = write_version(df.hint("rebalance", "part"), root, name, version, ["part"])
    written = df.sparkSession.read.schema(df.schema).parquet(path).select("part").distinct()
    written.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(_commits(root, name))


def read_parts(spark: SparkSession, root: str, name: str, schema: StructType, parts: list[int] | None = None) -> DataFrame | None:
    """The newest version of every part of table `name`, or of the given parts; None if the table was never written.

    `schema` leaves out the column `part`.
    """
    try:
        newest = spark.read.parquet(_commits(root, name)).groupBy("part").agg(F.max("version").alias("version")).collect()
    except AnalysisException:
        return None
    paths = [os.path.join(version_path(root, name, r["version"]), f"part={r['part']}")
             for r in newest if parts is None or r["part"] in parts]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
