"""Spark session settings and the shared folder for written tables.

Jobs that write tables, checkpoints or stream state put them under the
folder the cluster names in `spark.checkpoint.dir`.  The setting is read
from the running session; only a local session without one gets a fresh
temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are written for: adaptive execution (coalesces small
# shuffles, splits skewed join partitions, turns joins into broadcasts when
# the measured side is small) and UTC timestamps (the feed is stored in UTC).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "churnlens", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a new temporary one for a local session without it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="churnlens-")
    sc.setCheckpointDir(path)
    spark.conf.set("spark.checkpoint.dir", path)
    return sc.getCheckpointDir() or path


def dataset_tag(data_dir: str) -> str:
    """A folder name for the outputs of one input folder: its name and a short hash of its path."""
    full = os.path.abspath(data_dir.rstrip("/"))
    return f"{os.path.basename(full)}-{hashlib.sha1(full.encode()).hexdigest()[:8]}"


def output_root(spark: SparkSession, output_dir: str | None = None, data_dir: str | None = None) -> str:
    """Where jobs write their tables.

    `output_dir` if given; else the `churnlens.output.dir` setting or `tables/`
    in the shared folder, with one sub-folder per input folder so state kept
    for one dataset (merged customer state, stream checkpoints) never mixes
    with another's.
    """
    if output_dir:
        return output_dir
    base = spark.conf.get("churnlens.output.dir", None) or os.path.join(shared_dir(spark), "tables")
    return os.path.join(base, dataset_tag(data_dir)) if data_dir else base
