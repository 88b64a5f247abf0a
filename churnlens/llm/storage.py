"""Intermediate results in the cluster's shared checkpoint folder, and their way back to the documents."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.session import shared_dir


@contextmanager
def without_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Queries that end in here leave no shuffle files; else those stay until the driver collects garbage, which a large one seldom does."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and go on from there.

    Later steps read it instead of computing it again, and losing an executor
    does not undo it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """Write `df` to the shared folder and go on from there.

    Later steps read it instead of computing it again, losing an executor does
    not undo it, and Spark plans with its true size however many steps led to it.
    """
    path = os.path.join(shared_dir(df.sparkSession), "steps", uuid.uuid4().hex)
    with without_shuffle_files(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a column that tells documents apart by doc_id and text, and that column's name."""
    name = "row_key"
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return docs.withColumn(name, F.xxhash64("doc_id", "text")), name


def with_spots(docs: DataFrame, spots: DataFrame) -> DataFrame:
    """`docs` with the column `spots` that belongs to each doc_id and version, null where there is none."""
    spots = spots.select(F.col("doc_id").alias("of_doc"), F.col("version").alias("of_version"), "spots")
    return docs.join(spots, (docs.version == spots.of_version) & docs.doc_id.eqNullSafe(spots.of_doc), "left").select(*docs.columns, "spots")
