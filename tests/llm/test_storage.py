"""Stored steps."""

import os

from pyspark.sql import functions as F

from churnlens.llm.storage import written


def shuffle_files(spark):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {f for top in folders for _, _, names in os.walk(str(top)) for f in names if f.startswith("shuffle_")}


def test_a_stored_step_leaves_no_shuffle_files(spark, tmp_path):
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count()
    before = shuffle_files(spark)
    result = written(counts)
    assert not shuffle_files(spark) - before
    assert {r["count"] for r in result.collect()} == {142, 143}
    counts.write.parquet(str(tmp_path / "other"))  # the setting holds for steps alone
    assert shuffle_files(spark) - before
