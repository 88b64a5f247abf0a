"""Prepares a document corpus for training a language model, in stages that can each be run on its own.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result is
written as Parquet and read again as the next one's documents.  All but the last
return documents with the columns they came with.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import cuckoo, near_copies, packing, personal_data, quality
from churnlens.llm.storage import with_key
from churnlens.session import shared_dir
from churnlens.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is probably of good quality, judged by a network fitted to the labelled ones.

    All documents stay when there are not examples of both good and bad ones to learn from.
    """
    own = [F.col(c).alias(f"own {i}") if c.lower() == "score" else F.col(c) for i, c in enumerate(docs.columns)]
    scored = quality.score_quality(docs.select(*own), quality.quality_labels(spark, data_dir), otherwise=1.0).where(F.col("score") >= quality.THRESHOLD)
    return scored.drop("score").withColumnsRenamed({f"own {i}": c for i, c in enumerate(docs.columns)})


def _kept(docs: DataFrame, find: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The documents that `find` keeps, told apart by doc_id and text; one of exactly repeated ones."""
    rows, key = with_key(docs)
    gone = find(rows, key).where("not kept").select(F.col("row").alias(key))
    return rows.join(gone, key, "left_anti").dropDuplicates(["doc_id", key]).select(*docs.columns)


def one_of_each_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, white space aside: the longest, then the one with the smallest doc_id.

    One of repeated rows stays.  Null and empty texts are copies of one another.
    """
    return _kept(docs, lambda rows, key: cuckoo.find_exact_copies(rows, key))


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id; null ids come last.

    One of repeated rows stays.  Documents without words all stay.
    """
    return _kept(docs, lambda rows, key: near_copies.find_near_copies(rows, key=key))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with personal data in their texts replaced by its kind."""
    return personal_data.mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of token ids, as the pieces of documents that they hold; those of one sequence stand together and in order."""
    return packing.pack_documents(docs, together=True)


STAGES = [
    ("quality classifier", good_quality), ("exact dedup", one_of_each_text), ("n-gram Jaccard join", one_of_near_copies),
    ("personal data", without_personal_data), ("best-fit packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`; each result is kept in a new folder of the cluster's shared one."""
    docs, folder = spark.read.parquet(table_path(data_dir, "documents")), os.path.join(shared_dir(spark), f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
