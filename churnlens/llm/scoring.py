"""What the text classifiers share: bounded samples of labelled documents, and scores for whole tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from churnlens.llm.words import slices


def labelled_texts(docs: DataFrame, labels: DataFrame, most_rows: int, most_chars: int) -> tuple[pa.Array, np.ndarray]:
    """At most `most_rows` whole texts of each label, 0 or 1, picked by hash of their doc_id.

    `labels` has doc_id and label.  Rows with a null in either, and texts of more
    than `most_chars` characters, are no examples.
    """
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label"))
             .where("doc_id is not null and label in (0, 1)").distinct())
    short = docs.where(F.length("text") <= most_chars).select(F.col("doc_id").cast("long").alias("doc_id"))
    usable = known.join(short, "doc_id", "left_semi")
    order = F.xxhash64("doc_id"), F.col("doc_id")
    picked = usable.where("label = 0").orderBy(*order).limit(most_rows).union(usable.where("label = 1").orderBy(*order).limit(most_rows))
    texts = docs.where(F.length("text") <= most_chars).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = texts.join(F.broadcast(picked), "doc_id").toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending"), ("label", "ascending")])
    return found.column("text").combine_chunks(), found.column("label").to_numpy()


def with_score(docs: DataFrame, score: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """`docs` with a column `score` computed from whole texts; it takes the place of one that is there."""
    kept = [f.name for f in docs.schema if f.name.lower() != "score"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(score(b.column("text")), pa.float64())], [*kept, "score"])

    docs = docs.select(*kept)
    return docs.mapInArrow(rows, StructType([*docs.schema.fields, StructField("score", DoubleType())]))


def held_out(doc_id: str, parts: int, part: int) -> F.Column:
    """Whether a document is kept from training: decided by a checksum of its id, so it never changes."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))
