"""The corpus pipeline on the small tables: each stage's decisions take effect and clean documents stay."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnlens.llm import cuckoo, near_copies
from corpus_pipeline import STAGES, good_quality, one_of_each_text, one_of_near_copies, packed, run


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_stages(spark, small_dir, tmp_path):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for k, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, small_dir).write.parquet(str(tmp_path / str(k)))
        docs = spark.read.parquet(str(tmp_path / str(k)))
        assert docs.columns == columns
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0] and counts[3] == counts[4]
    assert cuckoo.find_exact_copies(docs).where("not kept").count() == 0
    assert near_copies.find_near_copies(docs).where("doc_id <> component_id").count() == 0
    assert run(spark, small_dir).select("doc_id").distinct().count() == counts[-1]


@pytest.mark.parametrize("kept", ["false", "quality = 0"])
def test_without_examples_of_both_labels_all_documents_stay(spark, small_dir, tmp_path, kept):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    spark.read.parquet(os.path.join(small_dir, "labels.parquet")).where(kept).write.parquet(str(tmp_path / "labels.parquet"))
    assert good_quality(spark, docs, str(tmp_path)).count() == docs.count() > 0


def test_each_row_is_judged_by_itself(spark, small_dir):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(1, "a b", "x"), (2, "a  b", "y"), (2, "a  b", "y"), (2, text, "z"), (3, "c", None), (None, text + " end", "n"), (None, text + " end", "n"), (None, "d", "n")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").withColumn("row_number", F.lit(1)).withColumn("row", F.lit(2))
    kept = lambda stage, of: sorted((tuple(r)[:3] for r in stage(spark, of, small_dir).collect()), key=str)
    once = one_of_each_text(spark, docs, small_dir)
    assert once.columns == docs.columns
    assert kept(one_of_each_text, docs) == sorted([rows[1], rows[3], rows[4], rows[5], rows[7]], key=str)
    assert kept(one_of_near_copies, once) == sorted([rows[1], rows[3], rows[4], rows[7]], key=str)
    assert kept(one_of_near_copies, docs.where("doc_id is null")) == sorted([rows[5], rows[7]], key=str)


def test_own_columns_keep_their_names(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).selectExpr("doc_id", "text", "1 as score", "2 as own_score")
    got = good_quality(spark, docs, small_dir)
    assert got.columns == docs.columns and {(r.score, r.own_score) for r in got.collect()} == {(1, 2)}


def test_the_last_stage_gives_whole_training_sequences(spark, small_dir):
    texts = ["one two three", None, "word " * 6000, "four five"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sequences, starts = {}, {}
    for r in packed(spark, docs, small_dir).collect():  # rows come in the order of their sequence
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(sequences.setdefault(r.sequence_id, [])) == r.offset and len(ids) == r.length
        sequences[r.sequence_id] += ids
        starts[r.doc_id, r.start] = r.sequence_id, r.offset, r.length
    found = {d: [] for d in range(len(texts))}
    for (d, _), (sequence, offset, length) in sorted(starts.items()):
        found[d] += sequences[sequence][offset:offset + length]
    assert found == {d: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for d, t in enumerate(texts)}
    assert sorted(map(len, sequences.values())) == [sum(map(len, found.values())) - 4096, 4096]
