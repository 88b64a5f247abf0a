"""Byte-level token ids for whole corpora, and the texts that those ids stand for.

Spark splits the texts into words and counts them.  Words that fill at least
one in 2**19 of all places, of which there can be no more than 2**19, are
encoded once and handed to every task as a table.  Any other word is encoded
once by each task that meets it, since sending every place of every word
through a shuffle and back would move several times the corpus.  Each document
then takes its words' ids by position.  Decoding joins the ids with the
vocabulary's table of pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tokens import WordTable, load_tokenizer, words_with_space
from churnlens.llm.words import slices, utf8
from churnlens.sources.tables import table_path

#: The word table holds no more words than this.
TABLE_WORDS = 2**19

_tables: dict[tuple, WordTable] = {}


def frequent_words(docs: DataFrame, path: str) -> dict[str, bytes]:
    """Words that fill at least one in TABLE_WORDS of all places of a word, with their ids."""
    blanks = F.length("text") - F.length(F.translate("text", " \t\n\x0b\f\r", ""))
    places = docs.agg(F.sum(blanks + 1)).first()[0] or 0  # at least as many as there are words
    words = docs.select(F.explode(F.split("text", r"(?<=[^ \t-\r])(?=[ \t-\r])")).alias("word")).groupBy("word").count()
    words = words.where((F.col("count") * TABLE_WORDS >= places) & (F.length("word") > 0))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(path)
        for b in batches:
            found = b.column("word").cast(pa.binary())
            yield pa.RecordBatch.from_arrays([found, pa.array(table.look_up(found.to_pylist()), pa.binary())], ["word", "ids"])

    return {bytes(r.word).decode(): bytes(r.ids) for r in words.select("word").mapInArrow(encode, "word binary, ids binary").toLocalIterator()}


@cache
def pieces(path: str) -> pa.Array:
    """The bytes that each id of a byte-level vocabulary stands for."""
    tokenizer = load_tokenizer(path)
    # Such vocabularies write printable bytes as themselves and the others, in order, as characters from U+0100.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    letters = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}
    special = tokenizer.get_added_tokens_decoder()
    return pa.array([special[i].content.encode() if i in special else bytes(letters[c] for c in tokenizer.id_to_token(i))
                     for i in range(tokenizer.get_vocab_size())], pa.large_binary())


def decode(ids: pa.ListArray, path: str) -> pa.Array:
    """Texts of id lists: each id is joined with its piece, and the pieces of a list are one text."""
    found = pieces(path).take(ids.flatten())
    data, at = utf8(found)
    ends = at[np.r_[0, np.cumsum(ids.value_lengths().to_numpy())]]
    raw = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)])
    try:
        return raw.cast(pa.large_string()).cast(pa.string())
    except pa.ArrowInvalid:  # ids that end inside a character
        return pa.array([x.as_py().decode("utf-8", "replace") for x in raw], pa.string())


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of every document, and the text they decode to.

    `path` names a byte-level tokenizer file that every executor can read.
    Returns doc_id, n_tokens, ids (decimal, joined by commas) and decoded.  A
    null text counts as empty and has no ids.  Repeated rows are encoded each;
    other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = docs.sparkSession.sparkContext.broadcast(frequent_words(docs, path))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = path, id(known.value)
        if key not in _tables:
            _tables.clear()
            _tables[key] = WordTable(path, known.value)
        for b in slices(batches):
            data, at = utf8(b.column("text"))
            whole = data.tobytes()
            codes = _tables[key].encode([words_with_space(whole[s:e]) for s, e in zip(at[:-1], at[1:], strict=True)])
            count = np.array([len(c) // 4 for c in codes])
            ids = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(count)].astype(np.int32)), pa.array(np.frombuffer(b"".join(codes), np.int32)))
            numbers = pa.ListArray.from_arrays(ids.offsets, ids.values.cast(pa.string()))
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(count), pc.binary_join(numbers, ","), decode(ids, path)],
                                             ["doc_id", "n_tokens", "ids", "decoded"])

    return docs.mapInArrow(rows, "doc_id long, n_tokens long, ids string, decoded string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    digest = lambda c: F.sha2(F.col(c).cast("binary"), 256)
    return encode_documents(spark.read.parquet(table_path(data_dir, "documents")), path).select(
        "doc_id", "n_tokens", digest("ids").alias("ids_sha256"), digest("decoded").alias("decoded_sha256"))
