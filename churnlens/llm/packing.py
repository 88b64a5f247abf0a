"""Packing of tokenized documents into training sequences of fixed length, by best-two-fit.

A sequence is filled greedily with the longest piece that still fits.  Then its
smallest piece is put back if two unpacked pieces fill the gap that leaves more
tightly.  Pieces are dealt at random to packers of some hundred thousand each;
every packer leaves at most a few sequences part-filled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from churnlens.llm.storage import stored, written
from churnlens.llm.tokens import WordTable
from churnlens.llm.words import slices
from churnlens.sources.tables import table_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
#: Pieces that one packer takes.
PACKER_PIECES = 200_000
#: Texts are tokenized in slices of about this many bytes, each distinct word of a slice once.
SLICE_BYTES = 4 << 20
#: Words that a task remembers; only speed depends on it.
TABLE_WORDS = 500_000


def tokenized_pieces(docs: DataFrame, path: str, most: int = SEQUENCE_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """Documents as token ids with an end mark, cut into pieces of at most `most` tokens.

    Returns doc_id, piece, start, length, ids_crc32 and ids: little-endian 32-bit
    numbers, compressed until `unpacked` since they are larger than their text.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(path, most=TABLE_WORDS)  # goes with the task, so that later ones have its memory
        end, codec = end_id.to_bytes(4, "little"), pa.Codec("zstd", 1)
        for b in slices(batches, most_bytes=SLICE_BYTES):
            codes = table.encode_texts(b.column("text"))
            out = [(i, k, (ids := code + end)[k * most * 4:(k + 1) * most * 4])
                   for i, code in enumerate(codes) for k in range(len(code) // 4 // most + 1)]
            doc, piece, ids = zip(*out, strict=True)
            piece = np.array(piece, np.int32)
            yield pa.RecordBatch.from_arrays([
                b.column("doc_id").take(pa.array(doc)), pa.array(piece), pa.array(piece.astype(np.int64) * most),
                pa.array(np.array([len(x) // 4 for x in ids])), pa.array([zlib.crc32(x) for x in ids], pa.int64()),
                pa.array([codec.compress(x, asbytes=True) for x in ids], pa.binary()),
            ], ["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        rows, "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary")


@F.arrow_udf(BinaryType())
def unpacked(ids: pa.Array, length: pa.Array) -> pa.Array:
    """Token ids as they were before `tokenized_pieces` compressed them."""
    codec = pa.Codec("zstd")
    return pa.array([codec.decompress(x, n * 4, asbytes=True) for x, n in zip(ids.to_pylist(), length.to_pylist(), strict=True)], pa.binary())


def best_two_fit(lengths: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset for each piece."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=most + 1)  # unpacked pieces of each length
    after = np.cumsum(left)  # pieces of length n stand in `order` up to here; they are taken from the end
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    sizes = np.arange(most + 1)
    fits = np.maximum.accumulate(np.where(left > 0, sizes, 0))  # the longest unpacked length up to each size

    def take(n: int) -> int:
        left[n] -= 1
        if not left[n]:
            # Lengths from n to the next one that is left now have to do with the one before n.
            more = np.searchsorted(fits, n, "right")
            fits[n:more] = fits[n - 1]
        return n

    def put_back(n: int) -> None:
        left[n] += 1
        if left[n] == 1:
            np.maximum(fits[n:], n, out=fits[n:])

    number = 0
    while fits[most]:
        bin_, gap = [], most
        while gap and fits[gap]:
            bin_.append(take(fits[gap]))
            gap -= bin_[-1]
        if gap and len(bin_) > 1:
            smallest = bin_[-1]
            room = gap + smallest
            first = np.flatnonzero(left[:room] > 0)
            second = fits[room - first]
            second = np.where((second == first) & (left[first] < 2), fits[np.maximum(first - 1, 0)], second)
            both = np.where(second > 0, first + second, 0)
            if len(both) and both.max() > smallest:
                best = int(both.argmax())
                bin_[-1:] = [take(int(first[best])), take(int(second[best]))]
                put_back(smallest)
        at = 0
        for n in bin_:
            after[n] -= 1
            i = order[after[n]]
            sequence[i], offset[i] = number, at
            at += n
        number += 1
    return sequence, offset


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place pieces (any columns, `length` from 1 to `most`) in sequences: adds sequence_id and offset.

    Offsets of a sequence are gapless from 0.  Ties and repeated rows are pieces
    of their own.  An empty table gives an empty one.
    """
    pieces = stored(pieces)
    packers = max(1, -(-pieces.count() // PACKER_PIECES))
    schema = pieces.schema.add("packer", "integer").add("sequence_id", "long").add("offset", "long")

    def place(table: pa.Table) -> pa.Table:
        sequence, offset = best_two_fit(table.column("length").to_numpy(), most)
        packer = table.column("packer").to_numpy().astype(np.int64)
        return table.append_column("sequence_id", pa.array(packer << 40 | sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn("packer", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(packers)).cast("int"))
    return dealt.groupBy("packer").applyInArrow(place, schema).drop("packer")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens, with a checksum of its ids."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), tokenizer).drop("ids")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, together: bool = False) -> DataFrame:
    """Tokenize and pack documents: the token ids of each piece, their checksum, and the place of the piece.

    `ids` holds little-endian 32-bit numbers.  The ids of a sequence's pieces,
    joined by offset, are the sequence.  A null text counts as empty: it is one
    piece that holds only the end mark.  With `together`, the pieces of one
    sequence stand together and in order.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Numbered before they are written, so that the numbers last.  Packing only needs lengths, not ids.
    pieces = written(tokenized_pieces(docs, path).select(
        F.monotonically_increasing_id().alias("number"), "doc_id", "piece", "start", "length", "ids_crc32", "ids"))
    places = pack(pieces.select("number", "length")).drop("length")
    placed = pieces.join(places, "number")
    if together:
        placed = placed.repartition("sequence_id").sortWithinPartitions("sequence_id", "offset")
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", unpacked("ids", "length").alias("ids"))
