"""Exact copies found through cuckoo-filter indexes of text digests.

Texts are compared without white space.  Each task keeps a cuckoo filter over
the digests it has met: small fingerprints that say "surely new" or "maybe
known".  Only a maybe is verified, against the digest stored in the same slot.
Digests can be removed again when documents are withdrawn, and a full filter is
rebuilt at twice the size from its stored digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.storage import stored
from churnlens.sources.tables import table_path

WHITE_SPACE = " \t\n\x0b\f\r"
#: Copies of one text are first combined within this many parts, so that a text copied without end burdens no single task.
SALTS = 64


class CuckooIndex:
    """Values by digest; each digest sits in one of two buckets of four slots, told by its fingerprint."""

    SLOTS = 4
    MOST_MOVES = 200

    def __init__(self, buckets: int = 256):
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.mask = buckets - 1  # the number of buckets is a power of two
        self.prints = [bytearray(2 * self.SLOTS) for _ in range(buckets)]
        self.entries: list[list] = [[None] * self.SLOTS for _ in range(buckets)]
        self.size = 0

    def _home(self, digest: bytes) -> tuple[bytes, int]:
        return bytes((digest[0] | 1, digest[1])), int.from_bytes(digest[2:8], "little") & self.mask

    def _other(self, fingerprint: bytes, bucket: int) -> int:
        return bucket ^ (int.from_bytes(fingerprint, "little") * 0x5BD1E995 & self.mask)

    def _slot(self, digest: bytes) -> tuple[int, int] | None:
        fingerprint, bucket = self._home(digest)
        for b in (bucket, self._other(fingerprint, bucket)):
            if fingerprint in self.prints[b]:  # maybe known: verify against what the bucket stores
                for s, entry in enumerate(self.entries[b]):
                    if entry is not None and entry[0] == digest:
                        return b, s
        return None

    def get(self, digest: bytes) -> Any:
        at = self._slot(digest)
        return None if at is None else self.entries[at[0]][at[1]][1]

    def put(self, digest: bytes, value: Any) -> None:
        at = self._slot(digest)
        if at is not None:
            self.entries[at[0]][at[1]] = digest, value
            return
        self.size += 1
        entry = digest, value
        fingerprint, bucket = self._home(digest)
        for move in range(self.MOST_MOVES):
            for b in (bucket, self._other(fingerprint, bucket)):
                if None in self.entries[b]:
                    self._set(b, self.entries[b].index(None), fingerprint, entry)
                    return
            bucket = self._other(fingerprint, bucket)
            s = move % self.SLOTS
            moved, old = self.entries[bucket][s], bytes(self.prints[bucket][2 * s:2 * s + 2])
            self._set(bucket, s, fingerprint, entry)
            entry, fingerprint = moved, old
            bucket = self._other(fingerprint, bucket)
        held = [e for bucket in self.entries for e in bucket if e is not None] + [entry]
        self._clear(2 * len(self.entries))
        for digest, value in held:
            self.put(digest, value)

    def remove(self, digest: bytes) -> bool:
        at = self._slot(digest)
        if at is not None:
            self._set(*at, b"\0\0", None)
            self.size -= 1
        return at is not None

    def items(self) -> Iterator[tuple[bytes, Any]]:
        return (e for bucket in self.entries for e in bucket if e is not None)

    def _set(self, bucket: int, slot: int, fingerprint: bytes, entry: tuple | None) -> None:
        self.prints[bucket][2 * slot:2 * slot + 2] = fingerprint
        self.entries[bucket][slot] = entry


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the digests dealt to this task and return one row for each that has copies."""
    index = CuckooIndex()
    for b in batches:
        for digest, copies, *best in zip(*(c.to_pylist() for c in b.columns), strict=True):
            known = index.get(digest)
            index.put(digest, (copies, best) if known is None else (copies + known[0], max(best, known[1])))
    rows = [(digest, copies, best[2]) for digest, (copies, best) in index.items() if copies > 1]
    for i in range(0, len(rows), 10_000):
        digest, copies, row = zip(*rows[i:i + 10_000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(digest, pa.binary()), pa.array(copies, pa.int64()), pa.array(row, pa.int64())],
                                         ["digest", "copies", "keep_row"])


def digest_of(text: str) -> F.Column:
    """SHA-256 of the column's text without white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "").cast("binary"), 256)


def find_exact_copies(docs: DataFrame, key: str | None = None) -> DataFrame:
    """For every row of `docs`, the row that stays for its text.

    Of rows whose texts are equal apart from white space, the longest stays,
    then the one with the smallest doc_id (a null doc_id last), then any one of
    exactly repeated rows.  Returns doc_id, keep_id, group_size, kept and
    text_sha256 (of the text without white space).  Null texts count as empty
    and are copies of one another.  Other columns are ignored, but `key` may
    name one that tells documents apart; it is then returned as row, and exactly
    repeated rows are one document.
    """
    row = F.col(key) if key else F.monotonically_increasing_id()
    rows = stored(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.unhex(digest_of(F.col("text"))).alias("digest"),
        F.coalesce(F.length("text"), F.lit(0)).alias("length"), row.alias("row")))
    # The greatest of these wins: longest text, then smallest id.
    best = F.max(F.struct("length", F.coalesce(-F.col("doc_id"), F.lit(-2**63)).alias("order"), (-F.col("row")).alias("row")))
    partly = rows.groupBy("digest", (F.col("row") % SALTS).alias("salt")).agg(F.count("*").alias("copies"), best.alias("best"))
    groups = (partly.select("digest", "copies", "best.*").repartition("digest")
              .mapInArrow(_combine, "digest binary, copies long, keep_row long").withColumn("keep_row", -F.col("keep_row")))
    keepers = groups.join(rows.select(F.col("row").alias("keep_row"), F.col("doc_id").alias("keep_id")).distinct(), "keep_row")
    return rows.join(keepers, "digest", "left").select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"), *(["row"] if key else []))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of one another, and which of each group stays."""
    return find_exact_copies(spark.read.parquet(table_path(data_dir, "documents")))
