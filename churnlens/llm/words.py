"""Words and their hashes for whole Arrow batches of texts, computed with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Those are single bytes in UTF-8, so texts are split
without decoding them.  Equal words have equal 64-bit hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_VALUE = np.random.default_rng(20_11).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = {1: np.ones(1, np.uint64), -1: np.ones(1, np.uint64)}
#: Texts are worked on in slices of about this many bytes, since each byte needs some tens of bytes of arrays.
SLICE_BYTES = 2 << 20
#: Hashes are counted in this many buckets.  The table's size is fixed, whatever the corpus.
BUCKET_BITS = 20


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = x + np.uint64((salt * 2 + 1) * 0xD1342543DE82EF95 % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int, sign: int = 1) -> np.ndarray:
    """The first `n` powers of the hash base modulo 2**64, or of its inverse."""
    if len(_POWERS[sign]) < n:
        base = _BASE if sign == 1 else pow(_BASE, -1, 2**64)
        steps = np.full(max(n, 2 * len(_POWERS[sign])), base, np.uint64)
        steps[0] = 1
        _POWERS[sign] = np.multiply.accumulate(steps)
    return _POWERS[sign][:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each pair, the same wherever the run of values stands."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(len(values) + 1, -1)[starts])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts together and the offsets at which each begins; null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one slice stay near `most_bytes`; a longer text is alone in its slice."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = utf8(batch.column(column))
        first = 0
        while first < batch.num_rows:
            after = max(first + 1, int(np.searchsorted(at, at[first] + most_bytes, "right")) - 1)
            yield batch.slice(first, after - first)
            first = after


@dataclass
class Words:
    """All words of some texts in order: bytes data[starts[i]:ends[i]]; text t has words first[t] to first[t + 1]."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, more_starts: tuple | np.ndarray = (), more_ends: tuple | np.ndarray = ()) -> np.ndarray:
        """Hashes of all words, then those of the further spans of bytes given."""
        return span_hashes(_BYTE_VALUE[self.data], np.r_[self.starts, more_starts].astype(np.int64), np.r_[self.ends, more_ends].astype(np.int64))

    def text_of(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.first))


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of all texts; `lower` turns A-Z into a-z first."""
    data, offsets = utf8(texts)
    if lower:
        data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    inside = ~IS_SPACE[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edge = offsets[offsets < len(data)]
    begins[edge] = inside[edge]
    edge = offsets[offsets > 0] - 1
    finishes[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def commonness(docs: DataFrame, hashes: Callable[[pa.Array], np.ndarray], most_bytes: int = SLICE_BYTES) -> np.ndarray:
    """The binary logarithm of how often hashes of each bucket (their highest bits) occur in all texts, and 0 for ordinary ones.

    `hashes` gives those of some texts, of about `most_bytes`.  Each task reports buckets that hold much
    more than their share, so this tells apart what is common in many places.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for b in slices(batches, most_bytes=most_bytes):
            total += np.bincount(bucket(hashes(b.column("text"))), minlength=len(total))
        some = np.flatnonzero(total > 8 + 4 * total.mean())
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    found = docs.select("text").mapInArrow(rows, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    level = np.zeros(1 << BUCKET_BITS, np.uint8)
    level[found.column("bucket").to_numpy()] = np.log2(found.column("n").to_numpy())
    return level


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
