"""Removal of repeated passages: words inside any window of N consecutive words that also starts earlier.

How it scales.  Sending every window of every document through a shuffle would
multiply the corpus.  Instead each window is represented by its anchor, the
smallest-hashed run of a few words inside it.  Equal windows have equal
anchors, and neighbouring windows mostly share one, so a document of n words
sends about n / 7 short rows.  Rows of one anchor meet in a sorted stream:

* windows around an anchor that occurs once occur once, and nothing is sent on;
* a stretch of windows equal to an earlier stretch as a whole is repeated;
* stretches that share an anchor but differ (an edited copy, the edge of a
  common paragraph) are contested.  Their texts are read again, dealt out by
  anchor, and each task compiles Aho-Corasick automata of the windows in its
  shares and runs the stretches through them to find every occurrence.

The contested stretches of a common anchor are dealt out in shares of bounded
size.  Each share sends on a digest of every distinct window with its first
place, and where shares have a window in common, only the earliest place stays
a first one.  So a passage that very many documents hold between different
words needs no more memory than a rare one.  Only the short rows of the sorted
stream meet in one task for each anchor, however common it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.storage import stored, with_spots
from churnlens.llm.words import mix, slices, span_hashes, split_words
from churnlens.sources.tables import table_path

WINDOW = 20
ANCHOR_WORDS = 8
#: Contested stretches of one anchor that are searched together; beyond it they are dealt out in several shares.
SHARE = 4000

STRETCH = "anchor long, stretch long, doc_id long, version int, start int, n int"


def _stretches(texts: pa.Array, window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: text number, first word in the text, number of windows, anchor and content hash."""
    words = split_words(texts)
    hashes, text = words.hashes(), words.text_of()
    n = len(hashes)
    if n < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    k = min(ANCHOR_WORDS, window)
    grams = span_hashes(hashes, np.arange(n - k + 1), np.arange(k, n + 1))
    first = np.arange(n - window + 1)
    anchor = first + sliding_window_view(grams, window - k + 1).argmin(axis=1)
    whole = text[first] == text[first + window - 1]
    first, anchor = first[whole], anchor[whole]
    if not len(first):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    cut = np.flatnonzero(np.r_[True, (np.diff(anchor) != 0) | (np.diff(first) != 1)])
    length = np.diff(np.r_[cut, len(first)])
    start, at = first[cut], anchor[cut]
    content = span_hashes(hashes, start, start + length - 1 + window) + mix((at - start).astype(np.uint64))
    return text[start], start - words.first[text[start]], length, grams[at], content


def _anchor_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            text, start, n, anchor, content = _stretches(b.column("text"), window)
            yield pa.RecordBatch.from_arrays([
                pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), b.column("doc_id").take(pa.array(text)),
                b.column("version").take(pa.array(text)), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32)),
            ], ["anchor", "stretch", "doc_id", "version", "start", "n"])
    return rows


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows of integers without those equal to the row before: a stretch of an exactly repeated document counts once."""
    last = None
    for b in batches:
        if not b.num_rows:
            continue
        rows = pa.concat_batches([last, b]) if last else b
        new = np.zeros(rows.num_rows - 1, bool)
        for c in rows.columns:
            value, null = c.fill_null(0).to_numpy(), c.is_null().to_numpy(zero_copy_only=False)
            new |= (value[1:] != value[:-1]) | (null[1:] != null[:-1])
        yield b.filter(pa.array(new if last else np.r_[True, new]))
        last = b.slice(b.num_rows - 1)


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor, stretch and place: later copies of a stretch, and the first copy of each contested one.

    Only the last row of a batch and the first stretch of its last anchor are
    carried on, so a very common anchor passes through in constant memory.
    """
    last, held = None, None
    for b in _distinct(batches):
        if not b.num_rows:
            continue
        anchor, stretch = (b.column(c).to_numpy() for c in ("anchor", "stretch"))
        new_anchor = np.r_[last is None or anchor[0] != last[0], anchor[1:] != anchor[:-1]]
        new = new_anchor | np.r_[last is None or stretch[0] != last[1], stretch[1:] != stretch[:-1]]
        last = anchor[-1], stretch[-1]
        firsts = np.flatnonzero(new)
        opens = new_anchor[firsts]
        followed = np.r_[~opens[1:], False] if len(firsts) else opens
        contested = firsts[~opens | followed]
        out = []
        if len(firsts) and not opens[0] and held is not None:
            out.append(held)
        if len(firsts):
            held = b.slice(firsts[-1], 1) if opens[-1] else None
        keep = np.sort(np.r_[np.flatnonzero(~new), contested])
        out.append(b.take(pa.array(keep)))
        repeated = [np.zeros(1, bool)] * (len(out) - 1) + [~new[keep]]
        for part, flag in zip(out, repeated, strict=True):
            yield part.append_column("repeated", pa.array(flag))


def _contested_texts(window: int):
    """Cut the words of contested stretches out of their documents."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            words = split_words(b.column("text"))
            data = words.data.tobytes()
            out = []
            for i, spots in enumerate(b.column("spots").to_pylist()):
                for s in spots or ():
                    at = int(words.first[i]) + s["start"]
                    text = b" ".join(data[words.starts[w]:words.ends[w]] for w in range(at, at + s["n"] + window - 1))
                    out.append((s["anchor"], s["share"], b["doc_id"][i].as_py(), b["version"][i].as_py(), s["start"], text, s["shares"] > 1))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.bool_()), strict=True)],
                    ["anchor", "share", "doc_id", "version", "start", "words", "divided"])
    return rows


def _locate(rows: list[tuple], window: int) -> list[tuple]:
    """Windows of the rows, given in document order, that an earlier row or place also has.

    Where other shares may have the same windows, the first place of each is
    returned too, with a digest of the window.
    """
    letters: dict[bytes, str] = {}
    automaton = ahocorasick.Automaton()
    texts, found = [], []
    for row, (doc_id, version, start, words, divided) in enumerate(rows):
        # Each distinct word becomes one character, so that a window is a string of `window` characters.
        words = words.split(b" ")
        text = "".join(letters.setdefault(w, chr(len(letters) + 1)) for w in words)
        texts.append(text)
        for i in range(len(text) - window + 1):
            if text[i:i + window] not in automaton:
                automaton.add_word(text[i:i + window], (row, i))
                if divided:
                    found.append((doc_id, version, start + i, hashlib.blake2b(b" ".join(words[i:i + window]), digest_size=16).digest()))
    automaton.make_automaton()
    for row, (doc_id, version, start, *_) in enumerate(rows):
        for end, first in automaton.iter(texts[row]):
            i = end - window + 1
            if first != (row, i):
                found.append((doc_id, version, start + i, None))
    return found


def _later_windows(window: int):
    """Search sorted stretches share by share, small shares of different anchors together."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(held: list[tuple]) -> Iterator[pa.RecordBatch]:
            if found := _locate(held, window):
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (
                    pa.int64(), pa.int32(), pa.int32(), pa.binary()), strict=True)], ["doc_id", "version", "start", "window"])

        held: list[tuple] = []
        last = None, None
        for b in batches:
            for anchor, share, *row in zip(*(c.to_pylist() for c in b.columns), strict=True):
                # Two shares of one anchor together would not be in document order.
                if held and (anchor, share) != last and (len(held) >= SHARE or anchor == last[0]):
                    yield from result(held)
                    held = []
                last = anchor, share
                if not held or held[-1] != tuple(row):  # else the document is an exactly repeated row
                    held.append(tuple(row))
        if held:
            yield from result(held)
    return rows


def _without(window: int):
    """Drop the marked words and describe what is left."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            words = split_words(b.column("text"))
            change = np.zeros(len(words.starts) + 1, np.int64)
            spots = b.column("spots")
            at = np.asarray(spots.value_lengths().fill_null(0))
            codes = spots.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            start = np.repeat(words.first[:-1], at) + codes // 64
            np.add.at(change, start, 1)
            np.add.at(change, start + codes % 64 + window - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            data, kept = words.data.tobytes(), []
            spans = list(zip(words.starts.tolist(), words.ends.tolist(), gone.tolist(), strict=True))
            for first, after in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                kept.append(b" ".join([data[s:e] for s, e, x in spans[first:after] if not x]))
            removed = np.r_[0, np.cumsum(gone)]
            yield pa.RecordBatch.from_arrays([
                b.column("doc_id"), pa.array(np.diff(words.first)), pa.array(np.diff(removed[words.first])), pa.array(kept, pa.binary()).cast(pa.string()),
            ], ["doc_id", "n_words", "n_removed", "text"])
    return rows


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document, its words without those in windows of `window` words that also start earlier.

    Earlier means a smaller doc_id, or the same document further left; windows
    are judged on the input.  Returns doc_id, n_words, n_removed and text (the
    words left, joined by single spaces).  A null text has no words.  Documents
    shorter than the window stay whole.  A null doc_id comes before all others;
    of different texts under one doc_id either may come first; an exactly
    repeated row is the same document again and gets the same result as the
    first.  Other columns are ignored.  `window` may be 9 to 60 words.
    """
    if not ANCHOR_WORDS < window <= 60:
        raise ValueError("window must be 9 to 60 words")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("doc_id", "text").alias("version"), "text")
    place = ["doc_id", "version", "start"]
    marked = (docs.mapInArrow(_anchor_rows(window), STRETCH).repartition("anchor")
              .sortWithinPartitions("anchor", "stretch", *place).mapInArrow(_repeats, STRETCH + ", repeated boolean"))
    marked = stored(marked)

    contested = marked.where("not repeated")
    shares = contested.groupBy("anchor").agg(F.ceil(F.count("*") / F.lit(SHARE)).cast("int").alias("shares"))
    spots = contested.join(shares, "anchor").withColumn("share", F.pmod(F.hash("version", "start"), "shares")).groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("anchor", "share", "shares", "start", "n")).alias("spots"))
    found = stored(with_spots(docs, spots)
                   .mapInArrow(_contested_texts(window), "anchor long, share int, doc_id long, version int, start int, words binary, divided boolean")
                   .repartition("anchor", "share").sortWithinPartitions("anchor", "share", *place)
                   .mapInArrow(_later_windows(window), "doc_id long, version int, start int, window binary"))
    elsewhere = (found.where("window is not null").withColumn("rank", F.rank().over(Window.partitionBy("window").orderBy(*place)))
                 .where("rank > 1"))
    later = found.where("window is null").select(*place).unionByName(elsewhere.select(*place)).withColumn("n", F.lit(1))

    spots = (marked.where("repeated").select(*place, "n").unionByName(later).groupBy("doc_id", "version")
             .agg(F.collect_list(F.col("start").cast("long") * 64 + F.col("n")).alias("spots")))
    return with_spots(docs, spots).mapInArrow(_without(window), "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words kept per document once passages of 20 words seen earlier are removed, with a digest of the text left."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    return remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
