"""Quality rules on whole texts: length, symbols, repeated lines, and repetition found through suffix arrays.

The words of each text are sorted by everything that follows them.  Neighbours
in that order share the longest beginnings, and the length that a word shares
with its neighbours is the longest passage starting there that the text holds
again.  Each is the innermost common-prefix interval of its word, so together
they cover what all maximal repeated passages cover.  A text goes when such
passages fill too much of it, or when one of them is too long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.words import Words, mix, slices, span_hashes, split_words
from churnlens.sources.tables import table_path

LEAST_WORDS = 50
#: Most of a text's words, in per cent, that may lie in three-word windows found twice.
MOST_WINDOW_PERCENT = 50
#: Shorter repeated passages are ordinary phrases and don't count as repetition.
PASSAGE_WORDS = 8
#: Most of a text's words, in per cent, that repeated passages may cover.
MOST_COVERED_PERCENT = 40
#: The longest passage that a text may hold twice.
LONGEST_PASSAGE = 100

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered_words", "longest_repeat"]


def suffix_array(letters: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Positions sorted by the letters from there to ends[position].

    Ranks by the first h letters give ranks by the first 2h; only positions that
    are still tied are sorted again.
    """
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    new = np.r_[True, letters[order[1:]] != letters[order[:-1]]][:n]
    place, known, rank = np.arange(n), 1, np.empty(n, np.int64)
    suffix = order
    while len(place):
        group = np.cumsum(new) - 1
        rank[suffix] = place[new][group]  # a group's rank is the place of its first member
        tied = np.bincount(group)[group] > 1
        place, suffix = place[tied], suffix[tied]
        after = suffix + known
        follows = np.where(after < ends[suffix], rank[np.minimum(after, n - 1)] + 1, 0)
        key = rank[suffix] * (n + 1) + follows
        by = np.argsort(key, kind="stable")
        suffix, key = suffix[by], key[by]
        order[place] = suffix
        new = np.r_[True, key[1:] != key[:-1]][:len(key)]
        known *= 2
    return order


def repeat_lengths(letters: np.ndarray, ends: np.ndarray, least: int) -> np.ndarray:
    """For each position, the longest run of letters from there that occurs again; 0 if shorter than `least`."""
    order = suffix_array(letters, ends)
    a, b = order[:-1], order[1:]
    fits = (a + least <= ends[a]) & (b + least <= ends[b])
    a, b = a[fits], b[fits]
    same = span_hashes(letters, a, a + least) == span_hashes(letters, b, b + least)
    a, b = a[same], b[same]
    shared, room = np.full(len(a), least), np.minimum(ends[a] - a, ends[b] - b)
    step = 1 << int(room.max(initial=1)).bit_length()
    while step := step >> 1:
        longer = np.flatnonzero(shared + step <= room)
        i, j, n = a[longer], b[longer], shared[longer] + step
        shared[longer[span_hashes(letters, i, i + n) == span_hashes(letters, j, j + n)]] += step
    longest = np.zeros(len(letters), np.int64)
    np.maximum.at(longest, a, shared)
    np.maximum.at(longest, b, shared)
    return longest


def covered(longest: np.ndarray, least: int) -> np.ndarray:
    """Which positions lie in a repeated run of at least `least` letters."""
    start = np.flatnonzero(longest >= least)
    edges = np.bincount(start, minlength=len(longest) + 1) - np.bincount(start + longest[start], minlength=len(longest) + 1)
    return np.cumsum(edges)[:-1] > 0


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Where the lines that hold a word begin and end."""
    breaks = np.flatnonzero(words.data == 10)
    starts = np.unique(np.r_[words.offsets[:-1], breaks + 1])
    starts = starts[starts < len(words.data)]
    ends = np.minimum(np.r_[breaks, len(words.data)][np.searchsorted(breaks, starts)],
                      words.offsets[np.searchsorted(words.offsets, starts, "right")])
    some = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    return starts[some], ends[some]


def measures(texts: pa.Array) -> list[np.ndarray]:
    """For each text: words, characters in words, symbols, repeated lines, words in repeated three-word windows,
    words in repeated passages, and words of the longest passage that occurs again."""
    words = split_words(texts)
    n, text = len(texts), words.text_of()
    starts, ends = _lines(words)
    hashes = words.hashes(starts, ends)
    # Each text writes in letters of its own, so no passage is shared between texts.
    letters = mix(hashes[:len(text)] ^ mix(text.astype(np.uint64)))
    longest = repeat_lengths(letters, words.first[text + 1], 3)

    def total(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(marks)][at])

    line_text = np.searchsorted(words.offsets, starts, "right") - 1
    _, one_of_each = np.unique(mix(hashes[len(text):] ^ mix(line_text.astype(np.uint64))), return_index=True)
    in_word = np.zeros(len(words.data) + 1, np.int8)
    in_word[words.starts] += 1
    in_word[words.ends] -= 1  # no word begins where another ends
    character = (np.cumsum(in_word[:-1], dtype=np.int8) > 0) & (words.data & 0xC0 != 0x80)
    most = np.zeros(n, np.int64)
    np.maximum.at(most, text, np.where(longest >= PASSAGE_WORDS, longest, 0))
    return [np.diff(words.first), total(character, words.offsets), total(_IS_SYMBOL[words.data], words.offsets),
            np.bincount(line_text, minlength=n) - np.bincount(line_text[one_of_each], minlength=n),
            total(covered(longest, 3), words.first), total(covered(longest, PASSAGE_WORDS), words.first), most]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in slices(batches):
        yield pa.RecordBatch.from_arrays([b.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in measures(b.column("text")))], ["doc_id", *_COUNTS])


def judge_repetition(docs: DataFrame, covered_percent: int = MOST_COVERED_PERCENT, longest: int = LONGEST_PASSAGE) -> DataFrame:
    """Counts of each document, and whether it is kept.

    Words are runs of other characters than ASCII white space.  A document is
    `base_failed` with fewer than 50 words, or with more than half of them in
    three-word windows that the text holds twice.  It is `kept` if it passes
    that, repeated passages of eight words or more cover at most
    `covered_percent` per cent of it (n_covered_words), and none is longer than
    `longest` words (longest_repeat).  n_dup_lines counts lines with a word that
    equal an earlier line of the text.

    One row for each row of `docs`, repeated rows included.  A null or empty text
    has no words, so it is not kept.  A null doc_id stays null.  Other columns
    are ignored.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_WINDOW_PERCENT)
    calm = (F.col("n_covered_words") * 100 <= F.col("n_words") * covered_percent) & (F.col("longest_repeat") <= longest)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_measure, "doc_id long, " + ", ".join(f"{c} long" for c in _COUNTS))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & calm)


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are too short or repeat themselves too much to train on."""
    return judge_repetition(spark.read.parquet(table_path(data_dir, "documents")))
