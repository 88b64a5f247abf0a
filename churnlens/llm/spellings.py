"""Spelling variants: words of a corpus that are one letter away from a far more frequent one.

Letters form a few groups, and a word is described by how many it has of each.
One inserted, deleted or replaced letter adds at most one to a single count (a
surplus) and takes at most one from another (a deficit).  A trie holds the words
by successive counts; a depth-first search that may spend one surplus and one
deficit reaches the leaves of all possible neighbours, and only their words are
compared letter by letter.

The first counts also say which task holds a word.  Each word visits the tasks
that one surplus and one deficit can lead to, so no task needs the whole
vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored
from churnlens.llm.words import Words, slices, utf8

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: How many times as frequent the usual form of a word is.
DOMINANCE = 5
#: Letters counted together, the rarer ones in larger groups.  All others are the last group.
LETTER_GROUPS = ("e", "n", "t", "i", "a", "r", "h", "o", "s", "u", "c", "l", "d", "gb", "émwf")
#: Counts that decide which task holds a word.
TASK_LEVELS = 4
#: Letters compared at once.
COMPARED = 4_000_000

_GROUP = np.full(65536, len(LETTER_GROUPS), np.uint8)
for _i, _letters in enumerate(LETTER_GROUPS):
    _GROUP[[ord(c) for c in _letters]] = _i


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Longest runs of letters from A to Z, a to z and U+00C0 to U+00FF in UTF-8 texts; A-Z become a-z."""
    data = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    inside = (data >= 97) & (data <= 122) | (data == 0xC3)
    inside[1:] |= data[:-1] == 0xC3
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edge = offsets[offsets < len(data)]
    begins[edge] = inside[edge]
    edge = offsets[offsets > 0] - 1
    finishes[edge] = inside[edge]
    starts = np.flatnonzero(begins)
    return Words(data, offsets, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def lengths(runs: Words) -> np.ndarray:
    """Letters of each run."""
    two_bytes = np.r_[0, np.cumsum(runs.data == 0xC3)]
    return runs.ends - runs.starts - (two_bytes[runs.ends] - two_bytes[runs.starts])


def _count(least_letters: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            runs = letter_runs(*utf8(b.column("text")))
            long = np.flatnonzero(lengths(runs) >= least_letters)
            _, first, n = np.unique(runs.hashes()[long], return_index=True, return_counts=True)
            starts, ends = runs.starts[long[first]], runs.ends[long[first]]
            at = np.r_[0, np.cumsum(ends - starts)]
            letters = runs.data[np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts)]
            words = pa.Array.from_buffers(pa.string(), len(n), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(letters)])
            yield pa.RecordBatch.from_arrays([words, pa.array(n)], ["word", "n"])
    return rows


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Runs of letters with A-Z lower-cased that are long and frequent enough: word and n."""
    return (docs.select("text").mapInArrow(_count(least_letters), "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def letters_of(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words together, and where each word's begin."""
    texts = words.to_pylist()
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.r_[0, np.cumsum([len(w) for w in texts])].astype(np.int64)


def group_counts(letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many letters of each group every word has."""
    groups, n = len(LETTER_GROUPS) + 1, len(at) - 1
    of = np.repeat(np.arange(n), np.diff(at))
    return np.bincount(of * groups + _GROUP[np.minimum(letters, 65535)], minlength=n * groups).reshape(n, groups)


class CountTrie:
    """Vectors of counts, one level for each count; a leaf is the vector's number."""

    def __init__(self, vectors: list[tuple[int, ...]]):
        self.root: dict = {}
        for number, vector in enumerate(vectors):
            node = self.root
            for count in vector[:-1]:
                node = node.setdefault(count, {})
            node[vector[-1]] = number

    def near(self, vector: tuple[int, ...], surplus: int = 1, deficit: int = 1) -> list[int]:
        """Vectors that have at most so much more in all counts together, and at most so much less."""
        found, ways, last = [], [(self.root, 0, surplus, deficit)], len(vector)
        while ways:
            node, level, more, less = ways.pop()
            while level < last:
                count = vector[level]
                level += 1
                if more and (other := node.get(count + 1)) is not None:
                    ways.append((other, level, more - 1, less))
                if less and (other := node.get(count - 1)) is not None:
                    ways.append((other, level, more, less - 1))
                if (node := node.get(count)) is None:
                    break
            else:
                found.append(node)
        return found


def _one_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of letters differ by one replaced letter or, if b is one longer, one inserted."""
    size = a.shape[1]
    if b.shape[1] == size:
        return np.count_nonzero(a != b, axis=1) == 1
    ahead, behind = a != b[:, :size], (a != b[:, 1:])[:, ::-1]
    same = lambda differs: np.where(differs.any(axis=1), differs.argmax(axis=1), size)
    return same(ahead) + same(behind) >= size


def near_words(words: pa.Array, resident: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of words that are one letter apart, each once; one of the two is resident."""
    letters, at = letters_of(words)
    counts, size = group_counts(letters, at), np.diff(at)
    order = np.lexsort((*counts.T[::-1], ~resident))
    counts, size = counts[order], size[order]
    home = resident[order]
    new = np.r_[True, (counts[1:] != counts[:-1]).any(axis=1) | (home[1:] != home[:-1])][:len(order)]
    first = np.flatnonzero(new)
    after, vectors, homes = np.r_[first[1:], len(order)], list(map(tuple, counts[first].tolist())), int(home[first].sum())
    trie, meet = CountTrie(vectors[:homes]), []
    for k, vector in enumerate(vectors):
        meet += [(k, leaf) for leaf in trie.near(vector) if k <= leaf or k >= homes]
    if not meet:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = np.array(meet).T
    a, b = np.where(size[first[a]] > size[first[b]], (b, a), (a, b))  # the shorter word comes first

    # Letters of all words of one length are the rows of a matrix.
    row, table = np.zeros(len(order), np.int64), {}
    for n in np.unique(size).tolist():
        own = np.flatnonzero(size == n)
        row[own], table[n] = np.arange(len(own)), letters[at[order[own]][:, None] + np.arange(n)].astype(np.uint16 if letters.max() < 65536 else np.uint32)
    found = []
    kind = size[first[a]] * 2 + (size[first[b]] > size[first[a]])
    for k in np.unique(kind).tolist():
        of, n = kind == k, k // 2
        left, right = a[of], b[of]
        wide = after[right] - first[right]
        pairs = (after[left] - first[left]) * wide
        ends = np.cumsum(pairs)
        for start in range(0, int(ends[-1]), max(1, COMPARED // n)):
            pair = np.arange(start, min(start + max(1, COMPARED // n), int(ends[-1])))
            which = np.searchsorted(ends, pair, "right")
            inner = pair - (ends - pairs)[which]
            i, j = first[left][which] + inner // wide[which], first[right][which] + inner % wide[which]
            if k % 2 == 0:
                once = (left[which] != right[which]) | (i < j)
                i, j = i[once], j[once]
            near = _one_apart(table[n][row[i]], table[n + k % 2][row[j]])
            found.append((order[i[near]], order[j[near]]))
    return np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found])


def _visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word for the task that holds it, and for those with a higher number that may hold its neighbours."""
    unit = [1 << 16 * k for k in range(TASK_LEVELS)]
    steps = {0: ()} | {m - less: (i, j) for i, m in enumerate([*unit, 0]) for j, less in enumerate([*unit, 0]) if m > less}
    for b in batches:
        counts = np.minimum(group_counts(*letters_of(b.column("word"))), 2**14)[:, :TASK_LEVELS]
        task = counts @ np.array(unit)
        for step, way in steps.items():
            some = np.flatnonzero(counts[:, way[1]] > 0) if way and way[1] < TASK_LEVELS else np.arange(b.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(task[some] + step), pa.array(np.full(len(some), not step)), *b.take(pa.array(some)).columns],
                                             ["task", "resident", "word", "n"])


def _nearest(table: pa.Table) -> pa.Table:
    """How many near words each word has in this task, and the most frequent of them."""
    table = table.sort_by("word").combine_chunks()
    words, n = table.column("word").combine_chunks(), table.column("n").to_numpy()
    a, b = near_words(words, table.column("resident").to_numpy())
    a, b = np.r_[a, b], np.r_[b, a]
    order = np.lexsort((b, -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.r_[True, a[1:] != a[:-1]][:len(a)])
    return pa.table({"word": words.take(pa.array(a[first])), "n_near": np.diff(np.r_[first, len(a)]), "form": words.take(pa.array(b[first])), "form_n": n[b[first]]})


def _roots(forms: DataFrame) -> DataFrame:
    """From words with their form: word and root, the last form in a row.

    A form is several times as frequent as its word, so the rows are short and
    halve in every round.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if roots.where("moved").isEmpty():
            return roots.drop("moved")
        roots = roots.drop("moved")


def group_spellings(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """The words of a corpus, each with its more usual form if it has one.

    Words are runs of letters with A-Z lower-cased, at least `least_letters` long
    and found `least_count` times.  Two are near if one inserted, deleted or
    replaced letter tells them apart.  The form of a word is the most frequent
    near word (of equals, the first in code-point order) if it is `dominance`
    times as frequent; the root follows forms to the last, and is the word itself
    if there is none.  Returns word, form, root, n, n_near and form_n.

    Null and empty texts have no words.  Repeated rows count each time, other
    columns are ignored, and without documents there are no words.
    """
    words = stored(word_counts(docs, least_letters, least_count))
    near = (words.mapInArrow(_visits, "task long, resident boolean, word string, n long").groupBy("task")
            .applyInArrow(_nearest, "word string, n_near long, form string, form_n long"))
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("order"), "form", "form_n")).alias("best"))
    usual = F.col("best.form_n") >= F.col("n") * dominance
    found = stored(words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                                           F.when(usual, F.col("best.form")).alias("form"), F.when(usual, F.col("best.form_n")).alias("form_n")))
    return found.join(_roots(found.where("form is not null")), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
