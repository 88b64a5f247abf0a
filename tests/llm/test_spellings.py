"""Spelling variants against all pairs of words."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from churnlens.llm.spellings import CountTrie, group_counts, group_spellings, letters_of


def near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute(texts):
    runs = (r.encode().lower().decode() for t in texts for r in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in Counter(runs).items() if len(w) >= 6 and n >= 5}
    form, out = {}, []
    for w, n in words.items():
        others = sorted((-m, v) for v, m in words.items() if near(v, w))
        form[w] = others[0][1] if others and -others[0][0] >= 5 * n else None
        out.append((w, len(others)))
    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w], root(w), words[w], k, words.get(form[w])) for w, k in out)


def made_texts():
    """Made-up words, most of them misspellings of others."""
    rng = random.Random(5)
    words = {"".join(rng.choices("abcdeéÉnztñ", k=rng.choice([5, 6, 7, 8, 12]))): 2000 for _ in range(12)}
    for _ in range(220):
        w, n = rng.choice(list(words.items()))
        i, c = rng.randrange(len(w)), rng.choice("abenÉ÷")
        words[rng.choice([w[:i] + w[i + 1:], w[:i] + c + w[i:], w[:i] + c + w[i + 1:]])] = max(3, n // rng.choice([1, 4, 5, 6, 20]))
    words["x" * 700], words["x" * 701] = 5, 25
    runs = [rng.choice([w, w.capitalize()]) for w, n in words.items() for _ in range(n)]
    rng.shuffle(runs)
    return [None, "", "12 Ā你", *("".join(r + rng.choice(" .\n1ő") for r in runs[i:i + 500]) for i in range(0, len(runs), 500))]


def test_matches_all_pairs(spark):
    texts = made_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as n", "'x' as word").repartition(4)
    got = sorted(map(tuple, group_spellings(docs).collect()), key=lambda r: r[0])
    assert got == brute(texts)
    assert sum(r[1] is not None for r in got) > 50 and any(r[1] and r[1] != r[2] for r in got)


def test_search_finds_all_vectors_within_the_budget():
    rng = random.Random(6)
    vectors = sorted({tuple(rng.choices(range(4), k=5)) for _ in range(400)})
    trie = CountTrie(vectors)
    for v in vectors[::7]:
        want = {i for i, u in enumerate(vectors) if sum(max(0, x - y) for x, y in zip(u, v, strict=True)) <= 1 and sum(max(0, y - x) for x, y in zip(u, v, strict=True)) <= 1}
        found = trie.near(v)
        assert set(found) == want and len(found) == len(want)


def test_letters_are_counted_in_groups():
    counts = group_counts(*letters_of(pa.array(["eeb", "", "géő"])))
    assert counts.sum(axis=1).tolist() == [3, 0, 3] and counts[0, 0] == 2 and counts[2].max() == 1


@pytest.mark.parametrize("text", [None, "", "short words only"])
def test_no_words(spark, text):
    assert group_spellings(spark.createDataFrame([(1, text)] * 9, "doc_id long, text string")).count() == 0
    assert group_spellings(spark.createDataFrame([], "doc_id long, text string")).count() == 0
